"""Backfill historical candles into the store and restate the affected series.

The cumulative volume delta (CVD) and the EMA accumulate from the first candle of a series. Inserting one
older candle therefore changes every later feature row, so an affected series must be fully recomputed.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wickline.operators.continuation import build_candle_tail, build_feature_tail
from wickline.operators.indicators import candle_features
from wickline.operators.joins import LookupTable
from wickline.operators.labels import DEFAULT_RULE, BarrierRule, label_candles
from wickline.operators.series import BY_TIME
from wickline.schema import CANDLE_COLUMNS, CANDLE_KEY, LABEL_COLUMNS, SERIES_KEY
from wickline.scratch import checkpoint
from wickline.sources.load_state import LoadState
from wickline.sources.origin import Lineage
from wickline.sources.table import Table


def backfill(
    historical_df: DataFrame,
    store: Table,
    labels: Table,
    rule: BarrierRule = DEFAULT_RULE,
) -> DataFrame:
    """Insert the candles missing from the store and relabel the affected series. Existing candles take precedence.

    Returns a report of the changes to each affected series' labels and final CVD. The store is written last,
    so the candles count as missing until then and an interrupted backfill can be completed by rerunning it.
    """
    state = LoadState(labels)
    state.require_settings(vars(rule))
    incoming_df = checkpoint(historical_df.select(*CANDLE_COLUMNS))
    existing_df = store.read_partitions_of(incoming_df.select(*SERIES_KEY)).select(
        *CANDLE_COLUMNS
    )
    new_candles_df = checkpoint(
        incoming_df.join(existing_df, list(CANDLE_KEY), "left_anti")
    )
    affected_series = LookupTable(
        new_candles_df.groupBy(*SERIES_KEY).agg(F.count("*").alias("n_added")),
        SERIES_KEY,
    )

    combined_df = BY_TIME.in_blocks(
        affected_series.join(existing_df, "left_semi").unionByName(new_candles_df)
    )
    new_labels_df = checkpoint(
        label_candles(candle_features(combined_df), rule).select(*LABEL_COLUMNS)
    )
    old_labels_df = affected_series.join(
        labels.read_partitions_of(affected_series.table), "left_semi"
    )
    report_df = checkpoint(
        _build_restatement_report(old_labels_df, new_labels_df, affected_series.table)
    )
    if affected_series.size:
        Lineage(labels).forget()
    labels.replace(new_labels_df, per=SERIES_KEY)
    labels.clear(report_df.filter("n_before > 0 AND n_after = 0").select(*SERIES_KEY))
    if state.next_load:
        # Later incremental loads must resume from the restated totals.
        tails = {
            "candles": build_candle_tail(combined_df),
            "features": build_feature_tail(new_labels_df.drop("target"), rule),
        }
        state.save(
            {
                name: tail.unionByName(
                    affected_series.join(state.tail(name), "left_anti")
                )
                for name, tail in tails.items()
            }
        )
    store.upsert(new_candles_df, CANDLE_KEY)
    return report_df


def _build_restatement_report(
    old_labels_df: DataFrame, new_labels_df: DataFrame, affected_series_df: DataFrame
) -> DataFrame:
    def select_target(df: DataFrame, alias: str) -> DataFrame:
        return df.select(*CANDLE_KEY, F.struct("target").alias(alias))

    def get_last_cvd(df: DataFrame, suffix: str) -> DataFrame:
        return df.groupBy(*SERIES_KEY).agg(
            F.max_by("feature_cvd", "open_time").alias(f"last_cvd_{suffix}")
        )

    label_changes_df = (
        select_target(old_labels_df, "before")
        .join(select_target(new_labels_df, "after"), list(CANDLE_KEY), "full")
        .groupBy(*SERIES_KEY)
        .agg(
            F.count("before").alias("n_before"),
            F.count("after").alias("n_after"),
            F.count_if(F.col("before.target") != F.col("after.target")).alias(
                "n_relabelled"
            ),
        )
    )
    return (
        affected_series_df.join(label_changes_df, list(SERIES_KEY), "left")
        .join(get_last_cvd(old_labels_df, "before"), list(SERIES_KEY), "left")
        .join(get_last_cvd(new_labels_df, "after"), list(SERIES_KEY), "left")
        .fillna(0, ["n_before", "n_after", "n_relabelled"])
    )
