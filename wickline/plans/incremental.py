"""Jobs that load the feature and labelled datasets incrementally, without reprocessing their history.

Each dataset stores the tail of every series in a ``_state`` folder. The state is committed only after the
dataset has been written, so an interrupted load can safely be retried. Loads must arrive in time order
per series: older candles are ignored here and should go through :mod:`wickline.plans.backfill`. A dataset
created by a full build bootstraps its state on the first incremental load, from its source candle store.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wickline.operators.continuation import (
    build_candle_tail,
    extend_features,
    extend_labels,
    build_feature_tail,
)
from wickline.operators.indicators import candle_features
from wickline.operators.labels import DEFAULT_RULE, BarrierRule
from wickline.operators.series import BY_TIME
from wickline.schema import CANDLE_COLUMNS, CANDLE_KEY, LABEL_COLUMNS
from wickline.sources.layout import Layout
from wickline.sources.load_state import LoadState
from wickline.sources.origin import Lineage
from wickline.sources.table import Table


def append_features(candles_df: DataFrame, features_path: str) -> DataFrame:
    """Append the feature rows for a batch of candles, and return them.

    In a new dataset, each load adds one partition of files sorted by series and time. A dataset created by
    a full build keeps its layout, and the months affected by the load are rewritten.
    """
    features_table = Table(
        candles_df.sparkSession, features_path, Layout(keys=["load"])
    )
    state = LoadState(features_table)
    if state.is_missing():
        state.save({"candles": build_candle_tail(Lineage(features_table).candles())})
    load_id = F.lit(state.next_load).alias("load")
    is_partitioned_by_load = "load" in features_table.layout.keys
    if state.begin_load() and is_partitioned_by_load:
        features_table.clear(features_table.spark.range(1).select(load_id))

    features = extend_features(
        state.tail("candles"), candles_df.select(*CANDLE_COLUMNS)
    )
    if is_partitioned_by_load:
        features_table.write(features.rows.select("*", load_id), clustered=True)
    else:
        features_table.upsert(features.rows, CANDLE_KEY)
    state.save({"candles": features.tail})
    return features.rows


def update_labels(
    candles_df: DataFrame, labels_path: str, rule: BarrierRule = DEFAULT_RULE
) -> DataFrame:
    """Upsert the labels for a batch of candles, and update pending labels whose horizon was incomplete.

    Returns the key, ``action`` (inserted or updated), ``old_target`` and ``target`` of every row written.
    """
    labels_table = Table(candles_df.sparkSession, labels_path)
    state = LoadState(labels_table)
    if state.is_missing():
        history_df = BY_TIME.in_blocks(Lineage(labels_table).candles(vars(rule)))
        state.save(
            {
                "candles": build_candle_tail(history_df),
                "features": build_feature_tail(candle_features(history_df), rule),
            }
        )
    state.begin_load(vars(rule))

    features = extend_features(
        state.tail("candles"), candles_df.select(*CANDLE_COLUMNS)
    )
    labels = extend_labels(state.tail("features"), features.rows, rule=rule)
    # Pending rows were written with target 0, so only a non-zero target needs an update.
    changed_df = labels.rows.filter("is_new OR target != 0")
    labels_table.upsert(changed_df.select(*LABEL_COLUMNS), CANDLE_KEY, clustered=True)
    state.save({"candles": features.tail, "features": labels.tail})
    return changed_df.select(
        *CANDLE_KEY,
        F.when(F.col("is_new"), "inserted").otherwise("updated").alias("action"),
        F.when(~F.col("is_new"), 0).cast("long").alias("old_target"),
        "target",
    )
