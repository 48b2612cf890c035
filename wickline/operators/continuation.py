"""Incremental computation of indicators and labels from a short tail of each series instead of its full history.

A *candle tail* holds the last 14 candles of a series; the last one stores the running sum state. A
*feature tail* holds the last 35 feature rows, flagged ``waiting`` while their horizon is incomplete. New
rows are appended to the tail and processed by the same scans as a full run, so batch, incremental and
streaming jobs share a single definition of every indicator.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wickline.operators.blocks import BLOCK_COLUMN
from wickline.operators.indicators import filter_complete_rows, feature_steps
from wickline.operators.joins import LookupTable
from wickline.operators.labels import (
    DEFAULT_RULE,
    VOLUME_WINDOW,
    BarrierRule,
    barrier_outcomes,
)
from wickline.operators.series import BY_TIME, ScanStep
from wickline.schema import CANDLE_COLUMNS, FEATURE_COLUMNS, SERIES_KEY
from wickline.scratch import checkpoint, materialize
from wickline.session import configured

_STATE_PREFIX = "carried"


@dataclass(frozen=True)
class IncrementalResult:
    """The output rows of one batch, and the tail to use as state for the next batch."""

    rows: DataFrame
    tail: DataFrame


def build_candle_tail(history: DataFrame) -> DataFrame:
    """Build the candle tail needed to resume indicator computation after ``history``."""
    return _select_candle_tail(_scan_candles(history, resumed=False))


def extend_features(tail: DataFrame | None, candles: DataFrame) -> IncrementalResult:
    """Compute features for new candles, ignoring any at or before the end of their series' tail."""
    extra_columns = candles.drop(*CANDLE_COLUMNS, BLOCK_COLUMN).columns
    rows = candles.drop(BLOCK_COLUMN).withColumn("is_new", F.lit(True))
    if tail is not None:
        tail_ends = LookupTable(
            tail.groupBy(*SERIES_KEY).agg(F.max("open_time").alias("tail_end")),
            SERIES_KEY,
        )
        new_rows = (
            tail_ends.join(rows, "left")
            .filter("tail_end IS NULL OR open_time > tail_end")
            .drop("tail_end")
        )
        rows = new_rows.unionByName(tail, allowMissingColumns=True)
    scanned = _scan_candles(rows, resumed=tail is not None)
    # Disable AQE for the initial load: only a non-adaptive plan passes its partitioning to the checkpoint,
    # which lets labelling avoid another shuffle.
    with configured(
        candles.sparkSession,
        {"spark.sql.adaptive.enabled": False} if tail is None else {},
    ):
        scanned = checkpoint(scanned)
    features = filter_complete_rows(scanned.filter("is_new")).select(
        *FEATURE_COLUMNS, *extra_columns
    )
    return IncrementalResult(features, _select_candle_tail(scanned))


def build_feature_tail(
    features: DataFrame, rule: BarrierRule = DEFAULT_RULE
) -> DataFrame:
    """Build the feature tail needed to resume labelling after ``features``."""
    rows = features.withColumn("waiting", F.lit(True))
    return _select_feature_tail(
        _compute_outcomes(rows, rule), rows.drop(BLOCK_COLUMN).columns
    )


def matured_labels(
    features: DataFrame, columns: Sequence[str], rule: BarrierRule = DEFAULT_RULE
) -> IncrementalResult:
    """Return ``columns`` of the full-horizon outcomes and the :func:`build_feature_tail` result in a single pass."""
    rows = features.withColumn("waiting", F.lit(True))
    tail_columns = rows.drop(BLOCK_COLUMN).columns
    tail_struct = F.when(F.col("in_tail"), F.struct(*tail_columns)).alias("last")
    outcomes = materialize(
        _compute_outcomes(rows, rule).select(
            *columns, "full_horizon", "in_tail", tail_struct
        )
    )
    tail = _select_feature_tail(
        outcomes.select("last.*", "full_horizon", "in_tail"), tail_columns
    )
    return IncrementalResult(outcomes.filter("full_horizon").select(*columns), tail)


def extend_labels(
    tail: DataFrame | None,
    features: DataFrame,
    *extra_steps: ScanStep,
    rule: BarrierRule = DEFAULT_RULE,
) -> IncrementalResult:
    """Compute barrier outcomes for new feature rows (``is_new``) and for tail rows flagged ``waiting``."""
    new_rows = features.drop(BLOCK_COLUMN).withColumn("waiting", F.lit(True))
    rows = new_rows.withColumn("is_new", F.lit(True))
    if tail is not None:
        rows = rows.unionByName(
            tail.withColumn("is_new", F.lit(False)), allowMissingColumns=True
        )
    outcomes = checkpoint(
        _compute_outcomes(rows, rule, *extra_steps).drop("close_ahead")
    )
    return IncrementalResult(
        outcomes.filter("waiting"), _select_feature_tail(outcomes, new_rows.columns)
    )


def _scan_candles(rows: DataFrame, resumed: bool) -> DataFrame:
    steps = [_with_running_state(step, resumed) for step in feature_steps()]
    return BY_TIME.scan(
        rows,
        *steps,
        _flag_last_rows(max(step.behind for step in steps)),
        _flag_last_rows(1, "is_last"),
    )


def _with_running_state(step: ScanStep, resumed: bool) -> ScanStep:
    """Make the step output its running sums as state. If ``resumed``, tail rows contribute their stored state."""
    running = {
        name: (
            replace(agg, value=F.coalesce(_STATE_PREFIX + name, agg.value))
            if resumed
            else agg
        )
        for name, agg in step.running.items()
    }
    return replace(
        step,
        running=running,
        layers=[*step.layers, {_STATE_PREFIX + name: F.col(name) for name in running}],
    )


def _flag_last_rows(n_rows: int, name: str = "in_tail") -> ScanStep:
    return ScanStep(
        [{name: F.lead("open_time", n_rows).over(BY_TIME.window).isNull()}],
        ahead=n_rows,
    )


def _select_candle_tail(scanned: DataFrame) -> DataFrame:
    state_columns = [
        name for name in scanned.columns if name.startswith(f"{_STATE_PREFIX}_")
    ]
    state_exprs = (
        F.when(F.col("is_last"), F.col(name)).otherwise(0.0).alias(name)
        for name in state_columns
    )
    return scanned.filter("in_tail").select(*CANDLE_COLUMNS, *state_exprs)


def _compute_outcomes(
    rows: DataFrame, rule: BarrierRule, *extra_steps: ScanStep
) -> DataFrame:
    return barrier_outcomes(
        rows,
        _flag_last_rows(VOLUME_WINDOW - 1 + rule.slow_horizon),
        *extra_steps,
        rule=rule,
    )


def _select_feature_tail(outcomes: DataFrame, columns: list[str]) -> DataFrame:
    return (
        outcomes.filter("in_tail")
        .withColumn("waiting", F.expr("waiting AND NOT full_horizon"))
        .select(*columns)
    )
