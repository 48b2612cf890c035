"""Cross-market reports: rankings, breadth, correlation, distributions and activity."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wickline.functions.numbers import millionths, as_double
from wickline.functions.times import SECONDS_PER_HOUR, seconds_interval
from wickline.operators.components import connected_components
from wickline.operators.correlation import find_strong_correlations
from wickline.operators.folds import feature_column_names
from wickline.operators.joins import LookupTable
from wickline.operators.ranks import approx_percentiles, rank_distinct_values, value_at
from wickline.schema import LIVE_STEP_SECONDS, LIVE_TIMEFRAME
from wickline.scratch import checkpoint

FEATURE_PERCENTILES = (1, 5, 25, 50, 75, 95, 99)

# A distance from the EMA below this percentage is treated as rounding error.
_FLAT_DISTANCE_TOLERANCE = 1e-9
# 2**14 buckets give a standard error of 0.8 percent.
_HLL_LG_CONFIG_K = 14


def latest_screen(
    features: DataFrame, stale_after_seconds: int = SECONDS_PER_HOUR
) -> DataFrame:
    """Return each symbol's latest five-minute indicators, ranked by trend. Stale symbols get a null rank."""
    value_cols = ("close", "feature_dist_ema_200", "feature_rsi", "atr")
    latest = checkpoint(
        _filter_five_minute(features)
        .groupBy("symbol")
        .agg(
            F.max("open_time").alias("open_time"),
            *(F.max_by(name, "open_time").alias(name) for name in value_cols),
        )
    )
    is_stale = F.col("open_time") < latest.select(
        F.max("open_time")
    ).scalar() - seconds_interval(stale_after_seconds)
    # Ranking is ascending, so negate the distance to rank the strongest trend first.
    sort_key = F.when(~F.col("stale"), -millionths(F.col("feature_dist_ema_200")))
    screen = latest.withColumn("stale", is_stale).withColumn("weakness", sort_key)
    ranks = LookupTable(
        rank_distinct_values(screen.filter("NOT stale"), [], "weakness"), ["weakness"]
    )
    ranked = ranks.join(screen, spread_by="symbol").unionByName(
        screen.filter("stale"), allowMissingColumns=True
    )
    return ranked.select(
        *latest.drop("atr").columns,
        (F.try_divide("atr", as_double("close")) * 100).alias("atr_percent"),
        "stale",
        (F.col("n_below") + 1).alias("trend_rank"),
    )


def breadth(features: DataFrame) -> DataFrame:
    """Count markets above their EMA, rising, falling and net bought per five-minute timestamp, with the median RSI."""
    conditions = {
        "n_symbols": F.lit(True),
        "n_above_ema": F.col("feature_dist_ema_200") > _FLAT_DISTANCE_TOLERANCE,
        "n_rising": F.col("diff") > 0,
        "n_falling": F.col("diff") < 0,
        "n_net_bought": F.col("volume_delta") > 0,
    }
    counts = [
        F.count_if(condition).alias(name) for name, condition in conditions.items()
    ]
    median_low, median_high = (
        value_at("feature_rsi", F.expr(f"(n_group + {offset}) DIV 2"))
        for offset in (1, 2)
    )
    return (
        rank_distinct_values(
            _filter_five_minute(features), ["open_time"], "feature_rsi", *counts
        )
        .groupBy("open_time")
        .agg(
            *(F.sum(name).alias(name) for name in conditions),
            ((median_low + median_high) / 2).alias("median_rsi"),
        )
    )


def log_returns(candles: DataFrame) -> DataFrame:
    """Compute the log return, as ``value``, between consecutive five-minute candles that both have a positive close."""
    valid_candles = _filter_five_minute(candles).filter("close > 0")
    previous_closes = valid_candles.select(
        "symbol",
        (F.col("open_time") + seconds_interval(LIVE_STEP_SECONDS)).alias("open_time"),
        F.col("close").alias("before"),
    )
    joined = valid_candles.join(previous_closes, ["symbol", "open_time"])
    return joined.select(
        "symbol",
        "open_time",
        F.log(as_double("close") / as_double("before")).alias("value"),
    )


def correlated_pairs(
    candles: DataFrame, min_overlap: int = 100, min_correlation: float = 0.5
) -> DataFrame:
    """Find symbol pairs whose five-minute returns are correlated over their shared timestamps."""
    return find_strong_correlations(log_returns(candles), min_overlap, min_correlation)


def correlation_groups(candles: DataFrame, pairs: DataFrame) -> DataFrame:
    """Assign each five-minute symbol to its connected component in ``pairs``, identified by the smallest symbol."""
    edges = checkpoint(pairs.select("symbol_a", "symbol_b"))
    endpoints = edges.select(F.explode(F.array("symbol_a", "symbol_b")).alias("symbol"))
    degrees = endpoints.groupBy("symbol").agg(F.count("*").alias("n_partners"))
    components = connected_components(edges).toDF("symbol", "group_symbol")
    group_sizes = components.groupBy("group_symbol").agg(
        (F.count("*") + 1).alias("group_size")
    )
    symbol_groups = (
        _filter_five_minute(candles)
        .select("symbol")
        .distinct()
        .join(degrees, "symbol", "left")
        .join(components, "symbol", "left")
        .withColumn("group_symbol", F.coalesce("group_symbol", "symbol"))
    )
    with_sizes = LookupTable(group_sizes, ["group_symbol"]).join(
        symbol_groups, "left", spread_by="symbol"
    )
    return with_sizes.fillna({"group_size": 1, "n_partners": 0}).select(
        "symbol", "group_symbol", "group_size", "n_partners"
    )


def feature_quantiles(
    features: DataFrame, percentiles: Sequence[int] = FEATURE_PERCENTILES
) -> DataFrame:
    """Compute approximate percentiles of each feature per timeframe."""
    unpivoted = features.unpivot(
        "timeframe", feature_column_names(features), "feature_name", "value"
    )
    return approx_percentiles(
        unpivoted, ["timeframe", "feature_name"], "value", percentiles
    )


def active_symbols(candles: DataFrame, trailing_days: int = 30) -> DataFrame:
    """Estimate the number of distinct traded symbols per date and over the trailing window.

    Each date is aggregated into a HyperLogLog sketch; the trailing count merges sketches instead of rescanning candles.
    """
    sketch = F.hll_sketch_agg(F.xxhash64("symbol"), _HLL_LG_CONFIG_K)
    daily_sketches = (
        candles.filter("number_of_trades > 0")
        .groupBy(F.col("open_time").cast("date").alias("day"), "symbol")
        .count()
        .groupBy("day")
        .agg(F.sum("count").alias("n_candles"), sketch.alias("sketch"))
    )
    is_same_day = F.col("age") == 0
    return (
        daily_sketches.withColumn(
            "age", F.explode(F.sequence(F.lit(0), F.lit(trailing_days - 1)))
        )
        .groupBy(F.date_add("day", "age").alias("active_date"))
        .agg(
            F.max(F.when(is_same_day, F.col("n_candles"))).alias("n_candles"),
            F.max(F.when(is_same_day, F.hll_sketch_estimate("sketch"))).alias(
                "symbols_day"
            ),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias(
                f"symbols_{trailing_days}_days"
            ),
        )
        .filter(F.col("n_candles").isNotNull())
    )


def _filter_five_minute(df: DataFrame) -> DataFrame:
    return df.filter(F.col("timeframe") == LIVE_TIMEFRAME)
