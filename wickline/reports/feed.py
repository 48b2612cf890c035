"""Audits of the live feed's message log."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wickline.functions.times import SECONDS_PER_HOUR, floor_time
from wickline.operators.joins import LookupTable
from wickline.operators.messages import (
    LIVE_KEY,
    to_store_schema,
    decode,
    decode_closing_messages,
    lag_millis,
)
from wickline.operators.ranks import approx_percentiles
from wickline.operators.running import RunningMax
from wickline.operators.series import SeriesOrdering, ScanStep
from wickline.schema import LIVE_TIMEFRAME, MEASURE_COLUMNS
from wickline.scratch import checkpoint

LAG_PERCENTILES = (50, 95, 99)


def late_messages(messages: DataFrame) -> DataFrame:
    """Find closing messages that do not advance their symbol's latest open time: late, duplicate or corrected candles."""
    closing = decode_closing_messages(messages).filter(F.col("open_time").isNotNull())
    closing = checkpoint(
        closing.select("seq", *LIVE_KEY, F.struct(*MEASURE_COLUMNS).alias("values"))
    )
    by_candle = SeriesOrdering(LIVE_KEY, "seq")
    by_symbol = SeriesOrdering(("symbol",), "seq")
    with_previous = by_candle.scan(closing, by_candle.shifted("values", -1, "previous"))
    # The running max includes the current row, but for the reported rows it equals the max over preceding rows.
    with_running_max = by_symbol.scan(
        with_previous,
        ScanStep(running={"newest_before": RunningMax(F.col("open_time"))}),
    )
    is_out_of_order = F.col("open_time") < F.col("newest_before")
    previous = F.col("previous")
    finding = (
        F.when(previous.isNull(), "late")
        .when(previous == F.col("values"), "repeat")
        .otherwise("correction")
    )
    return with_running_max.filter(is_out_of_order | previous.isNotNull()).select(
        "seq",
        *LIVE_KEY,
        "newest_before",
        finding.alias("finding"),
        is_out_of_order.alias("rewinds_state"),
    )


def unclosed_candles(messages: DataFrame) -> DataFrame:
    """Find candles that were updated but never closed, flagged ``overdue`` if their symbol has a later candle."""
    candles = checkpoint(
        decode(messages)
        .filter(F.col("open_time").isNotNull())
        .groupBy(*LIVE_KEY)
        .agg(
            F.count("*").alias("n_updates"),
            F.max("seq").alias("last_seq"),
            F.max_by("close", "seq").alias("last_close"),
            F.max_by("volume", "seq").alias("last_volume"),
            F.bool_or(F.col("kind") == "closed").alias("closed"),
        )
    )
    latest_open_times = LookupTable(
        candles.groupBy("symbol").agg(F.max("open_time").alias("newest")), ["symbol"]
    )
    unclosed = latest_open_times.join(candles.filter("NOT closed"))
    return unclosed.withColumn("overdue", F.col("open_time") < F.col("newest")).drop(
        "closed", "newest"
    )


def reconcile(live_candles: DataFrame, archived_candles: DataFrame) -> DataFrame:
    """Compare closed live candles with archived ones over the time range that the feed covers for each symbol."""
    feed = checkpoint(
        to_store_schema(live_candles).select(
            *LIVE_KEY, F.struct(*MEASURE_COLUMNS).alias("feed")
        )
    )
    time_ranges = feed.groupBy("symbol").agg(
        F.min("open_time").alias("first"), F.max("open_time").alias("last")
    )
    archive = (
        LookupTable(time_ranges, ["symbol"])
        .join(archived_candles.filter(F.col("timeframe") == LIVE_TIMEFRAME))
        .filter(F.col("open_time").between(F.col("first"), F.col("last")))
        .select(*LIVE_KEY, F.struct(*MEASURE_COLUMNS).alias("archive"))
    )
    n_differences = sum(
        (~F.col("feed")[name].eqNullSafe(F.col("archive")[name])).cast("int")
        for name in MEASURE_COLUMNS
    )
    finding = F.when(F.isnull("archive"), "feed_only").when(
        F.isnull("feed"), "archive_only"
    )
    return feed.join(archive, list(LIVE_KEY), "full").select(
        *LIVE_KEY,
        finding.when(n_differences == 0, "equal").otherwise("differs").alias("finding"),
        F.when(finding.isNull(), n_differences).alias("n_differences"),
        F.col("feed.close").alias("feed_close"),
        F.col("archive.close").alias("archive_close"),
    )


def lag_percentiles(
    messages: DataFrame, percentiles: Sequence[int] = LAG_PERCENTILES
) -> DataFrame:
    """Compute approximate percentiles of delivery latency per hour and message kind."""
    timestamped = decode(messages).filter(F.col("event_time").isNotNull())
    lags = timestamped.select(
        floor_time(F.col("received_at"), SECONDS_PER_HOUR).alias("hour_start"),
        "kind",
        lag_millis().alias("lag"),
    )
    estimates = approx_percentiles(lags, ["hour_start", "kind"], "lag", percentiles)
    return estimates.withColumnsRenamed({"n_rows": "n_messages", "estimate": "lag_ms"})
