"""Live feed queries: streaming jobs that process all available input, and batch audits of the message log."""

from pyspark.sql import DataFrame, SparkSession

from wickline.models import boosting
from wickline.models.walk_forward import WalkForwardModels
from wickline.operators import messages
from wickline.operators.cleaning import clean_archives
from wickline.plans import training
from wickline.queries import stages
from wickline.reports import feed
from wickline.schema import LIVE_TIMEFRAME, SERIES_KEY
from wickline.scratch import new_scratch_path
from wickline.sources.inputs import input_path, load_input, stream_input
from wickline.sources.table import Table
from wickline.streaming.archives import ArchiveIngestJob
from wickline.streaming.candles import (
    ClosedCandlesJob,
    LatestCandlesJob,
    ParsedMessagesJob,
    RollingOrderFlowJob,
    StoreUpsertJob,
)
from wickline.streaming.job import SubscribedJob
from wickline.streaming.live import LiveFeaturesJob, LiveLabelsJob, LiveSignalsJob
from wickline.streaming.monitoring import FeedHealthJob, FeedSessionsJob


def stream_parse_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every feed message and classify it as closed, forming or invalid. Invalid messages are quarantined."""
    return _run_stream_job(ParsedMessagesJob, spark, data_dir)


def latest_candle_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most recently received closed candle for each subscribed symbol."""
    return _run_stream_job(LatestCandlesJob, spark, data_dir)


def stream_closed_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one final candle per subscribed symbol and time, after deduplication and corrections."""
    return _run_stream_job(ClosedCandlesJob, spark, data_dir)


def stream_rolling_order_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate buying and selling pressure per symbol over sliding one-hour windows."""
    return _run_stream_job(RollingOrderFlowJob, spark, data_dir)


def stream_upsert_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the feed's closed candles into the candle store and return the store's contents."""
    return _run_stream_job(
        StoreUpsertJob, spark, data_dir, stages.create_candle_store(spark, data_dir)
    )


def stream_live_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the indicators for each live candle incrementally, starting from its symbol's stored history."""
    return _run_stream_job(
        LiveFeaturesJob, spark, data_dir, load_input(spark, data_dir, "candles")
    )


def stream_live_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the labels whose horizon was completed by the live feed."""
    return _run_stream_job(
        LiveLabelsJob, spark, data_dir, load_input(spark, data_dir, "candles")
    )


def stream_live_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each live candle's barrier prices and the class predicted by its symbol's saved model.

    ``batch_prediction`` rescores the same rows after the stream ends, to check that batch and streaming agree.
    """
    models_path = new_scratch_path(spark, "models")
    models = WalkForwardModels(
        stages.load_labelled(spark, data_dir, LIVE_TIMEFRAME)
    ).fit_final_models()
    training.save_models(models, models_path)
    signals_df = _run_stream_job(
        LiveSignalsJob,
        spark,
        data_dir,
        load_input(spark, data_dir, "candles"),
        models_path,
    )
    return boosting.predict(signals_df, models, SERIES_KEY, "batch_prediction").select(
        "symbol",
        "open_time",
        "seq",
        "take_profit",
        "stop_loss",
        "has_model",
        "prediction",
        "batch_prediction",
    )


def stream_feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the feed's throughput, malformed messages and latency per minute."""
    return FeedHealthJob(spark, new_scratch_path(spark, "stream")).catch_up(
        _read_stream(spark, data_dir)
    )


def stream_feed_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionise each symbol's messages. Gaps between sessions indicate dropped connections."""
    return FeedSessionsJob(spark, new_scratch_path(spark, "stream")).catch_up(
        _read_stream(spark, data_dir)
    )


def stream_archive_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest downloads as they arrive and return the final candle store, with each candle's source fetch."""
    store = Table(spark, new_scratch_path(spark, "candles"))
    return ArchiveIngestJob(spark, new_scratch_path(spark, "stream"), store).catch_up(
        _read_stream(spark, data_dir, "archives")
    )


def late_message_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate, corrected or out-of-order closing messages, which can roll back the live state."""
    return feed.late_messages(load_input(spark, data_dir, "feed_messages"))


def unclosed_live_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find live candles with no closing message. Jobs that wait for that message silently drop them."""
    return feed.unclosed_candles(load_input(spark, data_dir, "feed_messages"))


def reconcile_feed_with_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the feed's closed candles against the archives that were published later."""
    subscribed_symbols = messages.subscribed_symbols(
        load_input(spark, data_dir, "subscriptions")
    )
    live_candles_df = messages.closed_candles(
        messages.closing_messages(
            load_input(spark, data_dir, "feed_messages"), subscribed_symbols
        )
    )
    return feed.reconcile(
        live_candles_df, clean_archives(load_input(spark, data_dir, "archives")).candles
    )


def feed_lag_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly percentiles of the feed's message delivery latency."""
    return feed.lag_percentiles(load_input(spark, data_dir, "feed_messages"))


def _read_stream(
    spark: SparkSession, data_dir: str, name: str = "feed_messages"
) -> DataFrame:
    return stream_input(spark, input_path(data_dir, name), name)


def _run_stream_job(
    job: type[SubscribedJob], spark: SparkSession, data_dir: str, *arguments: object
) -> DataFrame:
    subscriptions_df = load_input(spark, data_dir, "subscriptions")
    return job(
        spark, new_scratch_path(spark, "stream"), subscriptions_df, *arguments
    ).catch_up(_read_stream(spark, data_dir))
