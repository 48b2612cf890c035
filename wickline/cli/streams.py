"""CLI subcommands for the streaming jobs."""

import json
from argparse import Namespace

from pyspark.sql import SparkSession

from wickline.cli.command import Command
from wickline.sources.inputs import read_input, stream_input
from wickline.sources.table import Table
from wickline.streaming.archives import ArchiveIngestJob
from wickline.streaming.candles import (
    ClosedCandlesJob,
    LatestCandlesJob,
    ParsedMessagesJob,
    RollingOrderFlowJob,
    StoreUpsertJob,
)
from wickline.streaming.control import StreamControl
from wickline.streaming.job import StreamJob
from wickline.streaming.live import (
    LiveFeaturesJob,
    LiveLabelsJob,
    LiveSeriesJob,
    LiveSignalsJob,
)
from wickline.streaming.monitoring import FeedHealthJob, FeedSessionsJob
from wickline.streaming.retraining import ModelRefreshJob

_MAX_BYTES_PER_BATCH = 2**33

# Maps each job name to its class and the options passed to its constructor after the session and job directory.
_JOBS: dict[str, tuple[type[StreamJob], tuple[str, ...]]] = {
    "messages": (ParsedMessagesJob, ("subscriptions",)),
    "latest": (LatestCandlesJob, ("subscriptions",)),
    "closed": (ClosedCandlesJob, ("subscriptions",)),
    "order-flow": (RollingOrderFlowJob, ("subscriptions",)),
    "upsert": (StoreUpsertJob, ("subscriptions", "store")),
    "features": (LiveFeaturesJob, ("subscriptions", "history")),
    "labels": (LiveLabelsJob, ("subscriptions", "history")),
    "signals": (
        LiveSignalsJob,
        ("subscriptions", "history", "models", "follow_releases"),
    ),
    "refresh": (ModelRefreshJob, ("subscriptions", "history")),
    "health": (FeedHealthJob, ()),
    "sessions": (FeedSessionsJob, ()),
    "archives": (ArchiveIngestJob, ("store",)),
}


def stream_start(spark: SparkSession, options: Namespace) -> None:
    """Start or resume a streaming job and block until it stops."""
    table_name = "archives" if options.job == "archives" else "feed_messages"
    job = _create_job(spark, options)
    # Rows are only sorted within a micro-batch, so order-dependent jobs process the whole backlog in a single batch.
    default_max_bytes = None if isinstance(job, LiveSeriesJob) else _MAX_BYTES_PER_BATCH
    stream_df = stream_input(
        spark, options.log, table_name, options.max_bytes_per_batch or default_max_bytes
    )
    query = job.start(stream_df, None if options.once else options.every)
    StreamControl(spark, options.folder).supervise(query)


def stream_stop(spark: SparkSession, options: Namespace) -> None:
    """Request that a running streaming job stop. It can be resumed later."""
    print(
        "Stop requested."
        if StreamControl(spark, options.folder).request_stop()
        else "The job is not running."
    )


def stream_status(spark: SparkSession, options: Namespace) -> None:
    """Show whether a streaming job is running, and its latest progress."""
    print(json.dumps(StreamControl(spark, options.folder).status(), indent=2))


def stream_show(spark: SparkSession, options: Namespace) -> None:
    """Show a streaming job's current output."""
    _create_job(spark, options).read().show(100, truncate=False)


def _create_job(spark: SparkSession, options: Namespace) -> StreamJob:
    if options.job not in _JOBS:
        raise ValueError(
            f"There is no streaming job {options.job!r}. Choose from: {', '.join(_JOBS)}"
        )
    job_cls, required_options = _JOBS[options.job]
    if missing := [
        f"--{name}" for name in required_options if getattr(options, name) is None
    ]:
        raise ValueError(f"The job {options.job!r} needs {' and '.join(missing)}.")
    converters = {
        "subscriptions": lambda path: read_input(spark, path, "subscriptions"),
        "history": lambda path: Table(spark, path, what="candle store").read(),
        "store": lambda path: Table(spark, path, what="candle store"),
        "models": str,
        "follow_releases": bool,
    }
    return job_cls(
        spark,
        options.folder,
        *(converters[name](getattr(options, name)) for name in required_options),
    )


_JOB_ARG = {"job": f"one of: {', '.join(_JOBS)}"}
_FOLDER_ARG = {"folder": "the job's own folder, for its checkpoint and results"}
_INPUT_OPTIONS = {
    "--subscriptions": {"help": "table of subscribed symbols"},
    "--history": {"help": "candle store from which the live series continue"},
    "--store": {"help": "candle store to upsert into"},
    "--models": {"help": "folder of model releases"},
    "--follow-releases": {
        "action": "store_true",
        "help": "switch to each new model release as it appears",
    },
}
_TRIGGER_OPTIONS = {
    "--every": {"default": "10 seconds", "help": "time between micro-batches"},
    "--once": {"action": "store_true", "help": "stop at the present end of the log"},
    "--max-bytes-per-batch": {
        "type": int,
        "help": "bounds a micro-batch while catching up",
    },
}

COMMANDS = (
    Command(
        stream_start,
        _JOB_ARG
        | {"log": "growing Parquet table of messages or archives"}
        | _FOLDER_ARG,
        _INPUT_OPTIONS | _TRIGGER_OPTIONS,
    ),
    Command(stream_stop, _FOLDER_ARG),
    Command(stream_status, _FOLDER_ARG),
    Command(stream_show, _JOB_ARG | _FOLDER_ARG, _INPUT_OPTIONS),
)
