"""CLI subcommands for the batch jobs."""

from argparse import Namespace
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from wickline.cli.command import Command
from wickline.models.boosting import DEFAULT_PARAMS
from wickline.models.trees import BoostingParams
from wickline.operators import cleaning
from wickline.operators.labels import DEFAULT_RULE, BarrierRule
from wickline.plans import backfill as backfill_jobs
from wickline.plans import datasets, incremental, training
from wickline.plans import ingest as ingest_jobs
from wickline.plans.research import ResearchPipeline
from wickline.queries.catalog import all_queries
from wickline.reports import labels as label_reports
from wickline.schema import CANDLE_KEY, FOLD_KEY, LIVE_TIMEFRAME, MONTH_KEY, SERIES_KEY
from wickline.sources import download as downloads
from wickline.sources.inputs import read_input
from wickline.sources.location import Location, require_disjoint_paths
from wickline.sources.table import Table

_MAX_DISPLAY_ROWS = 100


def download(spark: SparkSession, options: Namespace) -> None:
    """Download monthly archives for the selected series, skipping months that already have a valid download."""
    if bool(options.watchlist) == bool(options.symbols):
        raise ValueError("Give either --watchlist or --symbols.")
    if options.watchlist:
        watchlist_df = read_input(spark, options.watchlist, "watchlist")
    else:
        watchlist_df = spark.createDataFrame(
            [(symbol, options.timeframe) for symbol in options.symbols], SERIES_KEY
        )
    is_web_url = options.base_url.startswith(downloads.WEB_SCHEMES)
    base_url = (
        options.base_url if is_web_url else Location(spark, options.base_url).path
    )
    manifest_df = downloads.build_manifest(
        watchlist_df, base_url, options.first_month, options.last_month
    )
    archives_table = Table(spark, options.archives)
    if archives_table.exists():
        valid_df = cleaning.validate_archives(archives_table.read()).filter(
            "verdict = 'ok'"
        )
        manifest_df = manifest_df.join(valid_df, list(MONTH_KEY), "left_anti")
    downloaded_df = ingest_jobs.download_archives(
        manifest_df, options.archives, options.timeout
    )
    _show_sorted(downloaded_df.groupBy("http_status").count(), "http_status")


def validate(spark: SparkSession, options: Namespace) -> None:
    """Validate each downloaded archive and quarantine the invalid ones."""
    require_disjoint_paths(spark, options.archives, options.output)
    verdicts_df = ingest_jobs.quarantine_archives(
        read_input(spark, options.archives, "archives"), options.output
    )
    _show_sorted(verdicts_df.groupBy("verdict").count(), "verdict")


def ingest(spark: SparkSession, options: Namespace) -> None:
    """Ingest candles from downloaded archives, overwriting each series that receives any."""
    store = _store(spark, options, options.archives)
    ingest_jobs.ingest_archives(read_input(spark, options.archives, "archives"), store)
    _show_series_counts(store)


def ingest_csv(spark: SparkSession, options: Namespace) -> None:
    """Ingest candles from extracted monthly CSV files, overwriting each series that receives any."""
    store = _store(spark, options, options.csv_lines)
    ingest_jobs.ingest_csv_months(
        read_input(spark, options.csv_lines, "csv_lines"), store
    )
    _show_series_counts(store)


def import_files(spark: SparkSession, options: Namespace) -> None:
    """Import candles, features or labels from a flat directory with one Parquet file per series."""
    store = _store(spark, options, options.folder)
    ingest_jobs.import_flat_files(options.folder, store, options.symbols)
    _show_series_counts(store)


def merge(spark: SparkSession, options: Namespace) -> None:
    """Upsert candles from downloaded archives into the store, preserving its history."""
    store = _store(spark, options, options.archives)
    actions_df = ingest_jobs.merge_archives(
        read_input(spark, options.archives, "archives"), store
    )
    _show_sorted(actions_df.groupBy("action").count(), "action")


def backfill(spark: SparkSession, options: Namespace) -> None:
    """Backfill the store from older monthly CSV files and relabel the series that gain candles."""
    require_disjoint_paths(spark, options.store, options.labels)
    store = Table(spark, options.store, what="candle store")
    labels_table = Table(spark, options.labels, what="labelled dataset")
    cleaned = cleaning.clean_csv_months(
        read_input(spark, options.csv_lines, "csv_lines")
    )
    _show_sorted(
        backfill_jobs.backfill(cleaned.candles, store, labels_table, _rule(options)),
        *SERIES_KEY,
    )
    ingest_jobs.save_dropped_files_report(cleaned, store)


def compact(spark: SparkSession, options: Namespace) -> None:
    """Compact changes appended by streaming jobs into the store's base Parquet files. Stop those jobs first."""
    store = Table(spark, options.store, what="candle store")
    store.settle()
    _show_series_counts(store)


def features(spark: SparkSession, options: Namespace) -> None:
    """Build the feature dataset from the candle store."""
    _show_series_counts(datasets.build_features(spark, options.store, options.features))


def label(spark: SparkSession, options: Namespace) -> None:
    """Build the labelled dataset from the feature dataset."""
    _show_series_counts(
        datasets.build_labels(spark, options.features, options.labels, _rule(options))
    )


def append_features(spark: SparkSession, options: Namespace) -> None:
    """Append features for a batch of new candles to a feature dataset."""
    require_disjoint_paths(spark, options.candles, options.features)
    appended_df = incremental.append_features(
        Table(spark, options.candles, what="load").read(), options.features
    )
    _show_sorted(appended_df.groupBy(*SERIES_KEY).count(), *SERIES_KEY)


def update_labels(spark: SparkSession, options: Namespace) -> None:
    """Incrementally update a labelled dataset with a batch of new candles."""
    require_disjoint_paths(spark, options.candles, options.labels)
    candles_df = Table(spark, options.candles, what="load").read()
    _show_sorted(
        incremental.update_labels(candles_df, options.labels, _rule(options))
        .groupBy("action")
        .count(),
        "action",
    )


def tail(spark: SparkSession, options: Namespace) -> None:
    """Show the last labelled rows of each series."""
    labelled_df = Table(spark, options.labels, what="labelled dataset").read(
        options.symbols
    )
    _show_sorted(label_reports.tail(labelled_df), *CANDLE_KEY)


def train(spark: SparkSession, options: Namespace) -> None:
    """Run walk-forward validation for each series and save its last model."""
    scores_df = training.train_walk_forward(
        spark, options.labels, options.models, options.symbols, _params(options)
    )
    _show_sorted(scores_df, *FOLD_KEY)


def score(spark: SparkSession, options: Namespace) -> None:
    """Classify the rows of a feature dataset with the saved models."""
    require_disjoint_paths(spark, options.features, options.output)
    features_df = Table(spark, options.features, what="feature dataset").read(
        options.symbols
    )
    output_table = Table(spark, options.output)
    output_table.replace(
        training.score(features_df, options.models).select(*CANDLE_KEY, "prediction"),
        per=SERIES_KEY,
        clustered=True,
    )
    _show_series_counts(output_table)


def research(spark: SparkSession, options: Namespace) -> None:
    """Run ingest, features, labels and training in one directory, resuming after the last completed stage."""
    pipeline = ResearchPipeline(
        spark, options.archives, options.folder, _rule(options), _params(options)
    )
    if options.until == "labels":
        _show_sorted(pipeline.labels().groupBy(*SERIES_KEY).count(), *SERIES_KEY)
    else:
        _show_sorted(pipeline.scores(), *FOLD_KEY)


def query(spark: SparkSession, options: Namespace) -> None:
    """Run a predefined query on a data directory and show or save its result."""
    queries = all_queries()
    if options.name not in queries:
        raise ValueError(
            f"There is no query {options.name!r}. Choose from: {', '.join(sorted(queries))}"
        )
    result_df = queries[options.name](spark, options.data)
    if options.output:
        result_df.write.parquet(options.output)
    else:
        result_df.show(_MAX_DISPLAY_ROWS, truncate=False)


def _store(spark: SparkSession, options: Namespace, source_path: str) -> Table:
    require_disjoint_paths(spark, source_path, options.store)
    return Table(spark, options.store, what="candle store")


def _rule(options: Namespace) -> BarrierRule:
    return BarrierRule(options.pt_multiplier, options.sl_multiplier)


def _params(options: Namespace) -> BoostingParams:
    hyperparams = (
        options.trees,
        options.max_depth,
        options.learning_rate,
        options.max_bins,
    )
    return BoostingParams(*hyperparams, max_train_rows=options.max_train_rows)


def _parse_month(text: str) -> date:
    return date.fromisoformat(f"{text}-01")


def _show_sorted(df: DataFrame, *sort_cols: str) -> None:
    df.orderBy(*sort_cols).show(_MAX_DISPLAY_ROWS, truncate=False)


def _show_series_counts(table: Table) -> None:
    _show_sorted(table.read().groupBy(*SERIES_KEY).count(), *SERIES_KEY)


_BASE_URL_ARG = {"base_url": "web address or mirror folder"}
_ARCHIVES_ARG = {"archives": "table of downloaded archives"}
_CSV_LINES_ARG = {"csv_lines": "table of the lines of unpacked monthly files"}
_CANDLES_ARG = {"candles": "table of new candles"}
_STORE_ARG = {"store": "candle store"}
_FEATURES_ARG = {"features": "feature dataset"}
_LABELS_ARG = {"labels": "labelled dataset"}
_MODELS_ARG = {"models": "folder of model releases"}
_OUTPUT_ARG = {"output": "where to write the result"}

_SYMBOLS_OPTION = {
    "--symbols": {"nargs": "+", "help": "only these symbols; absent ones are skipped"}
}
_BARRIER_OPTIONS = {
    "--pt-multiplier": {
        "type": float,
        "default": DEFAULT_RULE.pt_multiplier,
        "help": "take-profit distance in ATRs",
    },
    "--sl-multiplier": {
        "type": float,
        "default": DEFAULT_RULE.sl_multiplier,
        "help": "stop-loss distance in ATRs",
    },
}
_BOOSTING_OPTIONS = {
    "--trees": {
        "type": int,
        "default": DEFAULT_PARAMS.n_rounds,
        "help": "trees per class",
    },
    "--max-depth": {
        "type": int,
        "default": DEFAULT_PARAMS.max_depth,
        "help": "levels per tree",
    },
    "--learning-rate": {
        "type": float,
        "default": DEFAULT_PARAMS.learning_rate,
        "help": "weight of each tree",
    },
    "--max-bins": {
        "type": int,
        "default": DEFAULT_PARAMS.max_bins,
        "help": "quantile bins per input",
    },
    "--max-train-rows": {
        "type": int,
        "default": DEFAULT_PARAMS.max_train_rows,
        "help": "most rows fitted per model",
    },
}
_DOWNLOAD_OPTIONS = {
    "--watchlist": {"help": "table of the series to fetch"},
    "--symbols": {"nargs": "+", "help": "the symbols to fetch, instead of a watchlist"},
    "--timeframe": {
        "default": LIVE_TIMEFRAME,
        "help": "the candle length for --symbols",
    },
    "--first-month": {
        "type": _parse_month,
        "default": downloads.FIRST_MONTH,
        "metavar": "YYYY-MM",
    },
    "--last-month": {
        "type": _parse_month,
        "default": downloads.LAST_MONTH,
        "metavar": "YYYY-MM",
    },
    "--timeout": {
        "type": float,
        "default": downloads.TIMEOUT_SECONDS,
        "help": "seconds allowed per archive",
    },
}
_UNTIL_OPTION = {
    "--until": {
        "choices": ["labels", "models"],
        "default": "models",
        "help": "the last stage to run",
    }
}

COMMANDS = (
    Command(download, _BASE_URL_ARG | _ARCHIVES_ARG, _DOWNLOAD_OPTIONS),
    Command(validate, _ARCHIVES_ARG | _OUTPUT_ARG),
    Command(ingest, _ARCHIVES_ARG | _STORE_ARG),
    Command(ingest_csv, _CSV_LINES_ARG | _STORE_ARG),
    Command(
        import_files,
        {"folder": "folder of SYMBOL_TIMEFRAME_{raw,processed}.parquet files"}
        | _STORE_ARG,
        _SYMBOLS_OPTION,
    ),
    Command(merge, _ARCHIVES_ARG | _STORE_ARG),
    Command(backfill, _CSV_LINES_ARG | _STORE_ARG | _LABELS_ARG, _BARRIER_OPTIONS),
    Command(compact, _STORE_ARG),
    Command(features, _STORE_ARG | _FEATURES_ARG),
    Command(label, _FEATURES_ARG | _LABELS_ARG, _BARRIER_OPTIONS),
    Command(append_features, _CANDLES_ARG | _FEATURES_ARG),
    Command(update_labels, _CANDLES_ARG | _LABELS_ARG, _BARRIER_OPTIONS),
    Command(tail, _LABELS_ARG, _SYMBOLS_OPTION),
    Command(train, _LABELS_ARG | _MODELS_ARG, _SYMBOLS_OPTION | _BOOSTING_OPTIONS),
    Command(score, _FEATURES_ARG | _MODELS_ARG | _OUTPUT_ARG, _SYMBOLS_OPTION),
    Command(
        research,
        _ARCHIVES_ARG | {"folder": "folder for all datasets and models"},
        _BARRIER_OPTIONS | _BOOSTING_OPTIONS | _UNTIL_OPTION,
    ),
    Command(
        query,
        {"name": "query name", "data": "folder of input tables"},
        {"--output": {"help": "a new folder"}},
    ),
)
