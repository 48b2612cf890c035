"""Jobs that build the feature dataset from the candle store, and the labelled dataset from the features.

Each job writes to a path separate from its input, so a failed run leaves the input readable.
"""

from pyspark.sql import SparkSession

from wickline.operators.indicators import candle_features
from wickline.operators.labels import DEFAULT_RULE, BarrierRule, label_candles
from wickline.schema import CANDLE_COLUMNS
from wickline.sources.load_state import LoadState
from wickline.sources.location import require_disjoint_paths
from wickline.sources.origin import Lineage
from wickline.sources.table import Table


def build_features(spark: SparkSession, store_path: str, features_path: str) -> Table:
    """Compute the indicators for every stored series, overwriting any existing feature dataset."""
    features_table = _output(spark, store_path, features_path)
    store = Table(spark, store_path, what="candle store")
    candles_df = store.read().select(*CANDLE_COLUMNS)
    features_table.replace(candle_features(candles_df), clustered=True)
    Lineage(features_table).note_store(store, candles_df)
    return features_table


def build_labels(
    spark: SparkSession,
    features_path: str,
    labels_path: str,
    rule: BarrierRule = DEFAULT_RULE,
) -> Table:
    """Label every row of the feature dataset, overwriting any existing labelled dataset."""
    labels_table = _output(spark, features_path, labels_path)
    features_table = Table(spark, features_path, what="feature dataset")
    labels_table.replace(label_candles(features_table.read(), rule), clustered=True)
    Lineage(labels_table).note_dataset(features_table, vars(rule))
    return labels_table


def _output(spark: SparkSession, source_path: str, output_path: str) -> Table:
    require_disjoint_paths(spark, source_path, output_path)
    output_table = Table(spark, output_path)
    if LoadState(output_table).exists():
        raise ValueError(
            f"{output_path} grows load by load; rebuild the dataset in another location."
        )
    return output_table
