"""Pipeline that turns raw documents into a tokenised training mix.

Each stage takes a Spark session, the previous stage's output and the data directory. Every stage except
the last preserves the schema of ``documents``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wickline.llm.exact_dedup import exact_duplicates
from wickline.llm.language_id import filter_by_language_score, train_language_model
from wickline.llm.mixing import mix
from wickline.llm.near_dedup import near_duplicates
from wickline.llm.queries import MIXTURE, read_table, round_trip_digests
from wickline.llm.rows import deduplicate_rows
from wickline.scratch import materialize

# Allow mixed-language text, as long as a single language accounts for at least half of it.
MIN_LANGUAGE_SCORE = 0.5


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language classifier on the labelled documents and drop those that match no known language.

    Texts that are null or contain no letters are dropped. If no document is labelled, the result is empty.
    """
    return filter_by_language_score(
        docs, train_language_model(docs), MIN_LANGUAGE_SCORE
    )


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate on text, ignoring whitespace. Keep the longest text, breaking ties by smallest id."""
    return deduplicate_rows(docs, exact_duplicates)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate cluster."""
    return deduplicate_rows(docs, near_duplicates)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample and truncate documents to meet each source's target word share. Repeated rows keep their id."""
    return mix(docs, MIXTURE).withColumn("n_chars", F.length("text").cast("long"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode and decode each row, returning its token count and digests of its token ids and decoded text."""
    return round_trip_digests(docs)


PIPELINE_STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("source_mixing", mix_sources),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each output as Parquet in the shared directory."""
    docs = read_table(spark, sf_dir)
    for _, stage in PIPELINE_STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
