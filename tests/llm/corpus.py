"""Synthetic test documents, including edge cases."""

import os
import random

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Names that collide with the operators' internal columns, plus some that need quoting.
CONFLICTING_COLUMN_NAMES = (
    "key",
    "row",
    "id",
    "size",
    "kept",
    "score",
    "node",
    "head",
    "content",
    "position",
    "salt",
    "a.b",
    "x`y",
)

# Synthetic texts covering edge cases in splitting, Unicode and special tokens.
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\n\v\f\r ",
    "a",
    "It's  what we've\n\nsaid, 'til they'd ''s 'RE 're'll",
    "no\u00a0break\u2003wide\u3000\u3000end\u0085next\x1csep \u00a0x",
    "Cafe\u0301 \u0301 ΟΔΥΣΣΕΥΣ İstanbul ǅ ẞ",
    "12,345.6 ½ ٣٤ x²",
    "漢字かな 한글 🙂👩\u200d👩\u200d👧 \U0001e4d0 \U00016d43",
    "one<|endoftext|>two <|endoftext|> <|startoftext|><|endoftext|>'s <|ENDOFTEXT|> <|endoftext",
    "|>tail  ",
    "nul\x00byte \ufffd \ufeff",
    "a" * 5001 + " " * 300 + "=" * 777,
]


def generate_text(n_words: int, seed: int) -> str:
    """Generate random words from a vocabulary large enough to avoid accidental n-gram overlap between texts."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("aeioubdfgklmnprst", k=rng.randint(2, 7)))
        for _ in range(n_words)
    )


def replace_words(text: str, step: int, prefix: str, start: int = 0) -> str:
    """Replace every ``step``-th word, beginning at ``start``, with ``prefix`` followed by the word's index."""
    words = text.split()
    words[start::step] = (
        f"{prefix}{index}" for index in range(start, len(words), step)
    )
    return " ".join(words)


def make_documents_df(
    spark: SparkSession, rows: list[tuple], schema: str = "doc_id long, text string"
) -> DataFrame:
    """Create a DataFrame of up to three partitions, with extra columns to expose name collisions and quoting bugs."""
    df = spark.createDataFrame(rows, schema).coalesce(3)
    return df.select(
        "*", *(F.lit("extra").alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


def collect_sorted(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, sorted with nulls last."""
    return sort_nulls_last(
        tuple(row) for row in df.select(*columns or df.columns).collect()
    )


def sort_nulls_last(rows) -> list[tuple]:
    return sorted(rows, key=lambda row: [(value is None, value) for value in row])


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in ("documents", "pages"):
            connection.read_parquet(
                os.path.join(data_dir, f"{name}.parquet")
            ).create_view(name)
        return connection.sql(sql).to_arrow_table()
