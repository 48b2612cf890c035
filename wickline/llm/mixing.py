"""Weighted mixing of data sources with exact word budgets.

Documents are sorted by source and a pseudo-random hash key. Their cumulative word count is computed over
equal-sized range partitions, so a large source is spread across many tasks. Each source is repeated for as many
full epochs as fit in its budget, and the final partial epoch is truncated where the budget runs out.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wickline.llm.prefix_sums import with_prefix_sum
from wickline.llm.rows import (
    join_rows_by_key,
    with_row_key,
    nulls_last_key,
    quote_identifier,
)
from wickline.llm.words import (
    WHITESPACE_PATTERN,
    WORD_PATTERN,
    count_words,
    sanitize_text,
)
from wickline.operators.joins import LookupTable
from wickline.scratch import materialize


@dataclass(frozen=True)
class MixtureConfig:
    """Settings for a mixture of ``scale`` times the corpus word count, allocated to sources by weight.

    ``weights`` maps sources to weights; unlisted sources get 0. If it is a sequence, its values are assigned
    round-robin to the sources in code point order, nulls last. Each source is used at most ``max_epochs``
    times; any shortfall is redistributed by weight to the other sources, up to their capacity.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    scale: float = 1.0
    max_epochs: int = 1
    seed: int = 0

    def __post_init__(self) -> None:
        weights = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not weights or min(*weights, self.scale) < 0 or self.max_epochs < 1:
            raise ValueError(
                "A mixture needs weights, no negative weight or scale, and at least one epoch."
            )


def plan_mix(
    docs: DataFrame,
    config: MixtureConfig,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """Compute how many words to sample from each document.

    Returns one row per input row: ``doc_id``, ``size``, ``source_size``, ``target``, ``taken`` and ``source``.
    All sizes are word counts. ``taken`` includes repeated epochs and sums to the source's rounded ``target``;
    at most one document per source is truncated. Null texts have zero words, a null source is treated as its
    own source, and duplicate rows are separate documents. The plan is deterministic and independent of the
    input partitioning. Empty input produces an empty result.
    """
    text = sanitize_text(text_col)
    doc_sizes = materialize(
        docs.select(
            F.col(id_col).alias("doc_id"),
            nulls_last_key(F.col(source_col)).alias("source"),
            count_words(text).alias("size"),
            F.xxhash64(F.lit(config.seed), id_col, text).alias("key"),
        )
    )
    doc_offsets = with_prefix_sum(
        doc_sizes, ["source", "key", "doc_id"], "size", "before"
    )
    source_aggs = F.sum("size").alias("source_size"), F.min("before").alias("start")
    sources = materialize(doc_offsets.groupBy("source").agg(*source_aggs))
    targets = LookupTable(
        _with_targets(_with_weights(sources, config.weights), config),
        ["source"],
        stored=True,
    )

    budget = F.round("target").cast("long")
    words_per_epoch = F.greatest("source_size", F.lit(1))
    remaining_budget = F.greatest(
        budget % words_per_epoch - (F.col("before") - F.col("start")), F.lit(0)
    )
    words_taken = F.call_function("div", budget, words_per_epoch) * F.col(
        "size"
    ) + F.least("size", remaining_budget)
    return targets.join(doc_offsets, spread_by="before").select(
        "doc_id",
        "size",
        "source_size",
        "target",
        words_taken.alias("taken"),
        F.col("source.value").alias("source"),
    )


def mix(
    docs: DataFrame,
    config: MixtureConfig,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """Return the rows selected by :func:`plan_mix`, with all their columns, repeated once per epoch.

    The text that exhausts a source's budget is truncated at a word boundary. Texts without words are dropped.
    """
    keyed_rows = with_row_key(docs, id_col)
    plan = plan_mix(
        keyed_rows,
        config,
        "key",
        f"row.{quote_identifier(text_col)}",
        f"row.{quote_identifier(source_col)}",
    )
    selected = plan.filter("taken > 0").select(
        F.col("doc_id").alias("key"), "size", "taken"
    )
    text = F.col("row")[text_col]
    words_left = F.col("words_left")
    truncated_text = F.when(
        words_left < F.col("size"), _truncate_to_words(text, words_left)
    ).otherwise(text)
    return (
        join_rows_by_key(keyed_rows, selected)
        .withColumn(
            "words_left", F.explode(F.sequence("taken", F.lit(1), -F.col("size")))
        )
        .select(
            F.col("row")
            .withField(quote_identifier(text_col), truncated_text)
            .alias("row")
        )
        .select("row.*")
    )


def _with_weights(
    sources: DataFrame, weights: Mapping[str | None, float] | Sequence[float]
) -> DataFrame:
    if isinstance(weights, Mapping):
        rows = [
            ((name is None, name), float(weight)) for name, weight in weights.items()
        ]
        weights_df = sources.sparkSession.createDataFrame(
            rows, sources.select("source", F.lit(0.0).alias("weight")).schema
        )
        return sources.join(weights_df, "source", "left").fillna(0.0, "weight")
    indexed = with_prefix_sum(
        sources.withColumn("one", F.lit(1)), ["source"], "one", "number"
    )
    assigned_weight = F.get(
        F.lit([float(weight) for weight in weights]),
        (F.col("number") % len(weights)).cast("int"),
    )
    return indexed.select(*sources.columns, assigned_weight.alias("weight"))


def _with_targets(sources: DataFrame, config: MixtureConfig) -> DataFrame:
    """Add each source's ``target`` word count, computed by water-filling.

    The words per unit of weight are increased until the sources with spare capacity cover the shortfall of
    the exhausted ones.
    """
    capacity = (F.col("source_size") * config.max_epochs).cast("double")
    weight = F.col("weight")
    words_per_weight = 0.0
    is_exhausted = F.lit(False)
    prev_n_exhausted = -1
    while True:
        n_words, n_exhausted, exhausted_words, remaining_weight = sources.agg(
            F.sum("source_size"),
            F.count_if(is_exhausted),
            F.zeroifnull(F.sum(F.when(is_exhausted, capacity))),
            # Sum as decimals so the result does not depend on aggregation order.
            F.sum(F.when(~is_exhausted, weight.cast("decimal(38, 18)"))).cast("double"),
        ).first()
        if n_exhausted <= prev_n_exhausted or not remaining_weight:
            return sources.withColumn(
                "target", F.least(capacity, words_per_weight * weight)
            )
        words_per_weight = (config.scale * n_words - exhausted_words) / remaining_weight
        is_exhausted = words_per_weight * weight > capacity
        prev_n_exhausted = n_exhausted


def _truncate_to_words(text: Column, n_words: Column) -> Column:
    return F.regexp_substr(
        text,
        F.concat(
            F.lit(f"^(?:{WHITESPACE_PATTERN}*+{WORD_PATTERN}+){{"),
            n_words.cast("string"),
            F.lit("}+"),
        ),
    )
