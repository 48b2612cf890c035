"""Language identification with a byte-level convolutional neural network (CNN).

The network is trained on a bounded sample of labelled byte windows. Inference scores every window of every
text within its existing partition, so it requires no shuffle.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wickline.llm.batches import (
    Ragged,
    iter_chunk_bounds,
    chunk_batches,
    release_memory,
)
from wickline.llm.byte_cnn import PADDING_ID, ByteCnn, CnnConfig
from wickline.llm.rows import uniform_hash
from wickline.llm.words import sanitize_text

UNDETERMINED = "und"
MAX_LANGUAGES = 10_000
_LETTER_PATTERN = r"\p{L}"
_WINDOWS_PER_TEXT = 4


@dataclass(frozen=True)
class LanguageModel:
    """A language classifier and its class labels. ``network`` is ``None`` if there was no usable training data."""

    languages: tuple[str, ...]
    network: ByteCnn | None

    def predict(self, text_col: str = "text") -> Column:
        """Return a struct column with the predicted language, ``lang_pred``, and its ``score``.

        The score is the language's mean probability over all bytes of the text. Ties go to the language that
        sorts first. Texts that are null or contain no letters get ``und`` with score 0, as do all texts if
        the model has no languages.
        """

        def predict_batch(texts: pa.Array) -> pa.Array:
            predictions = pa.concat_arrays(
                [
                    self._predict(texts[start:end])
                    for start, end in iter_chunk_bounds(texts)
                ]
            )
            release_memory()
            return predictions

        return F.arrow_udf(predict_batch, "lang_pred string, score double")(
            sanitize_text(text_col)
        )

    def _predict(self, texts: pa.Array) -> pa.Array:
        scores = np.zeros((len(texts), 1 + len(self.languages)))
        if self.network is not None:
            design = self.network.design
            text_bytes = Ragged.from_binary(texts)
            windows, text_indices = design.windows(text_bytes)
            weights = (
                np.count_nonzero(windows[:, : design.window] != PADDING_ID, axis=1)
                / text_bytes.lengths[text_indices]
            )
            np.add.at(
                scores[:, 1:],
                text_indices,
                self.network.probabilities(windows) * weights[:, None],
            )
            scores *= pc.match_substring_regex(texts, _LETTER_PATTERN).to_numpy(
                zero_copy_only=False
            )[:, None]
        labels = pa.array([UNDETERMINED, *self.languages]).take(scores.argmax(axis=1))
        return pa.StructArray.from_arrays(
            [labels, np.minimum(scores.max(axis=1), 1)], ["lang_pred", "score"]
        )


def train_language_model(
    labelled_df: DataFrame,
    design: CnnConfig = CnnConfig(),
    max_windows: int = 40_000,
    text_col: str = "text",
    lang_col: str = "lang",
) -> LanguageModel:
    """Train the network on at most ``max_windows`` distinct windows, hash-sampled evenly across languages.

    Rows with a null language or no letters are ignored. The resulting model is deterministic and independent
    of the input partitioning.
    """
    texts = (
        labelled_df.select(
            F.col(lang_col).cast("string").alias("lang"),
            sanitize_text(text_col).alias("text"),
        )
        .filter(F.col("lang").isNotNull() & F.col("text").rlike(_LETTER_PATTERN))
        .withColumn("draw", uniform_hash("text"))
    )
    stats_df = texts.groupBy("lang").agg(
        F.approx_count_distinct("draw").alias("n_texts"), F.min("draw").alias("least")
    )
    lang_stats = stats_df.limit(MAX_LANGUAGES + 1).toArrow()
    if len(lang_stats) > MAX_LANGUAGES:
        raise ValueError(
            f"{lang_col} has more than {MAX_LANGUAGES} values, so it can hardly name languages."
        )
    if len(lang_stats) == 0:
        return LanguageModel((), None)

    texts_per_language = max_windows / _WINDOWS_PER_TEXT / len(lang_stats)
    is_sampled = F.col("draw") <= F.greatest(
        texts_per_language / F.col("n_texts"), "least"
    )
    sampled_texts = texts.join(
        F.broadcast(labelled_df.sparkSession.createDataFrame(lang_stats)), "lang"
    ).filter(is_sampled)
    windows = sampled_texts.mapInArrow(
        partial(_sample_windows, design), "lang string, window binary"
    ).distinct()
    sample = windows.orderBy(F.xxhash64("lang", "window")).limit(max_windows).toArrow()
    languages, labels = np.unique(sample["lang"].to_numpy(), return_inverse=True)
    input_ids = Ragged.from_binary(sample["window"], np.uint16).values.reshape(
        -1, design.span
    )
    return LanguageModel(
        tuple(languages), ByteCnn(design, len(languages)).fit(input_ids, labels)
    )


def identify_languages(
    docs: DataFrame,
    model: LanguageModel,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return ``doc_id``, ``lang_pred`` and ``score`` for each input row; see :meth:`LanguageModel.predict`.

    Null and duplicate ids are passed through unchanged. Empty input produces an empty result.
    """
    predictions = docs.select(
        F.col(id_col).alias("doc_id"), model.predict(text_col).alias("found")
    )
    return predictions.select("doc_id", "found.*")


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float, text_col: str = "text"
) -> DataFrame:
    """Return the rows, unchanged, that are classified as a known language with a score of at least ``min_score``."""
    scored = docs.select(
        F.struct("*").alias("row"), model.predict(text_col)["score"].alias("score")
    )
    return scored.filter(F.nullifzero("score") >= min_score).select("row.*")


def _sample_windows(
    design: CnnConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Sample a few evenly spaced windows from each text, starting at an offset derived from the text's hash."""
    for chunk in chunk_batches(batches, "text"):
        windows, text_indices = design.windows(Ragged.from_binary(chunk["text"]))
        counts = np.bincount(text_indices)
        start = chunk["draw"].to_numpy() * 2**40 % 1
        fractions = (start[:, None] + np.arange(_WINDOWS_PER_TEXT)) / _WINDOWS_PER_TEXT
        selected = np.unique(
            (np.cumsum(counts) - counts)[:, None]
            + (fractions * counts[:, None]).astype(np.int64)
        )
        sample = Ragged(
            windows[selected].ravel(), design.span * np.arange(len(selected) + 1)
        )
        yield pa.record_batch(
            {
                "lang": chunk["lang"].take(text_indices[selected]),
                "window": sample.to_binary(),
            }
        )
