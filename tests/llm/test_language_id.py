import random

import numpy as np
import pytest

from tests.explaining import get_plan_nodes
from tests.llm.corpus import EDGE_CASE_TEXTS, collect_sorted, make_documents_df
from wickline.llm import queries
from wickline.llm.byte_cnn import ByteCnn, CnnConfig
from wickline.llm.language_id import (
    identify_languages,
    filter_by_language_score,
    train_language_model,
)

SCHEMA = "doc_id long, text string, lang string"
FAST_CONFIG = CnnConfig(steps=80, batch_size=32)
# Synthetic languages. The first two share an alphabet, so only character order distinguishes them.
SYLLABLES = {
    "up": ["abc", "def", "ghi"],
    "down": ["cba", "fed", "ihg"],
    "greek": ["αβ", "γδε", "ζη"],
}


def generate_language_text(lang, n_words, seed=0):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=2)) for _ in range(n_words))


LABELLED_ROWS = [
    (seed, generate_language_text(lang, 5 + 3 * seed, seed), lang)
    for lang in SYLLABLES
    for seed in range(25)
]
LABELLED_ROWS += [
    (None, None, "up"),
    (1, "123", "digits"),
    (2, generate_language_text("up", 9), None),
    *[LABELLED_ROWS[0]] * 50,
]


@pytest.fixture(scope="module")
def model(spark):
    return train_language_model(
        make_documents_df(spark, LABELLED_ROWS, SCHEMA), FAST_CONFIG
    )


def test_gradients_match_finite_differences():
    config = CnnConfig(window=9, filters_per_width=2, embedding_size=3)
    rng = np.random.default_rng(0)
    network = ByteCnn(config, n_classes=3)
    network.output = rng.normal(size=network.output.shape)
    for name in ("embedding", "kernel", "kernel_bias", "output_bias"):
        setattr(network, name, getattr(network, name).astype(float))
    windows = rng.integers(6, size=(5, config.span))
    labels = np.array([0, 1, 2, 1, 0])
    for param, gradient in zip(
        network.parameters, network.gradients(windows, labels), strict=True
    ):
        direction = rng.normal(size=param.shape) * (gradient != 0)
        losses = []
        for step in (1e-6, -2e-6, 1e-6):
            param += step * direction
            losses.append(
                -np.log(network.probabilities(windows)[np.arange(5), labels]).mean()
            )
        assert direction.any()
        assert (losses[0] - losses[1]) / 2e-6 == pytest.approx(
            (gradient * direction).sum(), rel=1e-4
        )


def test_prediction_uses_full_text(spark, model):
    mixed_language_text = f"{generate_language_text('up', 60_000)} {generate_language_text('down', 90_000)}"
    rows = [
        (1, generate_language_text("up", 30, 99), "down"),
        (2, generate_language_text("greek", 30, 99), None),
        (None, mixed_language_text, "up"),
    ]
    predictions_df = identify_languages(make_documents_df(spark, rows, SCHEMA), model)
    assert model.languages == ("down", "greek", "up")
    expected_scores = [pytest.approx(score, abs=0.05) for score in (1, 1, 0.6)]
    assert collect_sorted(predictions_df) == list(
        zip([1, 2, None], ["up", "greek", "down"], expected_scores, strict=True)
    )
    assert "Exchange" not in get_plan_nodes(predictions_df)


def test_texts_without_letters_are_undetermined(spark, model):
    texts = [*EDGE_CASE_TEXTS, "12 + 3 = ½ 🙂"]
    docs = make_documents_df(spark, list(enumerate(texts)))
    ids_with_letters = [
        doc_id for doc_id, text in enumerate(texts) if any(map(str.isalpha, text or ""))
    ]
    for doc_id, lang, score in collect_sorted(identify_languages(docs, model)):
        assert (
            (lang in model.languages and 1 / 3 <= score <= 1)
            if doc_id in ids_with_letters
            else (lang, score) == ("und", 0)
        )
    filtered_df = filter_by_language_score(docs, model, min_score=0)
    assert filtered_df.dtypes == docs.dtypes
    assert collect_sorted(filtered_df, "doc_id") == [
        (doc_id,) for doc_id in ids_with_letters
    ]


def test_training_is_independent_of_partitioning(spark, model):
    retrained_model = train_language_model(
        make_documents_df(spark, LABELLED_ROWS[::-1], SCHEMA).repartition(5),
        FAST_CONFIG,
    )
    assert all(
        map(
            np.array_equal, model.network.parameters, retrained_model.network.parameters
        )
    )


def test_handles_empty_input(spark, model):
    empty_df = make_documents_df(spark, [], SCHEMA)
    assert identify_languages(empty_df, model).collect() == []
    assert collect_sorted(
        identify_languages(
            make_documents_df(spark, [(1, "abc")]), train_language_model(empty_df)
        )
    ) == [(1, "und", 0)]


def test_held_out_accuracy_on_sample_data(spark, data_dir, sample_documents):
    labels = {row["doc_id"]: row["lang"] for row in sample_documents}
    held_out = (
        queries.languages(spark, data_dir)
        .filter("held_out AND lang_pred != 'und'")
        .collect()
    )
    assert len(held_out) > 150
    assert np.mean([row.lang_pred == labels[row.doc_id] for row in held_out]) > 0.95
