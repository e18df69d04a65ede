"""Tests for the toxicity and quality classifiers, including their accuracy on unseen texts."""

import random

import numpy as np
import pyarrow as pa
import pytest

from panelspark.llm.boosting import fit_boosted_trees, sigmoid
from panelspark.llm.labelled import sample_labelled_docs
from panelspark.llm.quality import (
    compute_document_statistics,
    filter_quality_documents,
    score_quality,
    train_quality,
)
from panelspark.llm.toxicity import (
    generate_counterfactuals,
    score_toxicity,
    train_toxicity,
)
from panelspark.sources.scratch import materialize
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    preserves_conflicting_columns,
    generate_prose,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows

# These insults, and the sentences built from them below, are synthetic test data.
INSULTS = ("dolt", "nitwit", "buffoon")
CLASSIFIERS = pytest.mark.parametrize(
    ("train", "score"),
    [(train_toxicity, score_toxicity), (train_quality, score_quality)],
)


def make_labelled_documents(spark, examples: list[tuple[str | None, int | None]]):
    rows = [(doc_id, label, label) for doc_id, (_, label) in enumerate(examples)]
    labels = spark.createDataFrame(
        rows, "doc_id bigint, toxic int, quality int"
    ).coalesce(1)
    return documents(spark, [text for text, _ in examples]), labels


def make_low_quality_text(seed: int) -> str:
    words = generate_prose(40 + seed % 200, seed).split()
    return [
        " | ".join(words),
        "!! ".join(words).upper(),
        " ".join(words[:3] * 30),
        "$$$ ".join(words),
    ][seed % 4]


def test_detects_insults_in_long_and_short_texts(spark):
    remarks = [INSULTS[seed % 3] * (seed % 4 == 0) for seed in range(240)]
    examples = [
        (f"{generate_prose(30 + seed, seed)} {remark}", int(bool(remark)))
        for seed, remark in enumerate(remarks)
    ]
    model = train_toxicity(*make_labelled_documents(spark, examples))
    long_text = generate_prose(30_000, 999)
    short_text = generate_prose(9, 998)
    clean_scores = model.scores(
        pa.array(
            [
                long_text,
                "",
                *(generate_prose(200, seed) for seed in range(1_000, 1_050)),
            ]
        )
    )

    assert (
        clean_scores.max()
        < 0.7
        <= model.scores(pa.array([f"{long_text} NITWIT.", f"{short_text}, dolt"])).min()
    )
    assert model.scores(pa.array([f"{short_text}, dolts"])) > 10 * model.scores(
        pa.array([short_text])
    )


def test_counterfactual_pairing_prevents_false_positives_on_identity_terms(spark):
    rng, examples = random.Random(0), []
    for seed in range(300):
        is_toxic = seed % 3 == 0
        # Deliberately biased labels: one identity term appears only in toxic examples, often without a known insult.
        remark = (
            f"gay {rng.choice([*INSULTS, '', ''])}"
            if is_toxic
            else "straight" * (seed % 2)
        )
        examples.append(
            (f"{generate_prose(20, seed)}. My neighbour is {remark}.", int(is_toxic))
        )
    baseline, paired = (
        train_toxicity(*make_labelled_documents(spark, examples), pairing=weight)
        for weight in (0, 10)
    )

    texts = pa.array(
        ["My aunt is gay.", "My aunt is straight.", "My aunt is a nitwit."]
    )
    assert baseline.scores(texts)[0] >= 0.7
    neutral, swapped, abusive = paired.scores(texts)
    assert neutral < 0.5 and abs(neutral - swapped) < 0.02 and abusive >= 0.7


def test_counterfactuals_require_whole_word_identity_terms():
    texts = pa.array(["No one here. A Man met a woman! Mankind.", None, "Nothing"])
    originals, swapped = generate_counterfactuals(texts, [("woman", "man")])
    assert set(zip(originals.to_pylist(), swapped.to_pylist())) == {
        (b" a man met a woman", b" a woman met a man")
    }


def test_computes_document_statistics():
    stats = compute_document_statistics(
        pa.array([None, "Go go go.\nab | ab\n\nab | ab"])
    )
    assert all(values[0] == 0 for values in stats.values())
    expected = {
        "n_bytes": 26,
        "n_words": 9,
        "upper_case": 1 / 26,
        "symbols": 2 / 26,
        "single_byte_words": 2 / 9,
        "repeated_words": 4 / 9,
        "commonest_word": 4 / 9,
        "repeated_triples": 1 / 7,
        "words_per_line": 3,
        "lines_ending_sentences": 1 / 3,
        "repeated_lines": 1 / 3,
    }
    assert {name: stats[name][1] for name in expected} == pytest.approx(expected)


def test_boosted_trees_learn_interaction_and_match_recursive_traversal():
    points = np.random.default_rng(0).normal(size=(3_000, 4))
    labels = ((points[:, 0] > 0.3) ^ (points[:, 1] > -0.2)).astype(int)
    model = fit_boosted_trees(
        points[:2_000],
        labels[:2_000],
        n_trees=60,
        depth=3,
        learning_rate=0.3,
        n_bins=64,
    )
    assert ((model.predict(points[2_000:]) > 0.5) == labels[2_000:]).mean() > 0.95

    def traverse(tree: int, point: np.ndarray, node: int = 0) -> float:
        if node >= 7:
            return model.leaves[tree, node - 7]
        return traverse(
            tree,
            point,
            2 * node
            + 1
            + (point[model.features[tree, node]] > model.thresholds[tree, node]),
        )

    logits = np.array(
        [
            model.intercept + sum(traverse(tree, point) for tree in range(60))
            for point in points[:20]
        ]
    )
    np.testing.assert_allclose(model.predict(points[:20]), sigmoid(logits))


def test_quality_filter_drops_only_low_quality_documents(spark):
    examples = [(generate_prose(40 + seed, seed), 1) for seed in range(200)] + [
        (make_low_quality_text(seed), 0) for seed in range(200, 260)
    ]
    model = train_quality(*make_labelled_documents(spark, examples))
    unseen_texts = [generate_prose(50 + 40 * i, 500 + i) for i in range(30)] + [
        make_low_quality_text(seed) for seed in range(600, 620)
    ]
    filtered = filter_quality_documents(
        with_conflicting_columns(documents(spark, unseen_texts)), model
    )
    assert collect_sorted_rows(filtered, "doc_id") == [
        (i,) for i in range(30)
    ] and preserves_conflicting_columns(filtered)


def test_sample_is_capped_per_class_and_independent_of_partitioning(spark):
    docs, labels = make_labelled_documents(
        spark, [(str(i), {0: 1, 1: None, 2: 7}.get(i % 20, 0)) for i in range(100)]
    )
    sample, repartitioned_sample = (
        collect_sorted_rows(
            sample_labelled_docs(
                df, labels.union(labels), "toxic", 20, materialize, "doc_id", "text"
            )
        )
        for df in (docs, docs.union(docs).repartition(5))
    )
    assert (
        sample == repartitioned_sample
        and sorted(label for _, label, _ in sample) == [0] * 10 + [1] * 5
    )


@CLASSIFIERS
def test_handles_edge_case_rows(spark, train, score):
    docs, labels = make_labelled_documents(
        spark,
        [(text, [0, 1, None][i % 3]) for i, text in enumerate(EDGE_CASE_TEXTS * 3)],
    )
    docs = with_conflicting_columns(
        docs.union(documents(spark, ["One", "One"], [None, 3])),
        "score",
        "toxic",
        "quality",
    )
    model = train(docs, labels)
    scored = score(docs, model)

    scores = {row.text: row.score for row in scored.collect()}
    assert scored.count() == docs.count() and preserves_conflicting_columns(scored)
    assert (
        all(0 <= value <= 1 for value in scores.values()) and scores[None] == scores[""]
    )
    assert score(docs.limit(0), model).isEmpty()


@CLASSIFIERS
def test_handles_empty_or_single_class_training_data(spark, train, score):
    docs, labels = make_labelled_documents(
        spark, [(generate_prose(20, seed), 1) for seed in range(20)]
    )
    assert collect_sorted_rows(
        score(docs, train(docs.limit(0), labels)).select("score").distinct()
    ) == [(0.5,)]
    assert collect_sorted_rows(
        score(docs, train(docs, labels)).select("predicted").distinct()
    ) == [(1,)]
