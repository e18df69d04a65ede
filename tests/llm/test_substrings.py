"""Tests for substring deduplication against a reference that tracks all previously seen word windows."""

import random

import pyarrow as pa
import pytest

from panelspark.llm.substrings import (
    _flag_shared_anchors,
    deduplicate_substrings,
    remove_repeated_spans,
    find_repeated_spans,
)
from panelspark.session import overridden
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    WORD,
    documents,
    preserves_conflicting_columns,
    generate_prose,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows


def reference_removals(texts: list[str | None], window: int) -> list[set[int]]:
    seen, removals = set(), []
    for words in (WORD.findall(text or "") for text in texts):
        removals.append(set())
        for start in range(len(words) - window + 1):
            ngram = tuple(words[start : start + window])
            if ngram in seen:
                removals[-1].update(range(start, start + window))
            seen.add(ngram)
    return removals


def make_corpus() -> list[str | None]:
    """Build a corpus with a passage in a third of texts, near-window-length repeats, and periodic or a/b-only texts."""
    rng = random.Random(0)
    boilerplate = generate_prose(45, 0)
    texts = [
        f"{generate_prose(30, seed)} {boilerplate * (seed % 3 == 0)} {generate_prose(seed % 7, -seed)}"
        for seed in range(1, 120)
    ]
    for length in (19, 20, 21):
        texts += [
            f"before{copy} {generate_prose(length, 1_000 + length)} after{copy}"
            for copy in range(2)
        ]
    texts += [f"tick{length} " * length for length in range(19, 24)] + [
        "x y z " * 30,
        boilerplate.upper(),
    ]
    texts += [" ".join(rng.choices("ab", [9, 1], k=150)) for _ in range(10)]
    return [*texts, *EDGE_CASE_TEXTS, texts[5].replace(" ", "\n\t")]


@pytest.mark.parametrize(
    ("window", "group_suffixes", "groups_per_wave"),
    [(20, 500_000, 100), (20, 300, 12), (5, 900, 100), (1, 900, 100)],
)
def test_spans_are_maximal_and_match_brute_force(
    spark, window, group_suffixes, groups_per_wave
):
    texts = make_corpus()
    limits = {"group_suffixes": group_suffixes, "groups_per_wave": groups_per_wave}
    spans = dict(
        find_repeated_spans(documents(spark, texts), window, **limits).collect()
    )
    for doc_id, removed in enumerate(reference_removals(texts, window)):
        starts = sorted(offset for offset in removed if offset - 1 not in removed)
        ends = sorted(offset + 1 for offset in removed if offset + 1 not in removed)
        assert [tuple(span) for span in spans.get(doc_id, [])] == list(
            zip(starts, ends)
        )


@pytest.mark.parametrize("keep_layout", [True, False])
def test_removes_only_words_in_repeated_spans(spark, keep_layout):
    texts = make_corpus()
    result = remove_repeated_spans(
        with_conflicting_columns(documents(spark, texts), "n_words"),
        keep_layout=keep_layout,
    )
    assert preserves_conflicting_columns(result)
    for row, text, removed in zip(
        result.orderBy("doc_id").collect(),
        texts,
        reference_removals(texts, 20),
        strict=True,
    ):
        words = WORD.findall(text or "")
        expected_words = [
            word for offset, word in enumerate(words) if offset not in removed
        ]
        assert (row.n_words, row.n_removed, WORD.findall(row.text or "")) == (
            len(words),
            len(removed),
            expected_words,
        )
        if text is None or (keep_layout and not removed):
            assert row.text == text
        elif not keep_layout:
            assert row.text == " ".join(expected_words)


def test_finds_repeated_spans_across_arrow_batches(spark):
    texts = make_corpus()
    with overridden(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "4"}):
        actual = collect_sorted_rows(
            remove_repeated_spans(documents(spark, texts)), "doc_id", "n_removed"
        )
    assert actual == list(enumerate(map(len, reference_removals(texts, 20))))


def test_hot_anchor_is_emitted_once_per_task():
    def make_batch(*anchors: int) -> pa.RecordBatch:
        hashes = {
            "anchor": pa.array(anchors, pa.uint64()),
            "draw": pa.array([99] * len(anchors), pa.uint64()),
        }
        return pa.record_batch(
            hashes | dict.fromkeys(("id", "first", "n_more"), [0] * len(anchors))
        )

    flagged = pa.Table.from_batches(
        _flag_shared_anchors(
            iter([make_batch(7, 1, 7), make_batch(7, 2), make_batch(3, 7, 7)])
        )
    )
    assert flagged["anchor"].to_pylist() == [7, 1, 99, 99, 2, 3, 99, 99]
    assert flagged["is_shared"].to_pylist() == [
        True,
        False,
        True,
        True,
        False,
        False,
        True,
        True,
    ]


def test_handles_whitespace_fully_duplicated_documents_and_edge_case_ids(spark):
    rows = [
        (1, "a b c"),
        (1, "a b c"),
        (2, "x\ta b  c\ny"),
        (3, "a b c  z "),
        (4, "a b\nc"),
        (None, "a b c"),
        (5, ""),
    ]
    docs = documents(spark, [text for _, text in rows], [doc_id for doc_id, _ in rows])
    expected = [
        (None, "a b c"),
        (1, "a b c"),
        (1, "a b c"),
        (2, "x\ny"),
        (3, "z "),
        (5, ""),
    ]

    assert collect_sorted_rows(deduplicate_substrings(docs, window=3)) == expected
    assert deduplicate_substrings(docs.limit(0)).isEmpty()
