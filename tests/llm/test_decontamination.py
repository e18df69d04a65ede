"""Tests for benchmark decontamination against a brute-force comparison of all document and item offsets."""

import random
import re
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from panelspark.llm.decontamination import (
    decontaminate,
    find_contamination,
    build_suffix_array,
)
from panelspark.operators.bounded import create_literal_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    preserves_conflicting_columns,
    lower_ascii,
    generate_prose,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
ITEM_SCHEMA = "item_id bigint, text string"


def reference_contamination(
    text: str | None, items: list[tuple]
) -> tuple[int, list[int], set[tuple]]:
    words = WORD.findall(lower_ascii(text))
    hits = set()
    matches = {}
    for item_id, item_text in items:
        item_words = WORD.findall(lower_ascii(item_text))
        for start in range(len(words)):
            for item_start in (
                offset for offset, word in enumerate(item_words) if word == words[start]
            ):
                length = len(
                    commonprefix(
                        [
                            words[start : start + len(item_words)],
                            item_words[item_start:],
                        ]
                    )
                )
                if length >= min(10, len(item_words)):
                    hits.update(range(start, start + length))
                    matches.setdefault(item_id and str(item_id), []).append(
                        (-length, start, item_start)
                    )
    longest = {key: min(item_matches) for key, item_matches in matches.items()}
    return (
        len(words),
        sorted(hits),
        {
            (key, -neg_length, *offsets)
            for key, (neg_length, *offsets) in longest.items()
        },
    )


@settings(deadline=None)
@given(
    st.lists(st.sampled_from([0, 1, 1, 1, 1, 1, 2]), max_size=80), st.integers(1, 20)
)
def test_suffix_array_is_sorted_to_requested_depth(symbols, depth):
    symbols = [*symbols, 0]
    suffix_array = build_suffix_array(np.array(symbols, np.int32), depth).tolist()
    prefixes = [
        symbols[start : symbols.index(0, start)][:depth] for start in suffix_array
    ]
    assert (
        prefixes == sorted(prefixes)
        and sorted(suffix_array) == np.flatnonzero(symbols).tolist()
    )


@pytest.mark.parametrize("block_bytes", [1 << 20, 500])
def test_hits_and_longest_matches_equal_brute_force(spark, block_bytes):
    rng = random.Random(0)
    first = generate_prose(40, 1).split()
    second = generate_prose(25, 2).split()
    items = [
        (9, " ".join(first)),
        (10, " ".join(second)),
        (11, " ".join(first[:15] + second[:15])),
        (12, "Two words"),
    ]
    items += [
        (12, "again " * 12),
        (13, " ".join(rng.choices("ab", k=40))),
        (14, "?!"),
        (15, None),
        (None, "one"),
    ]
    texts = [
        f"{generate_prose(20, n)} {' '.join(first[3 : 3 + n])} x{n}"
        for n in (9, 10, 11, 37)
    ]
    texts += [
        "-".join(second).replace("ka", "KA"),
        " ".join(first[:12] + ["x"] + first),
    ]
    texts += [" ".join(first[-5:] + second[:5]), "two words " + "again " * 11]
    texts += [
        " ".join(first[:5]),
        " ".join(first[5:10]),
        " ".join(rng.choices("ab", k=900)),
        *EDGE_CASE_TEXTS,
    ]
    docs = documents(spark, [*texts, texts[1]], [*range(len(texts)), 1])

    actual = find_contamination(
        docs, create_literal_df(spark, items * 2, ITEM_SCHEMA), block_bytes=block_bytes
    ).collect()
    assert sorted(row.doc_id for row in actual) == sorted([*range(len(texts)), 1])
    for row in actual:
        assert len(row.matches) == len(set(row.matches))
        assert (
            row.n_words,
            row.hit_words,
            set(map(tuple, row.matches)),
        ) == reference_contamination(texts[row.doc_id], items)


@pytest.mark.parametrize("block_bytes", [1 << 20, 100])
def test_drops_only_contaminated_documents(spark, block_bytes):
    benchmark = create_literal_df(
        spark, [(1, generate_prose(30, 1)), (2, "two words")], ITEM_SCHEMA
    )
    docs = with_conflicting_columns(
        documents(
            spark,
            [f"See: {generate_prose(30, 1)}", None, "", "Two, WORDS", "words two"],
        )
    )
    clean_docs = decontaminate(docs, benchmark, block_bytes=block_bytes)

    assert collect_sorted_rows(clean_docs, "doc_id") == [
        (1,),
        (2,),
        (4,),
    ] and preserves_conflicting_columns(clean_docs)
    assert decontaminate(docs, benchmark.limit(0)).count() == 5
    assert decontaminate(docs.limit(0), benchmark).isEmpty()
