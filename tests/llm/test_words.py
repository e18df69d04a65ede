"""Test the array helpers used by the operators against pure-Python reference implementations."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from panelspark.llm.hash_index import HashIndex
from panelspark.llm.words import Words, iter_chunk_slices
from tests.llm.corpus import WORD

TEXTS = st.lists(st.none() | st.text("aAb \n\x0b\x00é🙂", max_size=40), max_size=8)


@settings(deadline=None)
@given(TEXTS)
def test_tokenization_matches_regex_on_sliced_array(texts):
    words = Words(pa.array(["skipped", *texts], pa.string())[1:])
    expected = [WORD.findall(text or "") for text in texts]

    assert words.counts.tolist() == [len(tokens) for tokens in expected]
    assert words.values().to_pylist() == [
        word.encode() for tokens in expected for word in tokens
    ]
    assert words.joined().to_pylist() == [
        " ".join(tokens).encode() for tokens in expected
    ]


def test_word_hash_depends_on_every_byte():
    variants = [
        "a" * position + "b" + "a" * (39 - position) for position in range(40)
    ] + ["a" + "\x00" * n for n in range(20)]
    hashes = Words(pa.array([" ".join(variants * 2)])).hashes()
    assert (
        len(set(hashes)) == len(variants)
        and (hashes[: len(variants)] == hashes[len(variants) :]).all()
    )


def test_chunks_cover_all_texts_without_splitting_them():
    texts = pa.array(["x" * 5_000, None, "y", "z" * 900, "", "w" * 900])
    assert [(chunk.start, chunk.stop) for chunk in iter_chunk_slices(texts, 1_000)] == [
        (0, 1),
        (1, 4),
        (4, 5),
        (5, 6),
    ]


@settings(deadline=None)
@given(st.sets(st.integers(0, 60), max_size=40))
def test_hash_index_lookup_when_all_keys_collide(numbers):
    keys = [number << 32 for number in numbers]
    positions = HashIndex(np.array(keys, np.uint64)).find(
        np.arange(61, dtype=np.uint64) << 32
    )
    assert positions.tolist() == [
        keys.index(n << 32) if n in numbers else -1 for n in range(61)
    ]
