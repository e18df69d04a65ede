"""Tests for token counting against full-text encoding with each tokenizer's own library."""

import os
from functools import cache

import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from panelspark.llm.tokens import (
    Encoder,
    TokenCountLookup,
    count_tokens,
    find_frequent_pre_tokens,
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

TOKENIZER_FILES = pytest.mark.parametrize(
    "name", ["word_bpe_49k.json", "byte_bpe_50k.json", "piece_bpe_32k.model"]
)
FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x00\u0085\u00a0\u2003\u3000\u0301▁'.,<Σİé日🙂7",
    *(
        "  ",
        " ",
        " ",
        "the",
        "The",
        "'s",
        "'ll",
        "<|endoftext|>",
        "<s>",
        "fifteen-letters",
        "fifteen-letters!",
    ),
]


def tokenizer_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@cache
def library_counter(name: str):
    if name.endswith(".model"):
        processor = sentencepiece.SentencePieceProcessor(
            model_file=tokenizer_path(name)
        )
        return lambda text: len(processor.encode(text or ""))
    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    return lambda text: len(tokenizer.encode(text or "", add_special_tokens=False))


@cache
def small_lookup(name: str) -> TokenCountLookup:
    frequent_pre_tokens = pa.array([b"the", b" the", b"fifteen-letters", b"", b"\x00"])
    return TokenCountLookup(
        Encoder(tokenizer_path(name)), frequent_pre_tokens, cache_size=8
    )


@TOKENIZER_FILES
@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.none() | st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join),
        min_size=1,
        max_size=5,
    )
)
def test_lookup_table_and_cache_match_library_counts(name, texts):
    assert small_lookup(name).count(pa.array(texts, pa.string())).to_pylist() == list(
        map(library_counter(name), texts)
    )


@TOKENIZER_FILES
def test_splits_text_into_pre_tokens(name):
    _, starts, _ = Encoder(tokenizer_path(name)).cut(pa.array(["one café two"]))
    assert len(starts) == 3


@TOKENIZER_FILES
def test_counts_tokens_in_edge_case_rows_without_a_shuffle(spark, name):
    texts = [*EDGE_CASE_TEXTS, *(generate_prose(300, seed) for seed in range(20))] * 2
    docs = materialize(with_conflicting_columns(documents(spark, texts), "n_tokens"))
    counts = count_tokens(docs, tokenizer_path(name), table_size=50, cache_size=100)

    assert collect_sorted_rows(counts, "doc_id", "n_tokens") == list(
        enumerate(map(library_counter(name), texts))
    )
    assert (
        preserves_conflicting_columns(counts)
        and "Exchange" not in counts._jdf.queryExecution().executedPlan().toString()
    )
    assert count_tokens(docs.limit(0), tokenizer_path(name)).isEmpty()


def test_finds_most_frequent_short_pre_tokens(spark):
    docs = documents(spark, ["b a b c " + "sixteen-letters! " * 9, "b a d"])
    assert find_frequent_pre_tokens(
        docs, Encoder(tokenizer_path("word_bpe_49k.json")), 2, 100
    ).to_pylist() == [b"b", b"a"]
