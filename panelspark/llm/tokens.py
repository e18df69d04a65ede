"""Exact token counting using a two-tier pre-token lookup, without shuffling pre-tokens.

A subword tokenizer never merges across certain spaces, so a text can be split there into pre-tokens and their token
counts summed. Frequent pre-tokens are looked up in a compact broadcast hash table. The rest fall back to a per-worker
cache, and only cache misses are encoded. Every count comes from the tokenizer library, and both tiers compare the
pre-token's bytes, so results are exact regardless of the table's contents.
"""

import json
from collections.abc import Iterator
from functools import cached_property
from itertools import islice
from pathlib import Path

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from panelspark.llm.hash_index import HashIndex
from panelspark.llm.tables import broadcast
from panelspark.llm.words import (
    TextBytes,
    Words,
    counts_to_offsets,
    chunk_batches,
    combine_hashes,
    apply_text_udf,
    mix64,
)

TABLE_SIZE = 1 << 18
CACHE_SIZE = 1 << 19
SAMPLE_ROWS = 20_000

_KEY_BYTES = 15
_CACHED_BYTES = 64
_ENCODE_BATCH_SIZE = 4096
_SAMPLE_TASKS = 4
# A split strategy is only used if it reproduces the tokenizer's counts on these texts.
_PROBE_TEXTS = (
    "The cat's  hat, it's 1984!\n\nOf the\tsea and of the sky. ",
    " a b   c \n d\r\n e \x0b\x0c f ' s , . 12 34",
    "Été \u0301e ΟΔΟΣ x\u00a0 y \u3000z 日本 語 🙂 <s> <|endoftext|> ▁ a ▁b",
)

PreTokens = tuple[TextBytes, np.ndarray, np.ndarray]


class Encoder:
    """Wrapper for a tokenizer file: SentencePiece if the path ends in ``.model``, otherwise ``tokenizers`` JSON.

    The file contents are serialized to the executors, so only the driver needs access to the path. The split strategy
    is chosen by testing each candidate on a few probe texts. If none reproduces the tokenizer's counts, each text is
    treated as a single pre-token.
    """

    def __init__(self, path: str):
        self._content = Path(path).read_bytes()
        self._is_sentencepiece = str(path).endswith(".model")
        splitters = (
            _split_on_whitespace,
            _split_before_spaces,
            _split_on_single_spaces,
            _no_split,
        )
        self.cut = next(
            splitter
            for splitter in splitters
            if all(
                self._agrees(splitter(pa.array([text])), text) for text in _PROBE_TEXTS
            )
        )

    def __getstate__(self) -> dict:
        return {name: value for name, value in vars(self).items() if name != "_library"}

    def lengths(self, pre_tokens: list[bytes]) -> np.ndarray:
        """Return the token count of each pre-token, encoded independently. Invalid UTF-8 is replaced with U+FFFD."""
        texts = [pre_token.decode(errors="replace") for pre_token in pre_tokens]
        token_counts = np.zeros(len(texts), np.int64)
        for start in range(0, len(texts), _ENCODE_BATCH_SIZE):
            batch = texts[start : start + _ENCODE_BATCH_SIZE]
            if self._is_sentencepiece:
                batch_counts = [
                    len(ids) for ids in self._library.encode(batch, num_threads=1)
                ]
            else:
                word_ids = self._library.encode(
                    batch, is_pretokenized=True, add_special_tokens=False
                ).word_ids
                batch_counts = np.bincount(
                    np.array(word_ids, np.intp), minlength=len(batch)
                )
            token_counts[start : start + len(batch)] = batch_counts
        return token_counts

    @cached_property
    def _library(self) -> Tokenizer | sentencepiece.SentencePieceProcessor:
        if self._is_sentencepiece:
            return sentencepiece.SentencePieceProcessor(model_proto=self._content)
        return Tokenizer.from_str(
            json.dumps(
                json.loads(self._content) | {"truncation": None, "padding": None}
            )
        )

    def _agrees(self, pre_tokens: PreTokens, text: str) -> bool:
        text_bytes, starts, ends = pre_tokens
        return (
            self.lengths(text_bytes.spans(starts, ends).to_pylist()).sum()
            == self.lengths([text.encode()])[0]
        )


class TokenCountLookup:
    """Two-tier token count lookup: a hash table of frequent pre-tokens and a per-worker cache.

    Workers reuse broadcast values, so the cache persists across tasks.
    """

    def __init__(
        self,
        encoder: Encoder,
        frequent_pre_tokens: pa.Array,
        cache_size: int = CACHE_SIZE,
    ):
        text_bytes = TextBytes(frequent_pre_tokens)
        self._encoder = encoder
        self._cache_size = cache_size
        self._cache = {}
        low, high = _keys(
            text_bytes, text_bytes.offsets[:-1] + 1, text_bytes.offsets[1:]
        )
        self._index = HashIndex(combine_hashes(mix64(low), high))
        # A lookup miss indexes the trailing sentinel entry, which never matches a key.
        self._low, self._high = (np.append(half, ~np.uint64(0)) for half in (low, high))
        self._lengths = np.append(
            encoder.lengths(frequent_pre_tokens.to_pylist()), 0
        ).astype(np.int16)

    def count(self, texts: pa.Array) -> pa.Array:
        """Return the number of tokens in each text."""
        text_bytes, starts, ends = self._encoder.cut(texts)
        low, high = _keys(text_bytes, starts, ends)
        table_indices = self._index.find(combine_hashes(mix64(low), high))
        token_counts = self._lengths[table_indices].astype(np.int64)
        miss_indices = np.flatnonzero(
            (self._low[table_indices] != low) | (self._high[table_indices] != high)
        )
        rare_pre_tokens = text_bytes.spans(
            starts[miss_indices], ends[miss_indices]
        ).dictionary_encode()
        token_counts[miss_indices] = self._through_cache(
            rare_pre_tokens.dictionary.to_pylist()
        )[rare_pre_tokens.indices.to_numpy()]
        return pa.array(
            np.diff(
                counts_to_offsets(token_counts)[
                    np.searchsorted(starts, text_bytes.offsets, "right")
                ]
            )
        )

    def _through_cache(self, pre_tokens: list[bytes]) -> np.ndarray:
        token_counts = np.array(
            [self._cache.get(pre_token, -1) for pre_token in pre_tokens], np.int64
        )
        miss_indices = np.flatnonzero(token_counts < 0)
        uncached = [pre_tokens[i] for i in miss_indices.tolist()]
        token_counts[miss_indices] = self._encoder.lengths(uncached)
        self._cache.update(
            entry
            for entry in zip(uncached, token_counts[miss_indices].tolist())
            if len(entry[0]) <= _CACHED_BYTES
        )
        if len(self._cache) > self._cache_size:
            self._cache = dict(
                islice(
                    self._cache.items(), len(self._cache) - self._cache_size // 2, None
                )
            )
        return token_counts


def count_tokens(
    docs: DataFrame,
    tokenizer_path: str,
    text_column: str = "text",
    table_size: int = TABLE_SIZE,
    cache_size: int = CACHE_SIZE,
    sample_rows: int = SAMPLE_ROWS,
) -> DataFrame:
    """Add or replace ``n_tokens``, the token count of each text.

    Texts are encoded without special tokens, truncation or padding. Null and empty texts have zero tokens, duplicate
    rows are preserved, and empty input produces empty output. The broadcast table holds at most ``table_size``
    entries, chosen from a sample of about ``sample_rows`` texts, and each worker's cache holds at most ``cache_size``.
    Their contents only affect performance.
    """
    encoder = Encoder(tokenizer_path)
    texts = docs.select(col(text_column).cast("string").alias("text"))
    frequent_pre_tokens = find_frequent_pre_tokens(
        texts, encoder, table_size, sample_rows
    )
    lookup = broadcast(
        docs.sparkSession, TokenCountLookup(encoder, frequent_pre_tokens, cache_size)
    )
    return docs.withColumn(
        "n_tokens",
        apply_text_udf(
            lambda chunk: lookup.value.count(chunk), "bigint", col(text_column)
        ),
    )


def find_frequent_pre_tokens(
    texts: DataFrame, encoder: Encoder, limit: int, sample_rows: int
) -> pa.Array:
    """Return up to ``limit`` frequent short pre-tokens by merging the top counts from each partition of a sample."""
    splitter = encoder.cut
    schema = pa.schema([("piece", pa.binary()), ("n", pa.int64())])

    def aggregate_top_counts(counts: pa.Table) -> pa.Table:
        totals = (
            counts.group_by("piece", use_threads=False)
            .aggregate([("n", "sum")])
            .rename_columns(schema.names)
        )
        return totals.sort_by([("n", "descending")])[:limit]

    def count_pre_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = schema.empty_table()
        for chunk in chunk_batches(batches):
            text_bytes, starts, ends = splitter(chunk["text"])
            fits_in_key = ends - starts <= _KEY_BYTES
            chunk_counts = pa.table(
                text_bytes.spans(starts[fits_in_key], ends[fits_in_key])
                .value_counts()
                .flatten(),
                schema.names,
            )
            counts = aggregate_top_counts(
                pa.concat_tables([counts, chunk_counts.cast(schema)])
            )
        yield from counts.to_batches()

    sample = texts.sample(
        min(1.0, sample_rows / max(texts.count(), 1)), seed=0
    ).repartition(_SAMPLE_TASKS)
    counts = (
        sample.mapInArrow(count_pre_tokens, "piece binary, n bigint")
        .toArrow()
        .cast(schema)
    )
    return aggregate_top_counts(counts)["piece"].combine_chunks()


def _keys(
    text_bytes: TextBytes, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Pack each pre-token and its byte length into a 16-byte key, returned as low and high halves.

    Keys of pre-tokens longer than ``_KEY_BYTES`` never match a table entry.
    """
    lengths = np.minimum(ends - starts, _KEY_BYTES + 1)
    high = text_bytes.lanes(starts + 8, np.minimum(lengths, _KEY_BYTES) - 8)
    return text_bytes.lanes(starts, lengths), high | lengths.astype(
        np.uint64
    ) << np.uint64(56)


def _split_on_whitespace(texts: pa.Array) -> PreTokens:
    """Split on whitespace, for tokenizers that discard it."""
    words = Words(texts)
    return words, words.starts, words.ends


def _split_before_spaces(texts: pa.Array) -> PreTokens:
    """Split before isolated spaces, for tokenizers that attach a space to the following word."""
    return _split_at_isolated_spaces(texts, dropped=0)


def _split_on_single_spaces(texts: pa.Array) -> PreTokens:
    """Split on isolated spaces and drop them, for tokenizers that also prepend a space to every text."""
    return _split_at_isolated_spaces(texts, dropped=1)


def _no_split(texts: pa.Array) -> PreTokens:
    text_bytes = TextBytes(texts)
    return text_bytes, text_bytes.offsets[:-1] + 1, text_bytes.offsets[1:]


def _split_at_isolated_spaces(texts: pa.Array, dropped: int) -> PreTokens:
    """Split at each single space between two characters that no tokenizer treats as whitespace."""
    text_bytes, text_starts, text_ends = _no_split(texts)
    # These UTF-8 lead bytes cover the other Unicode spaces and the space marker used in tokenizer vocabularies.
    is_two_byte_lead = text_bytes.among(b"\xc2")
    is_three_byte_lead = text_bytes.among(b"\xe1\xe2\xe3\xef")
    maybe_whitespace = (
        text_bytes.among(range(33)) | is_two_byte_lead | is_three_byte_lead
    )
    maybe_whitespace[1:] |= is_two_byte_lead[:-1] | is_three_byte_lead[:-1]
    maybe_whitespace[2:] |= is_three_byte_lead[:-2]
    is_isolated_space = text_bytes.data == ord(" ")
    is_isolated_space[1:-1] &= ~maybe_whitespace[:-2] & ~maybe_whitespace[2:]
    is_isolated_space[text_bytes.offsets] = is_isolated_space[-1] = False
    split_offsets = np.flatnonzero(is_isolated_space)
    return (
        text_bytes,
        np.sort(np.append(text_starts, split_offsets + dropped)),
        np.sort(np.append(text_ends, split_offsets)),
    )
