"""Detect benchmark contamination in training texts with suffix arrays, and remove contaminated documents.

Each task builds a word-level suffix array over its own shard of the corpus and binary-searches it for every suffix of
every benchmark item, so the corpus is never shuffled. Words are compared exactly rather than by hash.
"""

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_min,
    array_sort,
    col,
    collect_list,
    concat_ws,
    count,
    explode,
    first,
    flatten,
    lit,
    octet_length,
    pmod,
    sequence,
    size,
    transform,
    xxhash64,
)

from panelspark.errors import InvalidInputError
from panelspark.llm.tables import broadcast
from panelspark.llm.words import (
    NOT_ALPHANUMERIC,
    Words,
    span_mask,
    list_array,
    apply_text_udf,
    ranges,
    run_starts,
    slices_by_weight,
)
from panelspark.sources.scratch import (
    materialize,
    materialize_with_metrics,
    scratch_tables,
)

SHARD_BYTES = 4 << 20
BLOCK_BYTES = 8 << 20

_OCCURRENCES_PER_BATCH = 1 << 20
_CONTAMINATION_SCHEMA = (
    "struct<n_words: bigint, hit_words: array<int>, "
    "matches: array<struct<item_id: string, n_words: int, doc_start: int, item_start: int>>>"
)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    id_column: str = "doc_id",
    text_column: str = "text",
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return each document's id, ``n_words``, ``hit_words`` and ``matches`` in ``benchmark`` (``item_id``, ``text``).

    Words are runs of digits, letters and non-ASCII characters, with A to Z lowercased. An exact match must span at
    least ``window`` words, or an entire shorter item. ``hit_words`` lists the zero-based word positions covered by any
    match. ``matches`` holds the longest match per item: ``item_id`` as a string, ``n_words``, ``doc_start`` and
    ``item_start``. Ties go to the earliest match.

    Null and empty texts have no words and match nothing. Benchmark rows with the same id, including null, are treated
    as one item. Duplicate documents are preserved, other columns are ignored, and either table may be empty.

    The benchmark is broadcast in blocks of about ``block_bytes``, and each block takes one pass over the corpus.
    """
    texts = docs.select(col(id_column).alias("id"), col(text_column).alias("text"))
    block_results = []
    for result_col, n_blocks in _iter_block_searches(
        benchmark, col("text"), window, block_bytes
    ):
        if n_blocks == 1:
            return texts.select(
                col("id").alias(id_column), result_col.alias("found")
            ).select(id_column, "found.*")
        results = texts.select(
            "id", xxhash64("text").alias("content"), result_col.alias("found")
        )
        deduped = results.groupBy("id", "content").agg(
            first("found").alias("found"), count("*").alias("n_rows")
        )
        block_results.append(materialize(deduped))
    return _merge_block_results(
        reduce(DataFrame.union, block_results)
    ).withColumnRenamed("id", id_column)


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    text_column: str = "text",
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Drop the rows in which ``find_contamination`` finds a match, and return the rest unchanged."""
    for result_col, n_blocks in _iter_block_searches(
        benchmark, col(text_column), window, block_bytes
    ):
        docs = docs.filter(size(result_col["hit_words"]) == 0)
        if n_blocks > 1:
            docs = materialize(docs)
    return docs


def build_suffix_array(symbols: np.ndarray, depth: int) -> np.ndarray:
    """Return the positions of non-zero ``symbols``, sorted by at least the first ``depth`` symbols of their suffixes.

    Zero is a sentinel that terminates a suffix, and the sequence must end with one. Uses prefix doubling (Manber and
    Myers, 1993), re-sorting only the suffixes that are still tied in each round.
    """
    suffix_array = np.flatnonzero(symbols)
    ranks = np.zeros(len(symbols), np.int64)
    tied, length = np.arange(len(suffix_array)), 1
    keys = (
        symbols[suffix_array].astype(np.int64) * (int(symbols.max()) + 1)
        + symbols[suffix_array + 1]
    )
    ends = np.flatnonzero(symbols == 0)
    remaining = np.repeat(ends, np.diff(ends, prepend=-1)) - np.arange(len(symbols))
    while len(tied):
        key_order = np.argsort(keys)
        suffix_array[tied] = suffixes = suffix_array[tied][key_order]
        is_first = run_starts(keys[key_order])
        ranks[suffixes] = np.maximum.accumulate(np.where(is_first, tied, 0)) + 1
        length *= 2
        still_tied = (
            ~(is_first & np.append(is_first[1:], True))
            & (remaining[suffixes] >= length)
            & (length < depth)
        )
        tied = tied[still_tied]
        suffixes = suffixes[still_tied]
        keys = ranks[suffixes] * len(symbols) + ranks[suffixes + length]
    return suffix_array


class BenchmarkBlock:
    """Benchmark items encoded as one sequence of word ids, with a zero sentinel before and after each item."""

    def __init__(self, items: pa.Table, window: int):
        items = items.sort_by([("item_id", "ascending"), ("text", "ascending")])
        ids = (
            items["item_id"].combine_chunks().dictionary_encode(null_encoding="encode")
        )
        words = Words(items["text"].combine_chunks(), NOT_ALPHANUMERIC, lower=True)
        self._ids = ids.dictionary
        self._window = window
        self._vocabulary = words.values().unique()
        self._symbols = self._symbols_of(words)

        # Keep only the suffixes that meet the minimum match length.
        min_lengths = np.minimum(words.counts, window)
        n_suffixes = np.where(words.counts > 0, words.counts - min_lengths + 1, 0)
        rows = np.repeat(np.arange(words.n_texts), n_suffixes)
        self._item_starts = ranges(np.zeros_like(n_suffixes), n_suffixes)
        self._starts = words.bounds[rows] + rows + 1 + self._item_starts
        self._needed = min_lengths[rows]
        self._items = ids.indices.to_numpy()[rows]

    def search(self, texts: pa.Array) -> pa.Array:
        """Return ``n_words``, ``hit_words`` and ``matches`` for each text in a shard."""
        words = Words(texts, NOT_ALPHANUMERIC, lower=True)
        symbols = self._symbols_of(words)
        text_starts = words.bounds[:-1] + np.arange(words.n_texts) + 1
        is_hit = np.zeros(len(symbols), bool)
        longest = np.zeros((5, 0), np.int64)
        for suffixes, offsets, lengths in self._maximal_matches(symbols):
            is_hit |= span_mask(offsets, offsets + lengths, len(symbols))
            rows = np.searchsorted(text_starts, offsets, "right") - 1
            batch = [
                rows,
                self._items[suffixes],
                -lengths,
                offsets - text_starts[rows],
                self._item_starts[suffixes],
            ]
            longest = np.hstack([longest, batch])
            longest = longest[:, np.lexsort(longest[::-1])]
            longest = longest[:, run_starts(longest[0], longest[1])]

        rows, items, negated_lengths, doc_starts, item_starts = longest.astype(np.int32)
        matches = pa.StructArray.from_arrays(
            [self._ids.take(items), -negated_lengths, doc_starts, item_starts],
            ["item_id", "n_words", "doc_start", "item_start"],
        )
        hits = np.flatnonzero(is_hit)
        hit_rows = np.searchsorted(text_starts, hits, "right") - 1
        hit_words = list_array(
            (hits - text_starts[hit_rows]).astype(np.int32), hit_rows, words.n_texts
        )
        return pa.StructArray.from_arrays(
            [words.counts, hit_words, list_array(matches, rows, words.n_texts)],
            ["n_words", "hit_words", "matches"],
        )

    def _symbols_of(self, words: Words) -> np.ndarray:
        """Encode words as ids. Out-of-vocabulary words and text boundaries both end a match, so both map to zero."""
        symbols = np.zeros(len(words) + words.n_texts + 1, np.int32)
        word_ids = (
            pc.index_in(words.values(), self._vocabulary).fill_null(-1).to_numpy()
        )
        symbols[np.arange(len(words)) + words.owners() + 1] = word_ids + 1
        return symbols

    def _maximal_matches(
        self, symbols: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield batches of sufficiently long maximal matches as (benchmark suffixes, shard offsets, lengths)."""
        suffix_array = build_suffix_array(symbols, self._window)
        low, high = self._intervals(symbols, suffix_array)
        matched_suffixes = np.flatnonzero(low < high)
        for batch in slices_by_weight(
            (high - low)[matched_suffixes], _OCCURRENCES_PER_BATCH
        ):
            suffixes = matched_suffixes[batch]
            counts = high[suffixes] - low[suffixes]
            suffixes, offsets = (
                np.repeat(suffixes, counts),
                suffix_array[ranges(low[suffixes], counts)],
            )
            prev_ids = symbols[offsets - 1]
            is_left_maximal = (prev_ids == 0) | (
                prev_ids != self._symbols[self._starts[suffixes] - 1]
            )
            suffixes = suffixes[is_left_maximal]
            offsets = offsets[is_left_maximal]
            starts = self._starts[suffixes]
            lengths = self._needed[suffixes]
            active = np.arange(len(offsets))
            while len(active):
                next_ids = symbols[offsets[active] + lengths[active]]
                active = active[
                    (next_ids != 0)
                    & (next_ids == self._symbols[starts[active] + lengths[active]])
                ]
                lengths[active] += 1
            yield suffixes, offsets, lengths

    def _intervals(
        self, symbols: np.ndarray, suffix_array: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Find the suffix array range matching each benchmark suffix's required prefix, narrowing it word by word."""
        low = np.zeros(len(self._starts), np.int64)
        high = np.full(len(self._starts), len(suffix_array))
        for depth in range(self._window):
            active = np.flatnonzero((low < high) & (depth < self._needed))
            targets = self._symbols[self._starts[active] + depth]
            low[active] = _batch_lower_bound(
                symbols[depth:], suffix_array, targets, low[active], high[active]
            )
            high[active] = _batch_lower_bound(
                symbols[depth:], suffix_array, targets + 1, low[active], high[active]
            )
        return low, high


def _batch_lower_bound(
    symbols: np.ndarray,
    suffix_array: np.ndarray,
    targets: np.ndarray,
    low: np.ndarray,
    high: np.ndarray,
) -> np.ndarray:
    """Find each target's lower bound between its own ``low`` and ``high`` with a vectorized binary search."""
    while len(active := np.flatnonzero(low < high)):
        middle = (low[active] + high[active]) // 2
        is_below = symbols[suffix_array[middle]] < targets[active]
        low[active[is_below]], high[active[~is_below]] = (
            middle[is_below] + 1,
            middle[~is_below],
        )
    return low


def _merge_block_results(results: DataFrame) -> DataFrame:
    """Merge each document's results across benchmark blocks, and restore its duplicate rows."""

    def merge_arrays(field: str) -> Column:
        return array_sort(
            array_distinct(flatten(collect_list(f"found.{field}")))
        ).alias(field)

    def sort_key(match: Column) -> Column:
        return array(-match["n_words"], match["doc_start"], match["item_start"])

    def is_longest(match: Column) -> Column:
        item_matches = F.filter(
            "matches", lambda other: other["item_id"].eqNullSafe(match["item_id"])
        )
        return sort_key(match) == array_min(transform(item_matches, sort_key))

    n_words = F.max("found.n_words").alias("n_words")
    merged = results.groupBy("id", "content", "n_rows").agg(
        n_words, merge_arrays("hit_words"), merge_arrays("matches")
    )
    exploded = merged.withColumn("row", explode(sequence(lit(1), "n_rows")))
    return exploded.select(
        "id", "n_words", "hit_words", F.filter("matches", is_longest).alias("matches")
    )


def _iter_block_searches(
    benchmark: DataFrame, text: Column, window: int, block_bytes: int
) -> Iterator[tuple[Column, int]]:
    """Yield the search result column and the total block count for each benchmark block.

    With multiple blocks, each block's broadcast is destroyed when the caller advances the iterator.
    """
    if window < 1:
        raise InvalidInputError("A window needs at least one word")
    spark = benchmark.sparkSession
    items = benchmark.select(
        *(col(name).cast("string") for name in ("item_id", "text"))
    ).filter("text != ''")
    with scratch_tables(spark) as materializer:
        n_bytes = F.sum(octet_length(concat_ws(" ", "item_id", "text")))
        items, metrics = materialize_with_metrics(
            items.distinct(), materializer, n_bytes=n_bytes
        )
        n_blocks = (metrics["n_bytes"] or 0) // block_bytes + 1
        for block_id in range(n_blocks):
            block_items = items.filter(
                pmod(xxhash64("item_id", "text"), lit(n_blocks)) == block_id
            ).toArrow()
            block = broadcast(spark, BenchmarkBlock(block_items, window))
            yield apply_text_udf(
                lambda shard, block=block: block.value.search(shard),
                _CONTAMINATION_SCHEMA,
                text,
                SHARD_BYTES,
            ), n_blocks
            if n_blocks > 1:
                block.destroy()
