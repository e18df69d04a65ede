"""Substring deduplication using prefix-partitioned suffix trees (Mansour et al., 2011).

The suffix tree of a corpus is too large for one machine, but the subtree under a prefix can be built from that
prefix's suffixes alone. Frequent prefixes are extended until each has few enough suffixes, and the prefixes are then
hash-partitioned into groups that fit in a task. An internal node at window depth represents a repeated passage, and
all of its leaves except the earliest are duplicates. Overlapping duplicates are merged into maximal spans.

Two optimizations reduce shuffle size. First, each suffix is encoded as hashes of its first 1, 2, 4, ... words, which
serve as the tree's edge labels. Only siblings are ever compared, and the last label has 64 bits. Second, winnowing
(Schleimer, Wilkerson and Aiken, 2003) prefilters suffixes that cannot be duplicates, with no false negatives.
"""

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    get,
    lit,
    sort_array,
    struct,
    when,
    xxhash64,
    zip_with,
)

from panelspark.errors import InvalidInputError
from panelspark.llm.hash_index import HashIndex
from panelspark.llm.tables import (
    broadcast,
    quote_columns,
    estimate_num_partitions,
    unique_column_name,
)
from panelspark.llm.words import (
    Words,
    binary_array,
    counts_to_offsets,
    chunk_batches,
    iter_chunk_slices,
    combine_hashes,
    span_mask,
    ranges,
    run_starts,
    mix64,
)
from panelspark.sources.scratch import (
    Materializer,
    materialize,
    materialize_with_metrics,
    scratch_tables,
)

SUFFIXES_PER_GROUP = 500_000
GROUPS_PER_PASS = 50_000

_PREFIXES_PER_GROUP = 4
_SAMPLES_PER_PREFIX = 64


def find_repeated_spans(
    docs: DataFrame,
    window: int = 20,
    id_column: str = "doc_id",
    text_column: str = "text",
    group_suffixes: int = SUFFIXES_PER_GROUP,
    groups_per_wave: int = GROUPS_PER_PASS,
) -> DataFrame:
    """Return the id and maximal repeated ``spans`` of each document that contains duplicate text.

    Each span is a half-open range of word positions, ``[start, end)``. It covers windows of ``window`` words that
    also occur earlier, either in a document with a smaller id or earlier in the same text. Words are split on ASCII
    whitespace. Rows with a null id are ignored. Rows that share an id are treated as one document, with no ordering
    between them.

    Each task builds the subtrees for about ``group_suffixes`` suffixes. At most ``groups_per_wave`` groups are
    shuffled per pass, which also bounds the size of the broadcast table of frequent prefixes.
    """
    if window < 1:
        raise InvalidInputError("A window needs at least one word")
    spark = docs.sparkSession
    texts = docs.select(
        col(id_column).alias("id"), col(text_column).cast("string").alias("text")
    ).dropna()
    with scratch_tables(spark) as materializer:
        passages, metrics = materialize_with_metrics(
            _find_candidate_passages(texts, window, materializer),
            materializer,
            n_suffixes=F.sum("n_suffixes"),
        )
        n_suffixes = metrics["n_suffixes"] or 0
        n_passes = n_suffixes // (group_suffixes * groups_per_wave) + 1
        n_groups = estimate_num_partitions(spark, n_suffixes / n_passes, group_suffixes)
        max_suffixes_per_prefix = max(
            n_suffixes / n_passes / n_groups / _PREFIXES_PER_GROUP, 1
        )
        passes = [
            _SuffixPass(passages, window, pass_index, n_passes)
            for pass_index in range(n_passes)
        ]
        duplicates = reduce(
            DataFrame.union,
            [
                suffix_pass.repeats(n_groups, max_suffixes_per_prefix, materializer)
                for suffix_pass in passes
            ],
        )
        starts_by_doc = duplicates.groupBy("id").agg(
            sort_array(collect_list("start")).alias("starts")
        )
        spans = _merge_spans(col("starts"), col("starts"), window).alias("spans")
        return materialize(starts_by_doc.select(col("id").alias(id_column), spans))


def remove_repeated_spans(
    docs: DataFrame,
    window: int = 20,
    keep_layout: bool = True,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Remove the spans found by ``find_repeated_spans``, and add or replace ``n_words`` and ``n_removed``.

    With ``keep_layout``, each span is removed along with the whitespace on one side, and the rest of the text is
    unchanged. Otherwise, the remaining words are joined with single spaces. No rows are dropped, null texts remain
    null, and empty input produces empty output.
    """
    result_column = unique_column_name(docs, "cut")
    deduped_df = _add_deduplicated_text(
        docs, result_column, window, keep_layout, id_column, text_column
    )
    column_to_field = {
        text_column: "text",
        "n_words": "n_words",
        "n_removed": "n_removed",
    }
    return deduped_df.withColumns(
        {name: col(result_column)[field] for name, field in column_to_field.items()}
    ).drop(result_column)


def deduplicate_substrings(
    docs: DataFrame,
    window: int = 20,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Remove repeated spans and drop documents whose words were all removed.

    Unlike ``remove_repeated_spans``, this adds no columns.
    """
    result_column = unique_column_name(docs, "cut")
    result = col(result_column)
    deduped_df = _add_deduplicated_text(
        docs, result_column, window, True, id_column, text_column
    )
    # Drop rows with explode, because a filter would be pushed down and evaluate the UDF twice for every text.
    should_keep = (result["n_removed"] == 0) | (result["n_removed"] < result["n_words"])
    return deduped_df.withColumn(
        text_column, explode(when(should_keep, array(result["text"])))
    ).drop(result_column)


class _SuffixPass:
    """One pass over the suffixes whose window hash modulo ``n_passes`` equals ``pass_index``.

    Identical windows are always processed in the same pass.
    """

    def __init__(
        self, passages: DataFrame, window: int, pass_index: int, n_passes: int
    ):
        self._passages = passages
        self._selection = (window, pass_index, n_passes)

    def repeats(
        self, n_groups: int, max_suffixes_per_prefix: float, materializer: Materializer
    ) -> DataFrame:
        """Return the ``id`` and ``start`` of every window that duplicates an earlier one."""
        pass_args = self._selection
        id_type = self._passages.schema["id"].dataType.simpleString()
        frequent_prefixes = broadcast(
            self._passages.sparkSession,
            HashIndex(self._common_prefixes(max_suffixes_per_prefix)),
        )

        def assign_groups(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for chunk in chunk_batches(batches):
                rows, starts, prefix_hashes, salts = _extract_suffixes(
                    chunk, *pass_args
                )
                partition_keys, is_split = _compute_partition_keys(
                    prefix_hashes, salts, frequent_prefixes.value
                )
                group_ids = (mix64(partition_keys) % np.uint64(n_groups)).astype(
                    np.int32
                )
                columns = [
                    group_ids,
                    chunk["id"].take(rows),
                    starts,
                    _encode_leaf_paths(prefix_hashes),
                    is_split,
                ]
                yield pa.record_batch(
                    columns, ["group", "id", "start", "path", "is_split"]
                )

        leaves = self._passages.mapInArrow(
            assign_groups,
            f"group int, id {id_type}, start int, path binary, is_split boolean",
        )
        partitioned_leaves = leaves.repartitionById(n_groups, "group").drop("group")
        candidates = materializer(
            partitioned_leaves.mapInArrow(
                _find_duplicate_leaves, f"id {id_type}, start int, split_node binary"
            )
        )
        frequent_prefixes.destroy()
        # A node split across groups has an earliest leaf in each group. All but the globally earliest are duplicates.
        rank = F.rank().over(Window.partitionBy("split_node").orderBy("id", "start"))
        cross_group_duplicates = (
            candidates.filter("split_node IS NOT NULL")
            .withColumn("place", rank)
            .filter("place > 1")
        )
        return (
            candidates.filter("split_node IS NULL")
            .select("id", "start")
            .union(cross_group_duplicates.select("id", "start"))
        )

    def _common_prefixes(self, max_suffixes_per_prefix: float) -> np.ndarray:
        """Return the hashes of prefixes estimated to have more than ``max_suffixes_per_prefix`` suffixes.

        Like range partition bounds, they are estimated from a sample and only affect partition assignment.
        """
        pass_args = self._selection
        sample_interval = max(int(max_suffixes_per_prefix / _SAMPLES_PER_PREFIX), 1)

        def count_sampled_prefixes(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for chunk in chunk_batches(batches):
                _, _, prefix_hashes, salts = _extract_suffixes(chunk, *pass_args)
                counts = np.unique_counts(
                    prefix_hashes[:, salts % np.uint64(sample_interval) == 0]
                    .ravel()
                    .view(np.int64)
                )
                yield pa.record_batch(list(counts), ["prefix", "n"])

        prefix_counts = (
            self._passages.mapInArrow(count_sampled_prefixes, "prefix bigint, n bigint")
            .groupBy("prefix")
            .sum("n")
        )
        frequent_prefixes = prefix_counts.filter(
            col("sum(n)") * sample_interval > max_suffixes_per_prefix
        ).select("prefix")
        return frequent_prefixes.toArrow()["prefix"].to_numpy().view(np.uint64)


def _find_candidate_passages(
    texts: DataFrame, window: int, materializer: Materializer
) -> DataFrame:
    """Return passages that may contain duplicate windows, as ``id``, ``start``, ``n_suffixes``, ``text`` and ``seed``.

    A window's anchor is the minimum hash of its word n-grams, where n is half the window size. Identical windows have
    identical anchors, so a window is unique if its anchor is not selected at any other position. Adjacent windows
    usually share an anchor and are shuffled as a single row.
    """
    id_type = texts.schema["id"].dataType.simpleString()

    def extract_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _flag_shared_anchors(
            _compute_anchors(chunk, window) for chunk in chunk_batches(batches)
        )

    def extract_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_batches(batches):
            words = Words(chunk["text"])
            rows, span_starts, span_ends = _resolve_word_spans(words, chunk["spans"])
            text = words.spans(
                words.starts[span_starts], words.ends[span_ends - 1]
            ).cast(pa.binary())
            starts = (span_starts - words.bounds[rows]).astype(np.int32)
            n_suffixes = np.maximum(span_ends - span_starts - window + 1, 0)
            yield pa.record_batch(
                [chunk["id"].take(rows), starts, n_suffixes, text],
                ["id", "start", "n", "text"],
            )

    anchor_runs = texts.withColumn("seed", xxhash64("id")).mapInArrow(
        extract_anchors,
        f"anchor bigint, is_shared boolean, id {id_type}, first int, n_more int",
    )
    is_shared = col("is_shared") | (count("*").over(Window.partitionBy("anchor")) > 1)
    shared_runs = anchor_runs.withColumn("is_shared", is_shared).filter("is_shared")
    first_starts = collect_list("first")
    last_starts = collect_list(col("first") + col("n_more"))
    candidates = shared_runs.groupBy("id").agg(
        sort_array(first_starts).alias("firsts"), sort_array(last_starts).alias("lasts")
    )
    candidates = materializer(
        candidates.select(
            "id", _merge_spans(col("firsts"), col("lasts"), window).alias("spans")
        )
    )
    texts_with_spans = texts.join(_hint_shuffle_hash(candidates), "id")
    passages = texts_with_spans.mapInArrow(
        extract_passages, f"id {id_type}, start int, n bigint, text binary"
    )
    return passages.withColumnRenamed("n", "n_suffixes").withColumn(
        "seed", xxhash64("id")
    )


def _compute_anchors(chunk: pa.RecordBatch, window: int) -> pa.RecordBatch:
    """Return one row per run of windows that share an anchor position, with a pseudorandom salt in ``draw``."""
    words = Words(chunk["text"])
    ngram_size = (window + 1) // 2
    n_windows = np.maximum(words.counts - window + 1, 0)
    rows = np.repeat(np.arange(words.n_texts), n_windows)
    starts = ranges(words.bounds[:-1], n_windows)
    # Pack the offset within the window into the low bits, so the minimum gives both the hash and its position.
    # Ties resolve to the leftmost position.
    offset_bits = np.uint64(window.bit_length())
    min_hashes = _compute_prefix_hashes(words.hashes(), ngram_size)[-1] << offset_bits
    for step in np.diff(_prefix_lengths(window - ngram_size + 1)).tolist():
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:] + step)
    min_hashes = min_hashes[starts]

    run_offsets = np.flatnonzero(
        run_starts(starts + (min_hashes & (1 << offset_bits) - 1).astype(np.int64))
    )
    n_extra_windows = (np.diff(run_offsets, append=len(starts)) - 1).astype(np.int32)
    anchors, rows, starts = (
        min_hashes[run_offsets] >> offset_bits,
        rows[run_offsets],
        (starts - words.bounds[rows])[run_offsets],
    )
    salts = combine_hashes(
        chunk["seed"].to_numpy().view(np.uint64)[rows], starts.astype(np.uint64)
    )
    columns = [
        anchors,
        salts,
        chunk["id"].take(rows),
        starts.astype(np.int32),
        n_extra_windows,
    ]
    return pa.record_batch(columns, ["anchor", "draw", "id", "first", "n_more"])


def _flag_shared_anchors(
    run_batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Set ``is_shared`` on a task's runs whose anchor repeats within a chunk or was shared in the previous chunk.

    To avoid skew, one row keeps the anchor as its shuffle key so that other tasks can match it, and the rest use their
    salts instead. As with partial aggregation, even a passage found in a third of all documents then sends only about
    one row per task to the same partition.
    """
    emitted_anchors = HashIndex(np.empty(0, np.uint64))
    for runs in run_batches:
        anchors, first_indices, inverse_indices, counts = np.unique_all(
            runs["anchor"].to_numpy()
        )
        is_new = emitted_anchors.find(anchors) < 0
        shuffle_keys = runs["draw"].to_numpy().copy()
        shuffle_keys[first_indices[is_new]] = anchors[is_new]
        is_shared = ~is_new | (counts > 1)
        emitted_anchors = HashIndex(anchors[is_shared])
        anchor_columns = {
            "anchor": shuffle_keys.view(np.int64),
            "is_shared": is_shared[inverse_indices],
        }
        yield pa.record_batch(
            anchor_columns | {name: runs[name] for name in ("id", "first", "n_more")}
        )


def _prefix_lengths(max_length: int) -> list[int]:
    """Return the powers of two below ``max_length``, followed by ``max_length``."""
    return [
        min(2**power, max_length) for power in range((max_length - 1).bit_length() + 1)
    ]


def _compute_prefix_hashes(
    word_hashes: np.ndarray, max_length: int
) -> list[np.ndarray]:
    """Return the hashes of all word n-grams, with one array for each n in ``_prefix_lengths(max_length)``."""
    levels = [word_hashes]
    for step in np.diff(_prefix_lengths(max_length)):
        levels.append(combine_hashes(levels[-1][:-step], levels[-1][step:]))
    return levels


def _extract_suffixes(
    passages: pa.RecordBatch, window: int, pass_index: int, n_passes: int
) -> tuple[np.ndarray, ...]:
    """Return the row index, start in the document, prefix hashes and pseudorandom salt of each suffix in a pass."""
    words = Words(passages["text"])
    n_suffixes = np.maximum(words.counts - window + 1, 0)
    rows, positions = np.repeat(np.arange(words.n_texts), n_suffixes), ranges(
        words.bounds[:-1], n_suffixes
    )
    levels = _compute_prefix_hashes(words.hashes(), window)
    in_pass = levels[-1][positions] % np.uint64(n_passes) == pass_index
    rows, positions = rows[in_pass], positions[in_pass]
    starts = (
        positions - words.bounds[rows] + passages["start"].to_numpy()[rows]
    ).astype(np.int32)
    salts = combine_hashes(
        passages["seed"].to_numpy().view(np.uint64)[rows], starts.astype(np.uint64)
    )
    return rows, starts, np.array([level[positions] for level in levels]), salts


def _compute_partition_keys(
    prefix_hashes: np.ndarray, salts: np.ndarray, frequent_prefixes: HashIndex
) -> tuple[np.ndarray, np.ndarray]:
    """Return each suffix's partition key and whether its node is split across partitions.

    The key is the hash of the shortest infrequent prefix. If even the full window is frequent, the salt is used
    instead, which spreads the node across partitions.
    """
    keys = salts.copy()
    is_split = np.ones(len(salts), bool)
    for level in prefix_hashes:
        unassigned = np.flatnonzero(is_split)
        assigned = unassigned[frequent_prefixes.find(level[unassigned]) < 0]
        keys[assigned], is_split[assigned] = level[assigned], False
    return keys, is_split


def _encode_leaf_paths(prefix_hashes: np.ndarray) -> pa.Array:
    """Encode each root-to-leaf path as 16 bits per shorter prefix, followed by the full 64-bit window hash."""
    inner_labels = (prefix_hashes[:-1] >> np.uint64(48)).astype("<u2").T
    labels = np.ascontiguousarray(
        np.hstack(
            [inner_labels, prefix_hashes[-1].astype("<u8").view("<u2").reshape(-1, 4)]
        )
    )
    offsets = 2 * labels.shape[1] * np.arange(len(labels) + 1)
    return binary_array(labels.ravel().view(np.uint8), offsets).cast(pa.binary())


def _find_deepest_nodes(paths: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the leaves under an internal node at window depth, and the node id for each.

    A group's subtrees are built top-down. At each level, a node's leaves are grouped by their next edge label and
    singletons are pruned.
    """
    paths = paths.cast(pa.binary(len(paths[0].as_py())))
    labels = np.frombuffer(
        paths.buffers()[1], "<u2", len(paths) * paths.type.byte_width // 2
    ).reshape(len(paths), -1)
    leaves = np.arange(len(paths))
    nodes = np.zeros(len(paths), np.int64)
    for level in [
        *labels[:, :-4].T,
        *np.ascontiguousarray(labels[:, -4:]).view("<u4").T,
    ]:
        children = (
            pa.array(nodes << 32 | level[leaves]).dictionary_encode().indices.to_numpy()
        )
        is_internal = np.bincount(children)[children] > 1
        leaves = leaves[is_internal]
        nodes = children[is_internal].astype(np.int64)
    return leaves, nodes


def _find_duplicate_leaves(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield all but the earliest leaf of each node at window depth.

    For a node split across groups, also yield its earliest leaf, with ``split_node`` set for global ranking.
    """
    batches = list(batches)
    if not batches:
        return
    (group,) = pa.Table.from_batches(batches).combine_chunks().to_batches()
    leaves, nodes = _find_deepest_nodes(group["path"])
    sort_keys = (
        pc.rank(group["id"].take(leaves), tiebreaker="dense")
        .to_numpy()
        .astype(np.int64)
    )
    sort_keys = sort_keys << 32 | group["start"].to_numpy()[leaves]
    min_sort_keys = np.full(len(group), np.iinfo(np.int64).max)
    np.minimum.at(min_sort_keys, nodes, sort_keys)
    is_duplicate = np.zeros(len(group), bool)
    is_duplicate[leaves] = sort_keys > min_sort_keys[nodes]
    candidates = group.select(["id", "start"]).append_column(
        "split_node", pc.if_else(is_duplicate, None, group["path"])
    )
    yield candidates.filter(pc.or_(is_duplicate, group["is_split"]))


def _merge_spans(first_starts: Column, last_starts: Column, window: int) -> Column:
    """Merge runs of windows into maximal word spans, given the sorted starts of their first and last windows."""
    span_starts = F.filter(
        first_starts,
        lambda first, i: coalesce(first > get(last_starts, i - 1) + window, lit(True)),
    )
    span_last_starts = F.filter(
        last_starts,
        lambda last, i: coalesce(get(first_starts, i + 1) > last + window, lit(True)),
    )
    return zip_with(
        span_starts,
        span_last_starts,
        lambda start, last: struct(start.alias("start"), (last + window).alias("end")),
    )


def _hint_shuffle_hash(spans: DataFrame) -> DataFrame:
    """Add a shuffle hash join hint.

    Spans grow with the corpus, so they must not be broadcast. A hash join also avoids sorting the texts.
    """
    return spans.hint("shuffle_hash")


def _resolve_word_spans(
    words: Words, spans: pa.Array
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Clip spans to their texts and return each non-empty span's row, start and exclusive end index in ``words``."""
    rows, flat_spans = (
        np.repeat(np.arange(len(spans)), spans.value_lengths().fill_null(0)),
        spans.flatten(),
    )
    starts, ends = (
        np.minimum(flat_spans.field(name).to_numpy(), words.counts[rows])
        for name in ("start", "end")
    )
    rows, starts, ends = (values[starts < ends] for values in (rows, starts, ends))
    return rows, words.bounds[rows] + starts, words.bounds[rows] + ends


def _add_deduplicated_text(
    docs: DataFrame,
    result_column: str,
    window: int,
    keep_layout: bool,
    id_column: str,
    text_column: str,
) -> DataFrame:
    """Add ``result_column``, a struct of the deduplicated ``text``, ``n_words`` and ``n_removed``."""

    def remove_spans_in_chunks(texts: pa.Array, spans: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                _remove_spans(texts[chunk], spans[chunk], keep_layout)
                for chunk in iter_chunk_slices(texts)
            ]
        )

    spans = find_repeated_spans(docs, window, id_column, text_column).toDF(
        id_column, result_column
    )
    remove_spans_udf = arrow_udf(
        remove_spans_in_chunks,
        "struct<text: string, n_words: bigint, n_removed: bigint>",
    )
    result = remove_spans_udf(col(text_column).cast("string"), result_column).alias(
        result_column
    )
    return docs.join(_hint_shuffle_hash(spans), id_column, "left").select(
        *quote_columns(docs), result
    )


def _remove_spans(texts: pa.Array, spans: pa.Array, keep_layout: bool) -> pa.Array:
    words = Words(texts)
    rows, span_starts, span_ends = _resolve_word_spans(words, spans)
    if keep_layout:
        # Also remove the whitespace before each span, or after it if the span is at the start of the text.
        at_text_start = span_starts == words.bounds[rows]
        at_text_end = span_ends == words.bounds[rows + 1]
        byte_starts = np.where(
            at_text_start, words.starts[span_starts], words.ends[span_starts - 1]
        )
        byte_ends = np.where(
            at_text_start & ~at_text_end,
            words.starts[np.minimum(span_ends, len(words) - 1)],
            words.ends[span_ends - 1],
        )
        segment_starts = np.sort(np.append(words.offsets[:-1] + 1, byte_ends))
        segments = words.spans(
            segment_starts, np.sort(np.append(words.offsets[1:], byte_starts))
        )
        segments = pa.LargeListArray.from_arrays(
            counts_to_offsets(np.bincount(rows, minlength=words.n_texts) + 1), segments
        )
        deduped_texts = pc.binary_join(segments, pa.scalar(b"", pa.large_binary()))
    else:
        deduped_texts = words.joined(~span_mask(span_starts, span_ends, len(words)))
    deduped_texts = pc.if_else(
        texts.is_null(), None, deduped_texts.cast(pa.binary()).view(pa.string())
    )
    n_removed = np.bincount(rows, span_ends - span_starts, words.n_texts).astype(
        np.int64
    )
    return pa.StructArray.from_arrays(
        [deduped_texts, words.counts, n_removed], ["text", "n_words", "n_removed"]
    )
