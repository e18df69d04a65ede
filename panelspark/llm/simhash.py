"""Detect near-duplicate texts with SimHash (Charikar, 2002), using exact Hamming distances computed in tiles.

A tile holds distinct fingerprints with the same popcount (number of set bits). Tile pairs are compared with XOR and
a bit count. Pairs whose popcounts differ by more than the radius cannot contain a match and are skipped.

Popcount pruning alone is still quadratic, so fingerprints are first assigned to overlapping shards of roughly
constant size, and tiles are built per shard. Any two fingerprints within the radius share at least one shard, so
the matches do not depend on the shard size.
"""

import math
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bool_or,
    ceil,
    col,
    collect_list,
    count,
    count_if,
    explode,
    lit,
    lower,
    lpad,
    min_by,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from panelspark.errors import InvalidInputError
from panelspark.llm.groups import assign_component_ids
from panelspark.llm.tables import quote_columns
from panelspark.llm.words import Words, apply_text_udf, ranges
from panelspark.operators.bounded import broadcast_if_small
from panelspark.operators.components import local_components
from panelspark.operators.skew import SaltPlan, salted_join
from panelspark.sources.scratch import (
    materialize_with_count,
    materialize,
    materialize_with_metrics,
    scratch_tables,
)

SHARD_SIZE = 4096
TILE_SIZE = 1024
_MAX_PENDING_EDGES = 1 << 20


def fingerprint(text: Column, shingle_words: int = 4, seed: int = 42) -> Column:
    """Compute a 64-bit SimHash by strict bitwise majority over the XXH64 shingle hashes, including duplicates.

    ASCII letters are lowercased, and a shingle's words are joined by a single space. A text with fewer than
    ``shingle_words`` words forms one shingle. Null texts and texts with no words have fingerprint 0.
    """
    return apply_text_udf(
        lambda texts: pa.array(_compute_fingerprints(texts, shingle_words, seed)),
        "bigint",
        text,
    )


def find_simhash_components(
    docs: DataFrame,
    shingle_words: int = 4,
    radius: int = 4,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's id, ``fingerprint`` (16 hex digits) and ``component_id`` (its connected component's min id).

    Fingerprints are connected if their Hamming distance is at most ``radius``, so all texts with no words share one
    component. Duplicate rows are preserved, null ids are skipped when choosing the component id, other columns are
    ignored, and empty input returns an empty DataFrame.
    """
    doc_fingerprints = docs.select(
        col(id_column).alias("id"),
        fingerprint(col(text_column), shingle_words).alias("node"),
    )
    hex_fingerprint = lpad(lower(F.hex("node")), 16, "0").alias("fingerprint")
    return _add_component_ids(doc_fingerprints, radius).select(
        col("id").alias(id_column), hex_fingerprint, "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 4,
    radius: int = 4,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the document with the minimum id in each component from ``find_simhash_components``, unchanged.

    Ties on id are broken by the text that sorts first. Rows with a null id are dropped. The documents are shuffled
    only if there are too many dropped ids to broadcast, or if a retained id has multiple rows.
    """
    doc_id = col(id_column)
    components = find_simhash_components(
        docs, shingle_words, radius, id_column, text_column
    ).filter(doc_id.isNotNull())
    is_retained = bool_or(doc_id == col("component_id")).alias("stays")
    duplicate_ids = (
        components.groupBy(doc_id)
        .agg(is_retained, count("*").alias("n_rows"))
        .filter("NOT stays OR n_rows > 1")
    )
    duplicate_ids, metrics = materialize_with_metrics(
        duplicate_ids, n_going=count_if(~col("stays")), n_repeated=count_if("stays")
    )
    ids_to_drop = broadcast_if_small(
        duplicate_ids.filter("NOT stays").select(doc_id), metrics["n_going"]
    )
    retained_docs = (
        docs.filter(doc_id.isNotNull())
        .join(ids_to_drop, id_column, "left_anti")
        .select(quote_columns(docs))
    )
    if not metrics["n_repeated"]:
        return retained_docs
    min_text_row = min_by(struct(*quote_columns(docs)), struct(text_column))
    return (
        retained_docs.groupBy(doc_id.alias("id"))
        .agg(min_text_row.alias("doc"))
        .select("doc.*")
    )


def find_fingerprint_edges(
    fingerprints: DataFrame,
    n_fingerprints: int,
    radius: int,
    shard_size: int = SHARD_SIZE,
    tile_size: int = TILE_SIZE,
) -> DataFrame:
    """Return near-duplicate edges (``a``, ``b``) among the ``n_fingerprints`` distinct values of ``node``.

    The edges give the same connected components as all pairs within ``radius``. Each task reduces its matching
    pairs to a spanning forest, which avoids emitting one row per pair for dense clusters.
    """
    if not 0 <= radius < 32:
        raise InvalidInputError("The radius must be from 0 to 31 bits")

    def compare_tile_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _compare_tiles(batch["tile"], batch["other_tile"], radius)

    masks = build_shard_masks(n_fingerprints, radius, shard_size)
    shard_keys = array(
        *(xxhash64(lit(mask), col("node").bitwiseAND(mask)) for mask in masks)
    )
    sharded = fingerprints.select(
        "node", bit_count("node").alias("ones"), explode(shard_keys).alias("shard")
    )
    with scratch_tables(fingerprints.sparkSession) as materialize_temp:
        n_parts = ceil(count("*") / tile_size).alias("n_parts")
        oversized_groups = materialize_temp(
            sharded.groupBy("shard", "ones").agg(n_parts).filter("n_parts > 1")
        )

        def with_n_parts(df: DataFrame) -> DataFrame:
            return df.join(oversized_groups, ["shard", "ones"], "left").fillna(
                {"n_parts": 1}
            )

        salted = with_n_parts(sharded).withColumn(
            "part", pmod(xxhash64("node"), col("n_parts"))
        )
        tiles = materialize_temp(
            salted.groupBy("shard", "ones", "part").agg(
                collect_list("node").alias("tile")
            )
        )
        candidate_popcount = explode(sequence("ones", col("ones") + radius))
        probe_tiles = tiles.select(
            "shard",
            "tile",
            struct("ones", "part").alias("home"),
            candidate_popcount.alias("ones"),
        )
        tile_pairs = (
            with_n_parts(probe_tiles)
            .withColumn("part", explode(sequence(lit(0), col("n_parts") - 1)))
            .filter(col("home") <= struct("ones", "part"))
            .join(
                tiles.withColumnRenamed("tile", "other_tile"), ["shard", "ones", "part"]
            )
        )
        return materialize(
            tile_pairs.select("tile", "other_tile").mapInArrow(
                compare_tile_batches, "a bigint, b bigint"
            )
        )


def build_shard_masks(
    n_fingerprints: int, radius: int, shard_size: int = SHARD_SIZE
) -> list[int]:
    """Build signed bit masks such that any two fingerprints within ``radius`` are equal under at least one mask.

    Given ``radius + k`` disjoint bit blocks, two such fingerprints match on at least ``k`` of them. The masks use
    enough bits to reduce the expected shard size to ``shard_size``. Small inputs use a single shard.
    """
    n_bits = math.ceil(math.log2(max(n_fingerprints / shard_size, 1)))
    if 2**n_bits <= radius + 1:
        return [0]
    blocks_per_mask = max(
        range(1, 9), key=lambda k: min(n_bits, k * (64 // (radius + k)))
    )
    width = min(math.ceil(n_bits / blocks_per_mask), 64 // (radius + blocks_per_mask))
    blocks = [
        (2**width - 1) << (width * block) for block in range(radius + blocks_per_mask)
    ]
    return (
        np.array(
            [sum(subset) for subset in combinations(blocks, blocks_per_mask)], np.uint64
        )
        .view(np.int64)
        .tolist()
    )


def _add_component_ids(df: DataFrame, radius: int) -> DataFrame:
    """Add ``component_id`` to rows of ``id`` and fingerprint ``node``, deduplicating fingerprints before comparison."""
    df = materialize(df)
    fingerprints, n_fingerprints = materialize_with_count(
        df.groupBy("node").agg(
            F.min("id").alias("first_id"), count("*").alias("n_rows")
        )
    )
    components = assign_component_ids(
        fingerprints, find_fingerprint_edges(fingerprints, n_fingerprints, radius)
    ).select("node", "component_id")
    return salted_join(
        df,
        materialize(components),
        SaltPlan(fingerprints, ["node"], col("n_rows")),
        xxhash64("id"),
    )


def _compute_fingerprints(texts: pa.Array, shingle_words: int, seed: int) -> np.ndarray:
    words = Words(Words(texts, lower=True).joined())
    n_shingles = np.maximum(words.counts - shingle_words + 1, words.counts > 0)
    text_indices = np.repeat(np.arange(words.n_texts), n_shingles)
    first_word = ranges(words.bounds[:-1], n_shingles)
    last_word = (
        np.minimum(first_word + shingle_words, words.bounds[1:][text_indices]) - 1
    )
    raw, digest = words.raw, xxhash.xxh64_intdigest
    spans = zip(words.starts[first_word].tolist(), words.ends[last_word].tolist())
    hashes = np.array([digest(raw[start:end], seed) for start, end in spans], "<u8")

    # Deriving bit counts from per-text byte histograms takes one eighth of the work of counting each bit directly.
    bit_table = np.unpackbits(
        np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
    ).astype(np.float64)
    bit_counts = [
        np.bincount(
            256 * text_indices + byte_values, minlength=256 * words.n_texts
        ).reshape(-1, 256)
        @ bit_table
        for byte_values in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    return (
        np.packbits(
            2 * np.hstack(bit_counts) > n_shingles[:, None], axis=1, bitorder="little"
        )
        .view("<i8")
        .ravel()
    )


def _compare_tiles(
    left_tiles: pa.Array, right_tiles: pa.Array, radius: int
) -> Iterator[pa.RecordBatch]:
    pending_edges, n_pending = [], 0
    for pair_no, pair in enumerate(zip(left_tiles, right_tiles), start=1):
        left, right = (tile.values.to_numpy() for tile in pair)
        match_indices = np.flatnonzero(
            np.bitwise_count((left[:, None] ^ right).view(np.uint64)) <= radius
        )
        edges = np.array(
            [left[match_indices // len(right)], right[match_indices % len(right)]]
        )
        pending_edges.append(edges[:, edges[0] != edges[1]])
        n_pending += len(match_indices)
        if n_pending >= _MAX_PENDING_EDGES or pair_no == len(left_tiles):
            yield pa.record_batch(
                list(local_components(*np.hstack(pending_edges))), ["a", "b"]
            )
            pending_edges, n_pending = [], 0
