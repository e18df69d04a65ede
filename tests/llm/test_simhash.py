"""Tests for SimHash fingerprints and connected components against a brute-force reference."""

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from panelspark.llm.simhash import (
    drop_near_duplicates,
    find_fingerprint_edges,
    build_shard_masks,
    find_simhash_components,
)
from tests import brute_force
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    WORD,
    documents,
    preserves_conflicting_columns,
    lower_ascii,
    generate_prose,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows


def reference_fingerprint(text: str | None) -> int:
    words = WORD.findall(lower_ascii(text))
    shingles = [
        " ".join(words[start : start + 4])
        for start in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def pairs_within_hamming_radius(
    simhashes: list[int], radius: int = 4
) -> list[tuple[int, int]]:
    return [
        (i, j)
        for i, a in enumerate(simhashes)
        for j in range(i + 1)
        if (a ^ simhashes[j]).bit_count() <= radius
    ]


def flip_random_bits(value: int, n_bits: int, rng: np.random.Generator) -> int:
    return value ^ sum(1 << int(bit) for bit in rng.choice(64, n_bits, replace=False))


def test_fingerprints_and_components_match_brute_force(spark):
    originals = [generate_prose(600, seed) for seed in range(6)]
    near_duplicates = [
        f"{text} {generate_prose(n, n)}"
        for text in originals[:3]
        for n in range(0, 24, 3)
    ]
    texts = [
        *near_duplicates,
        *EDGE_CASE_TEXTS,
        *originals,
        originals[5].replace("ka", "KA").replace(" ", "\t "),
    ]
    simhashes = [reference_fingerprint(text) for text in texts]
    component_ids = {
        member: min(group)
        for group in brute_force.components(pairs_within_hamming_radius(simhashes))
        for member in group
    }

    assert len(set(component_ids.values())) < len(set(simhashes)) < len(simhashes)
    expected = [
        (doc_id, f"{value:016x}", component_ids[doc_id])
        for doc_id, value in enumerate(simhashes)
    ]
    assert (
        collect_sorted_rows(find_simhash_components(documents(spark, texts)))
        == expected
    )


@pytest.mark.parametrize(
    ("shard_size", "tile_size"), [(4_096, 1_024), (4_096, 5), (8, 5)]
)
def test_components_are_independent_of_shard_and_tile_size(
    spark, shard_size, tile_size
):
    rng = np.random.default_rng(0)
    simhashes = [
        0,
        15,
        31,
        2**64 - 1,
        2**63 - 1,
        *rng.integers(0, 2**64, 150, np.uint64).tolist(),
    ]
    simhashes += [flip_random_bits(simhashes[5], 2, rng) for _ in range(120)] + [
        flip_random_bits(value, 5, rng) for value in simhashes[6:40]
    ]
    for _ in range(60):
        simhashes.append(flip_random_bits(simhashes[-1], 4, rng))
    simhashes = sorted(set(simhashes))
    signed = np.array(simhashes, np.uint64).view(np.int64).tolist()

    edges = find_fingerprint_edges(
        spark.createDataFrame(pa.table({"node": signed})),
        len(simhashes),
        4,
        shard_size,
        tile_size,
    )
    expected = [
        (signed[i], signed[j])
        for i, j in pairs_within_hamming_radius(simhashes)
        if i != j
    ]
    assert brute_force.components(collect_sorted_rows(edges)) == brute_force.components(
        expected
    )


@pytest.mark.parametrize("n_prints", [10, 10**5, 10**8, 10**11])
@pytest.mark.parametrize("radius", [0, 3, 4])
def test_fingerprints_within_radius_always_share_a_shard(n_prints, radius):
    rng = np.random.default_rng(radius)
    masks = build_shard_masks(n_prints, radius)
    for differing_bits in (flip_random_bits(0, radius, rng) for _ in range(500)):
        assert any(differing_bits & mask == 0 for mask in masks)


def test_keeps_one_row_per_component_with_edge_case_input(spark):
    text = generate_prose(300, 1)
    texts = [text, text, text.replace("ka", "KA"), None, "", "alone", text, "no id"]
    docs = documents(spark, texts, [7, 7, 9, 4, 2, 5, None, None])
    deduped = drop_near_duplicates(
        with_conflicting_columns(docs, "fingerprint", "component_id")
    )

    assert collect_sorted_rows(deduped, "doc_id", "text") == [
        (2, ""),
        (5, "alone"),
        (7, text),
    ] and preserves_conflicting_columns(deduped)
    assert drop_near_duplicates(docs.limit(0)).isEmpty()
