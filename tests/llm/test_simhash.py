import random
import re
import string
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
import xxhash
from hypothesis import given
from hypothesis import strategies as st

from tests.helpers import read_pandas
from tests.llm.corpus import EDGE_CASE_DOCS, preserves_conflicting_columns
from txrisk.llm.byte_index import find_close_pairs, covering_masks, find_spanning_edges
from txrisk.llm.jobs import group_near_duplicates
from txrisk.llm.simhash import drop_near_duplicates, find_near_duplicate_groups, simhash

TO_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def reference_simhash(text):
    words = re.findall(r"[^ \t-\r]+", (text or "").translate(TO_LOWER))
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def is_within_distance(left, right, max_distance):
    return ((left ^ right) % 2**64).bit_count() <= max_distance


def find_connected_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        if dst not in components[src]:
            merged = components[src] | components[dst]
            components |= dict.fromkeys(merged, merged)
    return components


def brute_force_groups(docs):
    fingerprints = [(doc_id, reference_simhash(text)) for doc_id, text in docs]
    values = {value for _, value in fingerprints}
    components = find_connected_components(
        values,
        (pair for pair in combinations(values, 2) if is_within_distance(*pair, 3)),
    )
    with_ids = [(doc_id, value) for doc_id, value in fingerprints if doc_id is not None]
    return Counter(
        (
            doc_id,
            f"{value:016x}",
            min(
                (
                    other_id
                    for other_id, other in with_ids
                    if other in components[value]
                ),
                default=None,
            ),
        )
        for doc_id, value in fingerprints
    )


def generate_clustered_fingerprints(seed, n_centres, n_values, n_bits):
    rng = random.Random(seed)
    centres = [rng.getrandbits(64) for _ in range(n_centres)]
    flippable_bits = [1 << bit for bit in range(0, 64, 64 // n_bits)]
    flip_masks = (
        sum(rng.sample(flippable_bits, rng.randint(0, 7))) for _ in range(n_values)
    )
    return sorted({(rng.choice(centres) ^ mask) - 2**63 for mask in flip_masks})


@given(text=st.text("aB É\t\x0b\x1c\x85\xa0", max_size=30))
def test_simhash_matches_reference_implementation(text):
    assert simhash(text.encode()) % 2**64 == reference_simhash(text)


@pytest.mark.parametrize("max_distance", range(8))
def test_index_finds_exactly_the_pairs_within_hamming_distance(max_distance):
    values = np.array(generate_clustered_fingerprints(max_distance, 3, 250, 64))
    actual = set()
    for mask in covering_masks(max_distance):
        bucket_ids = np.unique(values & mask, return_inverse=True)[1]
        actual |= set(
            zip(
                *values[
                    find_close_pairs(
                        bucket_ids, np.full(len(values), mask), values, max_distance
                    )
                ].tolist()
            )
        )
    assert actual == {
        pair
        for pair in combinations(values.tolist(), 2)
        if is_within_distance(*pair, max_distance)
    }


def test_splitting_oversized_buckets_preserves_connected_components(spark, as_if_huge):
    values = generate_clustered_fingerprints(1, 2, 900, 32)
    edges = find_spanning_edges(
        spark.createDataFrame([[value] for value in values], "fingerprint bigint"),
        3,
        max_cell=24,
    )
    expected = find_connected_components(
        values,
        (pair for pair in combinations(values, 2) if is_within_distance(*pair, 3)),
    )
    assert (
        find_connected_components(values, edges.collect()) == expected
        and 50 < len(set(expected.values())) < len(values) - 50
    )


def test_edge_case_groups_match_brute_force_and_deduplicate_to_one_row(
    odd_docs, as_if_huge
):
    expected = brute_force_groups([row[:2] for row in EDGE_CASE_DOCS])
    assert Counter(find_near_duplicate_groups(odd_docs).collect()) == expected
    deduplicated = drop_near_duplicates(odd_docs).collect()
    duplicates = {
        row
        for row in EDGE_CASE_DOCS
        if row.doc_id in (101, 102, 106, 107) or row[:2] == (None, None)
    }
    assert Counter(row[:5] for row in deduplicated) == Counter(
        set(EDGE_CASE_DOCS) - duplicates
    ) and preserves_conflicting_columns(deduplicated)


def test_empty_table(no_docs):
    assert (
        find_near_duplicate_groups(no_docs).isEmpty()
        and drop_near_duplicates(no_docs).isEmpty()
    )


def test_job_matches_brute_force(spark, small_dir):
    docs = read_pandas(small_dir, "documents")
    expected = brute_force_groups(zip(docs.doc_id, docs.text))
    assert Counter(group_near_duplicates(spark, small_dir).collect()) == expected
