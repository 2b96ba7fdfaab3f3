import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from tests.helpers import read_pandas
from txrisk.llm import hamming_search
from txrisk.llm.hamming_search import MultiIndex, find_nearest_codes, sign_code
from txrisk.llm.jobs import nearest_embeddings

CODES_SCHEMA = "vec_id bigint, code array<bigint>"


def brute_force_knn(codes, queries, k):
    """Return each query's ``k`` nearest codes by Hamming distance. Both inputs are sets of (id, integer code)."""
    neighbours = []
    for query_id, query in queries:
        nearest = sorted(
            ((query ^ code).bit_count(), code_id) for code_id, code in codes
        )[:k]
        neighbours += [
            (query_id, rank, code_id, distance)
            for rank, (distance, code_id) in enumerate(nearest, 1)
        ]
    return sorted(neighbours)


def to_integer_codes(rows):
    valid_rows = (
        (row_id, words) for row_id, words in rows if row_id is not None and words
    )
    return {
        (row_id, sum((word or 0) % 2**64 << 64 * i for i, word in enumerate(words)))
        for row_id, words in valid_rows
    }


@pytest.mark.parametrize("block_rows", [12, 1 << 17])
def test_single_and_multi_pass_search_match_brute_force_on_edge_cases(
    spark, block_rows
):
    rng = np.random.default_rng(5)
    rows = [
        (i, [word])
        for i, word in enumerate(rng.integers(-(2**63), 2**63, 400).tolist())
    ]
    rows += [(1_000 + i, [12_345 ^ (i % 7 == 0) << i % 60]) for i in range(200)]
    rows += [
        (2_000, None),
        (2_025, []),
        (None, [1]),
        (2_050, [None]),
        (2_075, [3, -1]),
        (0, [9]),
        *[rows[25]] * 9,
    ]
    codes = spark.createDataFrame(rows, CODES_SCHEMA).withColumns(
        {"id": lit("mine"), "reach": lit(0)}
    )
    neighbours = find_nearest_codes(
        codes, codes.where("vec_id % 25 = 0"), 5, block_rows=block_rows
    )
    integer_codes = to_integer_codes(rows)
    assert sorted(neighbours.collect()) == brute_force_knn(
        integer_codes, {row for row in integer_codes if row[0] % 25 == 0}, 5
    )


def test_search_stops_when_radius_reaches_kth_distance(monkeypatch):
    codes = np.random.default_rng(1).integers(0, 2**64, (20_000, 1), np.uint64)
    codes[1:3, 0] = codes[0, 0] ^ np.array([0b1, 0b11111], np.uint64)
    index, steps = MultiIndex(codes), []
    original_probe = index._probe
    monkeypatch.setattr(
        index, "_probe", lambda *args: steps.append(args[3]) or original_probe(*args)
    )
    monkeypatch.setattr(hamming_search, "_PROBES_AT_ONCE", 3)
    assert index.nearest(codes[:1], 3, np.array([64])).tolist() == [
        [0, 0, 0],
        [0, 1, 1],
        [0, 5, 2],
    ]
    assert steps == [0, 1, 2, 3, 4, 5]


def test_fewer_than_k_codes_and_empty_inputs(spark):
    codes = spark.createDataFrame([(1, [0]), (2, [-1])], CODES_SCHEMA)
    assert sorted(
        find_nearest_codes(codes, codes.where("vec_id = 1"), 5).collect()
    ) == [(1, 1, 1, 0), (1, 2, 2, 64)]
    assert (
        find_nearest_codes(codes.limit(0), codes).isEmpty()
        and find_nearest_codes(codes, codes.limit(0)).isEmpty()
    )


def test_sign_codes(spark):
    vectors = [[1.0, -1.0, 0.0, None, float("nan"), 2.0], [1.0] * 65, [], None]
    df = spark.createDataFrame([(vector,) for vector in vectors], "vector array<float>")
    assert [row[0] for row in df.select(sign_code(col("vector"))).collect()] == [
        [0b100001],
        [-1, 1],
        None,
        None,
    ]


def test_job_has_full_recall(spark, medium_dir):
    table = read_pandas(medium_dir, "embeddings")
    codes = {
        (row.vec_id, int.from_bytes(np.packbits(row.embedding > 0)))
        for row in table.itertuples()
    }
    expected = brute_force_knn(codes, {row for row in codes if row[0] % 50 == 0}, 10)
    assert sorted(nearest_embeddings(spark, medium_dir).collect()) == expected
