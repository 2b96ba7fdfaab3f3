import os
import zlib
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from tests.helpers import to_pandas
from tests.llm.corpus import EDGE_CASE_DOCS, generate_text
from txrisk.llm.jobs import pack_documents
from txrisk.llm.packing import (
    PACKING_RULES,
    PackingSettings,
    pack_best_fit,
    build_sequences,
    pack_pieces,
    plan_sequences,
)
from txrisk.llm.tokens import (
    ID_TYPE,
    Encoder,
    default_tokenizer_path,
    tokenize_documents,
)
from txrisk.sources.tables import Folder


@pytest.fixture(scope="module")
def plain_ids():
    tokenizer = Tokenizer.from_file(default_tokenizer_path())
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


@pytest.fixture(scope="module")
def encoder():
    return Encoder(default_tokenizer_path())


@settings(max_examples=500)
@given(text=st.text() | st.text(" \n\t\r\x1c\x85\xa0'sa1.é"))
def test_encoder_matches_tokenizer_ids(encoder, plain_ids, text):
    assert encoder.encode(text).tolist() == plain_ids(text)


def test_encoder_handles_long_texts_long_words_and_special_tokens(encoder, plain_ids):
    for text in (
        generate_text("cc", 9_000, 1).replace("\n", " \n\n "),
        "a" * 50_000,
        " " * 50_000 + "x",
        "a <|endoftext|> b",
    ):
        assert encoder.encode(text).tolist() == plain_ids(text)


def test_encoder_supports_other_tokenizer_types():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    text = generate_text("bb", 2_000, 1)
    assert (
        Encoder(path).encode(text).tolist()
        == Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids
    )


def reference_best_fit(lengths, packing):
    capacity = packing.capacity
    weights = np.array([1, packing.document_weight, packing.attention_weight])
    loads, placements = [], []
    for length in lengths:
        demand = np.array([length, 1, length**2]) / capacity
        remaining = {
            idx: 1 - load - demand
            for idx, load in enumerate(loads)
            if (load + demand <= 1).all()
        }
        scores = {
            idx: weights @ (slack * (slack if packing.rule == "norm" else demand))
            for idx, slack in remaining.items()
        }
        best_bin = min(scores, key=scores.get, default=len(loads))
        loads += [np.zeros(3)] * (best_bin == len(loads))
        placements.append((best_bin, loads[best_bin][0] * capacity[0]))
        loads[best_bin] = loads[best_bin] + demand
    return placements


@given(
    lengths=st.lists(st.integers(1, 80), max_size=60),
    rule=st.sampled_from(PACKING_RULES),
)
def test_best_fit_matches_reference_implementation(lengths, rule):
    lengths = sorted(lengths, reverse=True)
    packing = PackingSettings(64, 4, 2_048, rule, 0.5, 0.25)
    assert list(
        zip(*pack_best_fit(np.array(lengths, np.int64), packing))
    ) == reference_best_fit(lengths, packing)


def test_packing_respects_capacity_limits_across_pools(spark, as_if_huge):
    lengths = [
        None,
        -3,
        500,
        *np.random.default_rng(1).integers(1, 50, 600).tolist(),
        *[20] * 300,
    ]
    rows = [(min(idx, 700), length, "old") for idx, length in enumerate(lengths)]
    pieces = spark.createDataFrame(
        rows, "doc_id bigint, length int, offset string"
    ).withColumn("pool", lit("mine"))
    packing = PackingSettings(max_tokens=100, max_documents=5, max_attention=3_000)
    packed = to_pandas(pack_pieces(pieces, packing, pieces_per_pool=200))
    assert len(packed) == len(lengths) and set(packed.pool) == {"mine"}
    for _, sequence in packed.assign(length=packed.length.fillna(0).clip(0)).groupby(
        "sequence_id"
    ):
        ordered = sequence.sort_values(["offset", "length"])
        assert (
            ordered.offset.tolist()
            == (ordered.length.cumsum() - ordered.length).tolist()
        )
        if ordered.length.tolist() != [500]:
            assert (
                ordered.length.sum() <= 100
                and len(ordered) <= 5
                and sum(ordered.length**2) <= 3_000
            )
    repacked = pack_pieces(pieces.repartition(5), packing, pieces_per_pool=200)
    assert Counter(repacked.select("doc_id", "sequence_id").collect()) == Counter(
        zip(packed.doc_id, packed.sequence_id)
    )


def test_edge_case_docs_round_trip_through_sequences(odd_docs, plain_ids):
    pieces = tokenize_documents(
        odd_docs, default_tokenizer_path(), max_tokens=256, end_id=2
    )
    plan = plan_sequences(pieces, PackingSettings(256))
    sequence_rows = build_sequences(pieces, plan).collect()
    sequences = {
        row.sequence_id: np.frombuffer(row.token_ids, ID_TYPE) for row in sequence_rows
    }
    actual, expected = Counter(), Counter()
    for row in plan.collect():
        ids = sequences[row.sequence_id][row.offset : row.offset + row.length]
        assert zlib.crc32(ids) == row.ids_crc32
        actual[row.doc_id, row.piece, row.start, tuple(ids)] += 1
    for row in EDGE_CASE_DOCS:
        ids = [*plain_ids(row.text or ""), 2]
        bounds = [0, *range(len(ids) % 256 or 256, len(ids) + 1, 256)]
        expected.update(
            (row.doc_id, idx, a, tuple(ids[a:b]))
            for idx, (a, b) in enumerate(zip(bounds, bounds[1:]))
        )
    assert actual == expected and max(map(len, sequences.values())) == 256


def test_empty_table(no_docs):
    assert plan_sequences(
        tokenize_documents(no_docs, default_tokenizer_path(), max_tokens=8, end_id=2)
    ).isEmpty()


def test_job_packing_efficiency_exceeds_99_percent(spark, medium_dir, tmp_path):
    plan = to_pandas(pack_documents(spark, medium_dir, output_dir=str(tmp_path)))
    sequence_lengths = plan.groupby("sequence_id").length.sum()
    assert sequence_lengths.max() == 1_024 and sequence_lengths.mean() > 0.99 * 1_024
    assert Folder(spark, str(tmp_path)).read("sequences").count() == len(
        sequence_lengths
    )
