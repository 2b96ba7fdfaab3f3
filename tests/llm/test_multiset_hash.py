from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql.functions import lit

from tests.llm.corpus import EDGE_CASE_DOCS, preserves_conflicting_columns
from txrisk.llm import multiset_hash as hashing
from txrisk.llm.jobs import fingerprint_corpus


def reference_multiset_hash(text):
    lanes = np.zeros(64, np.int64)
    seeds = [
        xxhash.xxh64_intdigest(seed.to_bytes(4, "little"), 42) for seed in range(8)
    ]
    for paragraph in filter(None, (text or "").split("\n")):
        digest = b"".join(
            xxhash.xxh64_digest(paragraph.encode(), seed) for seed in seeds
        )
        lanes += 2 * np.frombuffer(digest, np.int8).astype(int) + 1
    return lanes.astype(">u4").tobytes().hex()


def test_fingerprints_match_reference_on_edge_cases(odd_docs):
    rows = hashing.fingerprint_documents(
        odd_docs.withColumn("Fingerprint", lit("old"))
    ).collect()
    assert Counter(row[:5] for row in rows) == Counter(
        EDGE_CASE_DOCS
    ) and preserves_conflicting_columns(rows)
    assert [row.fingerprint for row in rows] == [
        reference_multiset_hash(row.text) for row in rows
    ]


def test_fingerprint_is_order_independent_and_supports_incremental_updates(spark):
    stored = hashing.from_hex(lit(reference_multiset_hash("one\ntwo\nthree")))
    near_overflow = hashing.from_hex(lit("7fffffff" * 64))
    fingerprints = (
        hashing.multiset_hash(lit("three\n\none\ntwo\n")),
        hashing.delete_paragraphs(
            hashing.insert_paragraphs(stored, lit("four\none")), lit("two")
        ),
        hashing.delete_paragraphs(stored, lit("two\nthree\none")),
        hashing.delete_paragraphs(
            hashing.insert_paragraphs(near_overflow, lit("one")), lit("one")
        ),
    )
    expected = (
        reference_multiset_hash("one\ntwo\nthree"),
        reference_multiset_hash("one\none\nthree\nfour"),
        "0" * 512,
        "7fffffff" * 64,
    )
    assert spark.range(1).select(*map(hashing.to_hex, fingerprints)).first() == expected
    assert reference_multiset_hash("one\none") != reference_multiset_hash("one")


def test_similarity_estimates_paragraph_overlap(spark):
    def make_text(start):
        return "\n".join(f"paragraph {i}" for i in range(start, start + 400))

    pairs = [(make_text(0), make_text(shift)) for shift in (0, 40, 200, 400)] + [
        (None, ""),
        (None, "word"),
    ]
    df = spark.createDataFrame(pairs, "text string, draft string")
    similarities = [
        row.near_draft
        for row in hashing.fingerprint_documents(
            df, versions={"draft": "draft"}
        ).collect()
    ]
    assert similarities[:4] == pytest.approx([1, 0.9, 0.5, 0], abs=0.2) and (
        similarities[0],
        *similarities[4:],
    ) == (1, 1, 0)


def test_group_fingerprint_matches_hash_of_all_paragraphs(odd_docs):
    texts = {
        row.source: "\n".join(
            doc.text or "" for doc in EDGE_CASE_DOCS if doc.source == row.source
        )
        for row in EDGE_CASE_DOCS
    }
    expected = {source: reference_multiset_hash(text) for source, text in texts.items()}
    assert dict(hashing.fingerprint_groups(odd_docs, "source").collect()) == expected


def test_empty_table(no_docs):
    assert (
        hashing.fingerprint_documents(no_docs).isEmpty()
        and hashing.fingerprint_groups(no_docs, "source").isEmpty()
    )


def test_job_plan_has_no_python_udf_or_shuffle(spark, small_dir, capsys):
    fingerprint_corpus(spark, small_dir).explain()
    plan = capsys.readouterr().out
    assert "struct<doc_id:bigint,text:string>" in plan and not any(
        operator in plan for operator in ("Python", "Exchange")
    )
