import math
import re
from collections import Counter

import pytest
from pyspark.sql.functions import array, expr

from tests.helpers import to_pandas
from tests.llm.corpus import EDGE_CASE_DOCS, preserves_conflicting_columns
from txrisk.llm.jobs import mix_sources
from txrisk.llm.mixing import (
    MixSettings,
    assign_cyclic_weights,
    mix_documents,
    plan_mix,
)
from txrisk.sources.tables import read_table

WEIGHTS_SCHEMA = "source string, weight double"


def count_words(text):
    return len(re.findall(r"[^ \t-\r]+", text or ""))


def reference_targets(sizes, weights, budget):
    capped = {}
    while uncapped := weights.keys() - capped.keys():
        scale = (budget - sum(capped.values())) / sum(
            weights[source] for source in uncapped
        )
        newly_capped = {
            source: 3 * sizes[source]
            for source in uncapped
            if scale * weights[source] > 3 * sizes[source]
        }
        if not newly_capped:
            return capped | {source: scale * weights[source] for source in uncapped}
        capped |= newly_capped
    return capped


def test_targets_match_water_filling_reference_on_edge_cases(odd_docs, as_if_huge):
    weights = assign_cyclic_weights(odd_docs, (5, 2, 1))
    assert dict(weights.collect()) == {
        "Books": 5,
        "news": 2,
        "web": 1,
        "éditions": 5,
        None: 2,
    }
    plan = plan_mix(odd_docs, weights).collect()
    sizes = Counter()
    for row in EDGE_CASE_DOCS:
        sizes[row.source] += count_words(row.text)
    assert Counter((r.doc_id, r.size) for r in plan) == Counter(
        (r.doc_id, count_words(r.text)) for r in EDGE_CASE_DOCS
    )
    assert {row.source: row.source_size for row in plan} == sizes
    expected = reference_targets(sizes, dict(weights.collect()), sizes.total())
    assert {row.source: row.target for row in plan} == pytest.approx(expected)
    assert expected["Books"] == 3 * sizes["Books"]
    assert all(row.taken == row.size * len(row.starts) <= 3 * row.size for row in plan)


def test_schedule_matches_weighted_fair_queueing(spark, small_dir, as_if_huge):
    docs = read_table(spark, small_dir, "documents").repartition(5)
    plan = plan_mix(
        docs, assign_cyclic_weights(docs, (3, 1)), MixSettings(budget_share=1.2, seed=9)
    )
    sort_keys = array(
        *(expr(f"xxhash64(9, {epoch}, doc_id, 0L)") for epoch in (1, 2, 3))
    )
    rows = plan.withColumn("tickets", sort_keys).collect()

    cumulative_sizes, finish_times = Counter(), []
    copies = (
        (epoch_idx, row.tickets[epoch_idx], row)
        for row in rows
        for epoch_idx in range(math.ceil(row.target / row.source_size))
    )
    for *_, row in sorted(copies):
        cumulative_sizes[row.source] += row.size
        finish_times.append(
            (cumulative_sizes[row.source] / row.target, row.doc_id, row.size)
        )
    expected, position = [], 0
    for _, doc_id, size in sorted(finish_times):
        if position + size / 2 > 1.2 * sum(row.size for row in rows):
            break
        expected.append((position, doc_id))
        position += size
    assert (
        sorted((start, row.doc_id) for row in rows for start in row.starts) == expected
    )


def test_oversized_budget_samples_every_weighted_document_in_every_epoch(
    spark, odd_docs
):
    weight_rows = [
        ("web", 1.0),
        ("web", 2.0),
        (None, 1.0),
        ("éditions", 1.0),
        ("news", 0.0),
    ]
    weights = spark.createDataFrame(weight_rows, WEIGHTS_SCHEMA)
    mixed = mix_documents(
        odd_docs, weights, MixSettings(budget_share=9, max_epochs=2)
    ).collect()
    expected = Counter(
        row
        for row in 2 * EDGE_CASE_DOCS
        if row.source in ("web", "éditions", None) and count_words(row.text)
    )
    assert Counter(
        row[:5] for row in mixed
    ) == expected and preserves_conflicting_columns(mixed)
    assert len({row.mix_start for row in mixed}) == len(mixed)


def test_duplicate_rows_are_interleaved_with_other_rows(spark, monkeypatch, as_if_huge):
    monkeypatch.setattr("txrisk.llm.mixing._REPEATS_PER_BLOCK", 7)
    docs = spark.range(300).selectExpr(
        "if(id % 3 = 0, -1, id) AS doc_id", "'two words' AS text", "'web' AS source"
    )
    mixed = to_pandas(
        mix_documents(docs, assign_cyclic_weights(docs, (1,)))
    ).sort_values("mix_start")
    assert mixed["mix_start"].tolist() == list(range(0, 600, 2))
    duplicates_per_third = (mixed["doc_id"] == -1).to_numpy().reshape(3, -1).sum(axis=1)
    assert duplicates_per_third.sum() == 100 and duplicates_per_third.min() >= 20


def test_empty_table_and_blank_texts(odd_docs, no_docs):
    assert mix_documents(no_docs, assign_cyclic_weights(no_docs, (1,))).isEmpty()
    blank_docs = odd_docs.where("doc_id BETWEEN 100 AND 102")
    assert (
        plan_mix(blank_docs, assign_cyclic_weights(blank_docs, (1,)))
        .select("target", "taken")
        .collect()
        == [(0, 0)] * 3
    )


def test_job_meets_each_source_target_within_one_document(spark, medium_dir):
    plan = to_pandas(mix_sources(spark, medium_dir))
    sources = plan.groupby("source").agg(
        target=("target", "max"), taken=("taken", "sum"), longest=("size", "max")
    )
    assert ((sources.taken - sources.target).abs() <= sources.longest).all()
    assert sources.target.sum() == pytest.approx(plan["size"].sum())
    assert abs(plan.taken.sum() - plan["size"].sum()) <= plan["size"].max() / 2
