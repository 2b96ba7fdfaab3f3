import math
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from tests.helpers import read_pandas, to_pandas
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_DOCS,
    make_doc,
    preserves_conflicting_columns,
    generate_text,
)
from txrisk.llm import ppm
from txrisk.llm.jobs import predict_languages
from txrisk.llm.language import (
    fit_languages,
    identify_languages,
    filter_known_languages,
)
from txrisk.llm.rows import bounded_sample


@pytest.fixture(scope="module")
def model(odd_docs):
    return fit_languages(odd_docs)


def get_context_byte_pairs(text, order):
    padded = b"\xff" * order + text.encode()
    return [
        (padded[offset : offset + order], padded[offset + order])
        for offset in range(len(padded) - order)
    ]


def reference_code_length(training_texts, text, order):
    """Compute the code length of ``text`` in bits using byte-level PPM with escape method C and exclusion."""
    counts_by_context = defaultdict(Counter)
    for context, byte in (
        pair
        for training_text in training_texts
        for pair in get_context_byte_pairs(training_text, order)
    ):
        for start in range(order + 1):
            counts_by_context[context[start:]][byte] += 1
    bits = 0.0
    for context, byte in get_context_byte_pairs(text, order):
        excluded = set()
        for counts in filter(
            None, (counts_by_context[context[start:]] for start in range(order + 1))
        ):
            total = sum(
                count for symbol, count in counts.items() if symbol not in excluded
            ) + len(counts)
            bits += math.log2(total / (counts[byte] or len(counts)))
            if byte in counts:
                break
            excluded |= counts.keys()
        else:
            bits += math.log2(256 - len(excluded))
    return bits


@pytest.mark.parametrize("order", [0, 3, 6])
def test_code_lengths_match_reference_ppm(spark, monkeypatch, order):
    training_texts = [generate_text("cc", 80, seed) for seed in range(3)]
    tree = fit_languages(
        spark.createDataFrame(
            [make_doc(1, text) for text in training_texts], DOCUMENTS_SCHEMA
        ),
        order=order,
    )["aa"]
    texts = [
        generate_text("cc", 60, 9),
        "",
        generate_text("bb", 40, 9),
        "日本語 \x00",
        training_texts[0],
        None,
    ]
    lengths = ppm.compute_code_lengths(pa.array(texts), [tree])[:, 0]
    assert lengths == pytest.approx(
        [reference_code_length(training_texts, text or "", order) for text in texts],
        abs=1e-3,
    )
    monkeypatch.setattr(ppm, "_CHUNK_BYTES", 13)
    assert (ppm.compute_code_lengths(pa.array(texts), [tree])[:, 0] == lengths).all()


def test_pruned_trees_respect_size_limit_and_probabilities_sum_to_one(odd_docs):
    for tree in fit_languages(odd_docs, max_grams=900).values():
        assert 200 < len(tree.grams) <= 300
        for context in (b"kalo", b"\xff\xff\xff\xff", b"zzei", b"????"):
            costs = (
                tree.costs(int.from_bytes(context) << 8 | np.arange(256))
                / ppm._UNITS_PER_BIT
            )
            assert np.exp2(-costs).sum() == pytest.approx(1.0)


def test_sample_is_capped_per_language_and_deduplicated(odd_docs):
    labelled_df = odd_docs.where("lang IS NOT NULL").select("lang", "text")
    sample = bounded_sample(labelled_df, 5, 1, by="lang").collect()
    assert (
        len(set(sample)) == len(sample)
        and max(Counter(row.lang for row in sample).values()) == 5
    )
    assert set(
        bounded_sample(labelled_df.repartition(5), 5, 1, by="lang").collect()
    ) == set(sample)


def test_identify_languages_handles_edge_cases(odd_docs, model, as_if_huge):
    rows = identify_languages(odd_docs.withColumn("Score", lit("old")), model).collect()
    assert Counter(row[:5] for row in rows) == Counter(
        EDGE_CASE_DOCS
    ) and preserves_conflicting_columns(rows)
    for row in rows:
        if any(map(str.isalpha, row.text or "")):
            assert (
                row.lang_pred in model
                and row.lang in (None, row.lang_pred)
                and 1 / 3 <= row.score <= 1
            )
        else:
            assert (row.lang_pred, row.score, row.bits_per_byte) == ("und", 0, None)


def test_prediction_uses_full_text_and_breaks_ties_alphabetically(spark, model):
    mixed_df = spark.createDataFrame(
        [
            make_doc(
                1, generate_text("aa", 1_000, 1) + " " + generate_text("cc", 9_000, 2)
            )
        ],
        DOCUMENTS_SCHEMA,
    )
    assert identify_languages(mixed_df, model).first().lang_pred == "cc"
    assert identify_languages(mixed_df, {"y": model["aa"], "x": model["aa"]}).first()[
        -3:-1
    ] == ("x", 0.5)


def test_filter_drops_non_alphabetic_and_unknown_language_texts_and_fills_null_labels(
    spark, model
):
    docs = [
        make_doc(1, generate_text("bb", 9, 1), None),
        make_doc(2, generate_text("bb", 9, 2)),
        make_doc(3, "1 2"),
        make_doc(4, None),
        make_doc(5, "日本語です"),
    ]
    filtered_df = filter_known_languages(
        spark.createDataFrame(docs, DOCUMENTS_SCHEMA), model
    )
    assert sorted(filtered_df.collect()) == [docs[0]._replace(lang="bb"), docs[1]]


def test_empty_table_and_empty_model(odd_docs, no_docs, model):
    assert fit_languages(no_docs) == {} and identify_languages(no_docs, model).isEmpty()
    assert {row.lang_pred for row in identify_languages(odd_docs, {}).collect()} == {
        "und"
    }
    assert filter_known_languages(odd_docs, {}).count() == len(EDGE_CASE_DOCS) - 5


def test_held_out_accuracy_is_high_without_label_leakage(spark, medium_dir, tmp_path):
    docs = read_pandas(medium_dir, "documents")
    predictions = docs.merge(to_pandas(predict_languages(spark, medium_dir)))
    assert (predictions.lang == predictions.lang_pred)[
        predictions.held_out
    ].mean() > 0.98
    docs.assign(lang=docs.lang.where(~predictions.held_out, "xx")).to_parquet(
        tmp_path / "documents.parquet"
    )
    assert docs.merge(to_pandas(predict_languages(spark, str(tmp_path)))).equals(
        predictions
    )
