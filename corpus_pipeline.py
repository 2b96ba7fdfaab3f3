"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes (spark, docs, sf_dir), where ``sf_dir`` is the input directory, and processes the full output of the
previous stage. Results are checkpointed to Parquet, so losing an executor recomputes at most part of one stage.

Every stage accepts full texts of any length, nulls in any column and duplicate rows; see its docstring for how they
are handled. Empty input produces empty output. All stages but the last preserve the input columns, regardless of name.
"""

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length
from txrisk.llm import language, mixing, packing, simhash, tokens
from txrisk.llm.jobs import EOS_TOKEN_ID, SOURCE_WEIGHTS
from txrisk.llm.pii import detection, supervision
from txrisk.sources.tables import output_folder, read_table

PACKING = packing.PackingSettings()

# Name of the JSON file that records the latest run's completed stages and their row counts.
PROGRESS = "progress"


def filter_by_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that match no labelled language, including those whose text is null or has no letters.

    A null ``lang`` is filled with the prediction, with ties broken by name. Duplicate rows are all kept or all dropped.
    """
    return language.filter_known_languages(docs, language.fit_languages(docs))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping one row with the smallest id per group of exact or near duplicates.

    Null, empty and blank texts form one group. Null ids sort last, and ties on id are broken by row hash.
    """
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def redact_pii(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders and recompute ``n_chars``. All rows are preserved, including duplicates.

    Null, empty and PII-free texts are unchanged.
    """
    weights = detection.fit_detector(supervision.build_weak_labels(docs))
    return detection.redact_personal_data(docs, weights).withColumn(
        "n_chars", length("text").cast("bigint")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources to their target weights. Each document appears zero to three times.

    Null counts as a separate source. Texts without words are never sampled, and duplicate rows are separate documents.
    """
    return mixing.mix_documents(
        docs, mixing.assign_cyclic_weights(docs, SOURCE_WEIGHTS), start_col=None
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the token chunks of all rows, including duplicates, into 1,024-token sequences. Return one row per chunk.

    A null or empty text yields only the EOS token. Chunks of equal length are packed in id order.
    """
    return packing.plan_sequences(_tokenize_documents(docs), PACKING)


def _tokenize_documents(docs: DataFrame) -> DataFrame:
    return tokens.tokenize_documents(
        docs,
        tokens.default_tokenizer_path(),
        max_tokens=PACKING.max_tokens,
        end_id=EOS_TOKEN_ID,
    )


STAGES = [
    ("language_id", filter_by_language),
    ("simhash_near_dedup", drop_near_duplicates),
    ("pii_redaction", redact_pii),
    ("source_mixing", mix_sources),
    ("best_fit_packing", pack_sequences),
]


def run(
    spark: SparkSession,
    sf_dir: str,
    output_dir: str | None = None,
    resume: bool = False,
) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the packing plan.

    Each stage writes a table named after it. With ``resume``, stages completed by the latest run in ``output_dir``
    are loaded instead of recomputed.
    """
    docs = read_table(spark, sf_dir, "documents")
    output = output_folder(spark, output_dir)
    completed_stages = (
        output.read_json(PROGRESS) if resume and output.has(PROGRESS) else {}
    )
    output.write_json(PROGRESS, completed_stages)
    for name, stage in STAGES:
        if name not in completed_stages:
            completed_stages[name] = output.write(
                name, stage(spark, docs, sf_dir)
            ).count()
            output.write_json(PROGRESS, completed_stages)
        docs = output.read(name)
    return docs


def write_sequences(
    spark: SparkSession, sf_dir: str, output_dir: str, resume: bool = False
) -> DataFrame:
    """Run all stages, then write ``sequences`` from the packing plan and the redacted, mixed documents' token ids."""
    plan = run(spark, sf_dir, output_dir, resume)
    output = output_folder(spark, output_dir)
    return output.write(
        "sequences",
        packing.build_sequences(
            _tokenize_documents(output.read("source_mixing")), plan
        ),
    )
