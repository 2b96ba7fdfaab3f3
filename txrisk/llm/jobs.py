"""Corpus jobs. Each applies one operator, with its production settings, to a full table in an input directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    sha2,
    transform,
    when,
)

from txrisk.functions.draws import SEED
from txrisk.llm import (
    hamming_search,
    language,
    mixing,
    multiset_hash,
    packing,
    sharding,
    simhash,
    tokens,
)
from txrisk.llm.chat import formatting
from txrisk.llm.pii import detection, patterns, supervision
from txrisk.llm.rows import text_or_empty
from txrisk.llm.warc import reading, writing
from txrisk.sources.scratch import new_scratch_path, stage
from txrisk.sources.tables import output_folder, read_table

# Mixing weights, assigned round-robin to sources sorted by name.
SOURCE_WEIGHTS = (5, 2, 1)

# End-of-sequence token id appended to every document.
EOS_TOKEN_ID = 2

_HOLDOUT_MODULUS = 5


def shard_documents(
    spark: SparkSession, input_dir: str, n_shards: int = 8, seed: int = SEED
) -> DataFrame:
    """Deterministically shuffle documents into shards with equal row counts.

    Returns a manifest with each document's position, size and checksum.
    """
    text = text_or_empty("text").cast("binary")
    size = (length(text) + 1).cast("bigint").alias("size")
    manifest = read_table(spark, input_dir, "documents").select(
        "doc_id", size, crc32(text).alias("text_crc32")
    )
    sharded = sharding.assign_shards(stage(manifest), n_shards, seed=seed)
    # Balancing by row count reassigns rows whenever a shard is added, so grown_shard is always null.
    strategy = lit("rows").alias("law")
    grown_shard = lit(None).cast("int").alias("grown_shard")
    return sharded.select(
        "doc_id",
        "size",
        "text_crc32",
        strategy,
        "shard",
        "slot",
        grown_shard,
        "position",
    )


def predict_languages(
    spark: SparkSession, input_dir: str, order: int = 4, texts_per_language: int = 1_000
) -> DataFrame:
    """Train language models with 20% of the documents held out, then predict the language of every document."""
    docs = read_table(spark, input_dir, "documents")
    held_out = crc32(col("doc_id").cast("string")) % _HOLDOUT_MODULUS == 0
    model = language.fit_languages(
        docs.filter(~held_out), order=order, texts_per_language=texts_per_language
    )
    return language.identify_languages(
        docs.select("doc_id", held_out.alias("held_out"), "text"), model
    ).drop("text")


def pack_documents(
    spark: SparkSession,
    input_dir: str,
    settings: packing.PackingSettings = packing.PackingSettings(),
    tokenizer_path: str | None = None,
    end_id: int = EOS_TOKEN_ID,
    output_dir: str | None = None,
) -> DataFrame:
    """Tokenize the documents and return a plan that assigns each chunk to a training sequence.

    If ``output_dir`` is set, also writes the ``sequence_plan`` and ``sequences`` tables.
    """
    docs = read_table(spark, input_dir, "documents")
    path = tokenizer_path or tokens.default_tokenizer_path()
    chunks = tokens.tokenize_documents(
        docs, path, max_tokens=settings.max_tokens, end_id=end_id
    )
    if output_dir is None:
        return packing.plan_sequences(chunks, settings)
    chunks = stage(chunks)
    output = output_folder(spark, output_dir)
    plan = output.write("sequence_plan", packing.plan_sequences(chunks, settings))
    output.write("sequences", packing.build_sequences(chunks, plan))
    return plan


def audit_pii(
    spark: SparkSession, input_dir: str, training_texts: int = 128
) -> DataFrame:
    """Return the PII spans in each document, with counts and a digest of the pattern matches."""
    docs = read_table(spark, input_dir, "documents").select("doc_id", "text")
    weights = detection.fit_detector(
        supervision.build_weak_labels(docs, n_texts=training_texts)
    )
    pattern_matches = F.filter("spans", lambda span: span["by_pattern"])

    def count_matches(kind: str) -> Column:
        return (
            F.size(F.filter(pattern_matches, lambda span: span["kind"] == kind))
            .cast("bigint")
            .alias(f"n_{kind}")
        )

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])),
            ",",
        )

    return detection.find_personal_data(docs, weights).select(
        "doc_id",
        *map(count_matches, patterns.PII_KINDS),
        sha2(format_spans(pattern_matches), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def nearest_embeddings(
    spark: SparkSession, input_dir: str, k: int = 10, query_every: int = 50
) -> DataFrame:
    """Find the exact ``k`` nearest neighbours by Hamming distance between sign codes.

    Embeddings whose id is a multiple of ``query_every`` are used as queries.
    """
    embeddings = read_table(spark, input_dir, "embeddings")
    codes = embeddings.select(
        "vec_id", hamming_search.sign_code(col("embedding")).alias("code")
    )
    return hamming_search.find_nearest_codes(
        codes, codes.filter(col("vec_id") % query_every == 0), k
    )


def fingerprint_corpus(
    spark: SparkSession, input_dir: str, by: str | None = None
) -> DataFrame:
    """Compute a multiset hash of the paragraphs in each document, or in each group of column ``by`` if given."""
    docs = read_table(spark, input_dir, "documents")
    if by:
        return multiset_hash.fingerprint_groups(docs, by)
    return multiset_hash.fingerprint_documents(docs).select("doc_id", "fingerprint")


def archive_pages(
    spark: SparkSession, input_dir: str, archive_dir: str | None = None
) -> DataFrame:
    """Write the pages as WARC archives to a new directory, read them back and return each page's record metadata."""
    archive_dir = archive_dir or new_scratch_path(spark, "archives")
    writing.write_archives(read_table(spark, input_dir, "pages"), archive_dir)
    records = reading.select_records(reading.scan_archives(spark, archive_dir)).select(
        *("file", "offset", "record_type", "record_id", "original_id"),
        col("headers")[writing.PAGE_ID_HEADER.lower()].cast("bigint").alias("page_id"),
        length("payload").cast("bigint").alias("stored_bytes"),
        sha2("payload", 256).alias("stored_digest"),
    )
    column_mapping = {
        "payload_bytes": "stored_bytes",
        "payload_digest": "stored_digest",
        "stored_with": "page_id",
    }
    refers_to = when(col("record_type") == "revisit", col("stored_with")).alias(
        "refers_to"
    )
    resolved = reading.resolve_revisits(stage(records), column_mapping)
    return resolved.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", refers_to
    )


def salvage_archives(
    spark: SparkSession, archive_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Recover valid records from possibly corrupt archives.

    Writes the ``records`` and ``quarantine`` tables, and returns ``quarantine``.
    """
    scanned = stage(reading.scan_archives(spark, archive_dir))
    tables = {
        "records": reading.select_records(scanned),
        "quarantine": reading.select_gaps(scanned),
    }
    return output_folder(spark, output_dir).write_all(tables)[1]


def format_chats(
    spark: SparkSession, input_dir: str, turns_per_example: int = 256
) -> DataFrame:
    """Render each conversation with the default chat template, including its turn spans and loss mask."""
    turns = read_table(spark, input_dir, "conversations")
    return formatting.format_conversations(turns, turns_per_example=turns_per_example)


def mix_sources(
    spark: SparkSession,
    input_dir: str,
    settings: mixing.MixSettings = mixing.MixSettings(),
) -> DataFrame:
    """Mix the sources according to their target weights and return the number of words sampled per document."""
    docs = read_table(spark, input_dir, "documents").select("doc_id", "source", "text")
    plan = mixing.plan_mix(
        docs, mixing.assign_cyclic_weights(docs, SOURCE_WEIGHTS), settings
    )
    return plan.select("doc_id", "size", "source_size", "target", "taken", "source")


def group_near_duplicates(
    spark: SparkSession, input_dir: str, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return each document's SimHash fingerprint and the minimum id in its connected component of near-duplicates."""
    docs = read_table(spark, input_dir, "documents").select("doc_id", "text")
    return simhash.find_near_duplicate_groups(
        docs, shingle_words=shingle_words, max_distance=max_distance
    )
