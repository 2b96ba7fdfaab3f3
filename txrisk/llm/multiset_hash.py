"""Additive document fingerprints: a homomorphic hash of the multiset of a text's paragraphs.

Each paragraph is hashed to a vector of 64 lanes, and a fingerprint is the sum of these vectors modulo
2**32 (based on Bellare and Micciancio, "A New Paradigm for Collision-Free Hashing", 1997). The hash ignores
paragraph order but counts duplicates, and can be updated incrementally without reading the rest of the text.

Lane values are small and zero-centred, so sums rarely overflow. The dot product of two
fingerprints therefore also estimates how many paragraphs the texts share. The 512 hash bits per paragraph
protect against accidental collisions, but not adversarial ones.

Hashing uses only built-in column expressions, so it needs no shuffle or Python UDFs.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_remove,
    array_repeat,
    coalesce,
    col,
    conv,
    flatten,
    greatest,
    least,
    lit,
    lower,
    lpad,
    pmod,
    regexp_extract_all,
    shiftleft,
    shiftright,
    split,
    transform,
    try_divide,
    xxhash64,
    zip_with,
)

from txrisk.llm.rows import nest_row, quoted_col, text_or_empty, unnest_row

N_LANES = 64
LANE_BITS = 32

_LANES_PER_HASH = 8


def multiset_hash(text: Column) -> Column:
    """Return the fingerprint of a text as an array of signed lanes. Null text gives the zero fingerprint."""
    return insert_paragraphs(array_repeat(lit(0).cast("bigint"), N_LANES), text)


def insert_paragraphs(fingerprint: Column, text: Column) -> Column:
    """Add the paragraphs (non-empty lines) of ``text`` to a fingerprint."""
    paragraphs = array_remove(split(coalesce(text, lit("")), "\n"), "")

    def add_paragraph(acc: Column, paragraph: Column) -> Column:
        return zip_with(
            acc, _hash_paragraph(paragraph), lambda total, lane: total + lane
        )

    return aggregate(
        paragraphs, fingerprint, add_paragraph, lambda acc: transform(acc, _wrap_lane)
    )


def delete_paragraphs(fingerprint: Column, text: Column) -> Column:
    """Subtract the paragraphs of ``text`` from a fingerprint."""
    return zip_with(
        fingerprint, multiset_hash(text), lambda total, lane: _wrap_lane(total - lane)
    )


def _hash_paragraph(paragraph: Column) -> Column:
    """Hash a paragraph with eight seeds and map each hash byte to a lane, an odd integer from -255 to 255."""

    def unpack_lanes(hash_value: Column) -> Column:
        high_bits = (
            shiftright(shiftleft(hash_value, 8 * byte), 55)
            for byte in range(_LANES_PER_HASH)
        )
        return array(*(bits.bitwiseOR(1) for bits in high_bits))

    hashes = array(
        *(xxhash64(lit(seed), paragraph) for seed in range(N_LANES // _LANES_PER_HASH))
    )
    return flatten(transform(hashes, unpack_lanes))


def _wrap_lane(lane: Column) -> Column:
    return shiftright(shiftleft(lane, 64 - LANE_BITS), 64 - LANE_BITS)


def fingerprint_similarity(left: Column, right: Column) -> Column:
    """Estimate the Dice coefficient (0 to 1) of two texts' paragraphs, with an error of about 1/8 near 0.

    Returns 1 for equal fingerprints, including two zero fingerprints.
    """

    def array_sum(terms: Column) -> Column:
        return aggregate(terms, lit(0.0), lambda acc, x: acc + x)

    numerator = array_sum(zip_with(left, right, lambda a, b: 2.0 * a * b))
    denominator = array_sum(
        zip_with(left, right, lambda a, b: 1.0 * a * a + 1.0 * b * b)
    )
    return least(
        greatest(coalesce(try_divide(numerator, denominator), lit(1.0)), lit(0.0)),
        lit(1.0),
    )


def to_hex(fingerprint: Column) -> Column:
    """Encode a fingerprint as a lowercase hex string with eight digits per lane."""
    digits = transform(
        fingerprint,
        lambda lane: lpad(F.hex(pmod(lane, 1 << LANE_BITS)), LANE_BITS // 4, "0"),
    )
    return lower(array_join(digits, ""))


def from_hex(hex_string: Column) -> Column:
    """Decode a fingerprint encoded by ``to_hex``."""
    lanes = regexp_extract_all(hex_string, lit("." * (LANE_BITS // 4)), 0)
    return transform(lanes, lambda lane: _wrap_lane(conv(lane, 16, 10).cast("bigint")))


def fingerprint_documents(
    docs: DataFrame,
    *,
    text_col: str = "text",
    versions: Mapping[str, str] | None = None,
) -> DataFrame:
    """Add a hex-encoded ``fingerprint`` of each document's full text.

    ``versions`` maps lowercase names to additional text columns. Each adds ``<name>_fingerprint`` and
    ``near_<name>``, its similarity to the main text's fingerprint.

    Null and empty texts get the zero fingerprint. Only one accumulator vector is needed, regardless of text length.
    Rows are hashed independently, so duplicates get identical results. Other columns pass through unless they
    share a name with an output column. Empty input gives an empty result.
    """
    versions = versions or {}
    version_lanes = {
        f"{name}_lanes": multiset_hash(text_or_empty(col_name))
        for name, col_name in versions.items()
    }
    results = {"fingerprint": to_hex(col("lanes"))}
    for name in versions:
        results[f"{name}_fingerprint"] = to_hex(col(f"{name}_lanes"))
        results[f"near_{name}"] = fingerprint_similarity(
            col("lanes"), col(f"{name}_lanes")
        )
    return unnest_row(
        nest_row(
            docs, lanes=multiset_hash(text_or_empty(text_col)), **version_lanes
        ).withColumns(results),
        *results,
    )


def fingerprint_groups(
    docs: DataFrame, by: str, *, text_col: str = "text"
) -> DataFrame:
    """Return (``by``, fingerprint) over all paragraphs in each group, for comparing copies of a source or shard.

    Map-side partial aggregation prevents large groups from causing skew. Null keys form their own group.
    """
    hashed = docs.select(
        quoted_col(by).alias("group"),
        multiset_hash(text_or_empty(text_col)).alias("lanes"),
    )
    lane_sums = array(
        *(_wrap_lane(F.sum(col("lanes")[lane])) for lane in range(N_LANES))
    )
    aggregated = hashed.groupBy("group").agg(lane_sums.alias("lanes"))
    return aggregated.select(
        col("group").alias(by), to_hex(col("lanes")).alias("fingerprint")
    )
