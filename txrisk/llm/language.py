"""Language identification: predict the language whose PPM model encodes a text in the fewest bits."""

from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, col, count, desc, lit, shiftright

from txrisk.functions.draws import SEED
from txrisk.llm import ppm
from txrisk.llm.rows import (
    bounded_sample,
    nest_row,
    quoted_col,
    share,
    text_or_empty,
    unnest_row,
    with_struct_fields,
)
from txrisk.sources.scratch import checkpoint

UNDETERMINED = "und"

_LETTER_PATTERN = r"\p{L}"

LanguageModel = Mapping[str, ppm.ContextTree]


def fit_languages(
    labelled: DataFrame,
    *,
    text_col: str = "text",
    lang_col: str = "lang",
    order: int = 4,
    texts_per_language: int = 1_000,
    max_grams: int = 1_000_000,
    seed: int = SEED,
) -> LanguageModel:
    """Fit one context tree per language, with contexts of up to ``order`` bytes.

    Trains on at most ``texts_per_language`` distinct, untruncated texts per language; rows with no
    label or no letters are ignored. The ``max_grams`` n-gram budget is split evenly across languages, and a tree
    over budget has its least frequent contexts pruned. This bounds the model size at 32 bytes per n-gram.
    Returns an empty model if there are no valid rows.
    """
    if not 0 <= order <= ppm.MAX_ORDER:
        raise ValueError(f"order must lie between 0 and {ppm.MAX_ORDER}")
    valid = labelled.select(
        quoted_col(lang_col).cast("string").alias("lang"),
        text_or_empty(text_col).alias("text"),
    )
    valid = valid.filter(col("lang").isNotNull() & col("text").rlike(_LETTER_PATTERN))
    sample = checkpoint(
        bounded_sample(valid, texts_per_language, seed, by="lang").repartition("text")
    )
    languages = sorted(row.lang for row in sample.select("lang").distinct().collect())
    if not languages:
        return {}

    ngrams = (
        _prune_contexts(
            _count_ngrams(sample, order), max(256, max_grams // len(languages))
        )
        .toArrow()
        .sort_by("gram")
    )
    ngrams_by_language = {
        language: ngrams.filter(pc.field("lang") == language) for language in languages
    }
    return {
        language: ppm.ContextTree.from_counts(
            order, counts["gram"].to_numpy(), counts["n"].to_numpy()
        )
        for language, counts in ngrams_by_language.items()
    }


def _count_ngrams(sample: DataFrame, order: int) -> DataFrame:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for language in batch["lang"].unique():
                for ngrams, counts in ppm.count_ngrams(
                    batch["text"].filter(pc.equal(batch["lang"], language)), order
                ):
                    yield pa.record_batch(
                        {
                            "lang": pa.repeat(language, len(ngrams)),
                            "gram": ngrams,
                            "n": counts,
                        }
                    )

    partial_counts = sample.mapInArrow(
        count_partition, "lang string, gram bigint, n bigint"
    )
    return partial_counts.groupBy("lang", "gram").agg(F.sum("n").alias("n"))


def _prune_contexts(counts: DataFrame, ngrams_per_language: int) -> DataFrame:
    """Keep each language's most frequent contexts within the n-gram budget, without splitting a context.

    A context's suffix is at least as frequent and sorts first, so it is always retained too.
    """
    context = shiftright("gram", 8)
    totals = counts.withColumn(
        "total", F.sum("n").over(Window.partitionBy("lang", context))
    )
    running_count = count("*").over(
        Window.partitionBy("lang").orderBy(desc("total"), context)
    )
    return (
        totals.withColumn("so_far", running_count)
        .filter(col("so_far") <= ngrams_per_language)
        .select("lang", "gram", "n")
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, *, text_col: str = "text"
) -> DataFrame:
    """Add ``lang_pred``, its posterior probability ``score`` and its code length ``bits_per_byte``.

    Texts are scored without truncation, and no shuffle is needed. Ties are broken by language
    name. If a text is null, empty or has no letters, or if the model is empty, the result is
    'und' with score 0 and a null code length. Rows are scored independently, including duplicates. Other
    columns pass through unless they share a name with an output column. Empty input gives an empty result.
    """
    languages = sorted(model)
    if not languages:
        defaults = {
            "lang_pred": lit(UNDETERMINED),
            "score": lit(0.0),
            "bits_per_byte": lit(None).cast("double"),
        }
        return docs.drop(*defaults).withColumns(defaults)
    trees = share(docs.sparkSession, [model[language] for language in languages])

    @arrow_udf("struct<lang_pred: string, score: double, bits_per_byte: double>")
    def predict_language(texts: pa.Array) -> pa.Array:
        bits = ppm.compute_code_lengths(texts, trees.value)
        min_bits = bits.min(axis=1)
        has_letter = pc.match_substring_regex(texts, _LETTER_PATTERN).to_numpy(
            zero_copy_only=False
        )
        best_idx = np.where(has_letter, bits.argmin(axis=1), len(languages))
        fields = {
            "lang_pred": pa.array([*languages, UNDETERMINED]).take(best_idx),
            "score": pa.array(
                has_letter / np.exp2(min_bits[:, None] - bits).sum(axis=1)
            ),
            "bits_per_byte": pa.array(
                min_bits / np.maximum(pc.binary_length(texts).to_numpy(), 1),
                mask=~has_letter,
            ),
        }
        return pa.StructArray.from_arrays(fields.values(), fields.keys())

    return with_struct_fields(docs, predict_language(text_or_empty(text_col)))


def filter_known_languages(
    docs: DataFrame,
    model: LanguageModel,
    *,
    text_col: str = "text",
    lang_col: str = "lang",
    min_score: float = 0.5,
    max_bits_per_byte: float = 12.0,
) -> DataFrame:
    """Keep documents in the model's languages, preserving columns and filling null ``lang_col`` with the prediction.

    A document is dropped if it has no letters (including null and empty texts), if no language reaches
    ``min_score``, or if the best language exceeds ``max_bits_per_byte``. Prose similar to the training data needs
    2 to 3 bits per byte, unfamiliar vocabulary about 8, and an unknown script about 20.
    An empty model cannot score texts, so only those without letters are dropped.
    """
    if not model:
        return docs.filter(text_or_empty(text_col).rlike(_LETTER_PATTERN))
    predictions = identify_languages(
        nest_row(docs, text=text_or_empty(text_col)), model
    )
    filtered = predictions.filter(
        (col("score") >= min_score) & (col("bits_per_byte") <= max_bits_per_byte)
    )
    language = coalesce(col("row")[lang_col], "lang_pred")
    return unnest_row(
        filtered.withColumn("row", col("row").withField(f"`{lang_col}`", language))
    )
