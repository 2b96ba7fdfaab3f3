"""Mix sources according to target weights using weighted fair queueing.

Each source's documents are queued in shuffled order, once per required epoch. A document's virtual
finish time is the source's running word count divided by the source's target. Sorting all queues
by finish time interleaves them in the target proportions throughout the mix, which is truncated
at the word budget. Running counts are computed over range partitions, so even a very large source
is distributed across many tasks, and only ids and counts are sorted.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_sort,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    isnull,
    least,
    lit,
    octet_length,
    regexp_count,
    sequence,
    size,
    struct,
    when,
    xxhash64,
)

from txrisk.functions.draws import SEED
from txrisk.llm.rows import (
    quoted_col,
    join_deduplicated,
    row_key,
    add_row_numbers,
    text_or_empty,
    unnest_row,
)
from txrisk.operators.joins import lookup_join
from txrisk.operators.ordering import add_running_totals
from txrisk.sources.scratch import stage

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_TARGET_ROW_BYTES = 96
_REPEATS_PER_BLOCK = 1 << 16

# Composite key that uniquely identifies a row.
_ROW_KEYS = ["key", "repeat_no"]


@dataclass(frozen=True)
class MixSettings:
    """Word budget (as a multiple of the total word count), maximum epochs per document, and shuffle seed."""

    budget_share: float = 1.0
    max_epochs: int = 3
    seed: int = SEED

    def __post_init__(self):
        if self.budget_share < 0 or self.max_epochs < 1:
            raise ValueError(
                "budget_share must not be negative, and max_epochs must be positive"
            )


def assign_cyclic_weights(
    docs: DataFrame, pattern: Sequence[float], *, source_col: str = "source"
) -> DataFrame:
    """Return (source, weight) rows, assigning ``pattern`` round-robin to sources in code point order, nulls last."""
    sources = stage(
        docs.select(quoted_col(source_col).cast("string").alias("source")).distinct()
    )
    numbered, _ = add_row_numbers(
        sources.withColumn("unnamed", isnull("source")), ["unnamed", "source"]
    )
    weights = lit([float(weight) for weight in pattern])
    return numbered.select(
        "source", weights[(col("row_no") % len(pattern)).cast("int")].alias("weight")
    )


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    settings: MixSettings = MixSettings(),
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """Compute how often and where each document appears in the mix, given (source, weight) rows.

    Returns one row per document with ``doc_id``, ``source``, ``size`` in words, ``source_size``, the source's
    ``target``, ``taken`` (words sampled) and ``starts`` (word offsets of its copies in the mix), plus
    ``key`` and ``n_rows`` for ``join_deduplicated``. The budget is allocated by weight. Each target is capped at
    ``max_epochs`` times the source size, and the excess is redistributed. Documents are never truncated.

    Null is treated as a regular source. Sources without a positive weight are not sampled, and multiple weights
    for a source are summed. Null, empty and blank texts have size 0 and are never sampled. Every row is a separate
    document, including duplicate rows and rows with duplicate or null ids. Ties in finish time are broken by id.
    Other input columns never cause name collisions, and empty input gives an empty plan.
    """
    doc_sizes = docs.select(
        row_key(docs, id_col).alias("key"),
        _null_safe_source_key(quoted_col(source_col)),
        regexp_count(text_or_empty(text_col), lit(_WORD_PATTERN))
        .cast("bigint")
        .alias("size"),
    )
    doc_sizes = stage(_number_duplicates(doc_sizes))
    sources = stage(doc_sizes.groupBy("queue").agg(F.sum("size").alias("source_size")))
    row_bytes = _TARGET_ROW_BYTES + coalesce(octet_length("queue.source"), lit(0))
    total_words, sources_bytes = (
        total or 0
        for total in sources.agg(F.sum("source_size"), F.sum(row_bytes)).first()
    )

    budget = settings.budget_share * total_words
    targets = stage(
        _compute_source_targets(sources, weights, budget, settings.max_epochs)
    )
    with_targets = lookup_join(
        doc_sizes.withColumn("scatter", xxhash64(*_ROW_KEYS)),
        targets,
        ["queue"],
        "scatter",
        sources_bytes,
    )
    starts = (
        _schedule_copies(with_targets, budget, settings)
        .groupBy(*_ROW_KEYS)
        .agg(collect_list("start").alias("starts"))
    )
    sorted_starts = array_sort(coalesce("starts", array()))
    return with_targets.join(starts, _ROW_KEYS, "left").select(
        col("key.id").alias("doc_id"),
        "queue.source",
        "size",
        "source_size",
        "target",
        (col("size") * size(sorted_starts)).alias("taken"),
        sorted_starts.alias("starts"),
        "key",
        "n_rows",
    )


def mix_documents(
    docs: DataFrame,
    weights: DataFrame,
    settings: MixSettings = MixSettings(),
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    start_col: str | None = "mix_start",
) -> DataFrame:
    """Return one row per document copy sampled by ``plan_mix``, with all input columns.

    If ``start_col`` is set, it holds the copy's word offset in the mix.
    """
    plan = plan_mix(
        docs, weights, settings, id_col=id_col, text_col=text_col, source_col=source_col
    )
    sampled = join_deduplicated(
        docs, id_col, plan.filter("taken > 0").select("key", "n_rows", "starts")
    )
    copies = sampled.select("row", explode("starts").alias(start_col or "start"))
    return unnest_row(copies, start_col) if start_col else unnest_row(copies)


def _number_duplicates(doc_sizes: DataFrame) -> DataFrame:
    """Add the duplicate count ``n_rows`` and the duplicate index ``repeat_no``.

    Identical rows are counted, then exploded in blocks so they are not all processed by a single task.
    """
    row_counts = doc_sizes.groupBy(*doc_sizes.columns).agg(count("*").alias("n_rows"))
    block_starts = sequence(lit(0), col("n_rows") - 1, lit(_REPEATS_PER_BLOCK))
    blocks = row_counts.withColumn("repeat_no", explode(block_starts)).repartition(
        *_ROW_KEYS
    )
    block_end = least(col("repeat_no") + _REPEATS_PER_BLOCK, col("n_rows"))
    return blocks.withColumn("repeat_no", explode(sequence("repeat_no", block_end - 1)))


def _null_safe_source_key(source: Column) -> Column:
    """Wrap the source in a struct to make it a null-safe join key."""
    return struct(source.cast("string").alias("source")).alias("queue")


def _compute_source_targets(
    sources: DataFrame, weights: DataFrame, budget: float, max_epochs: int
) -> DataFrame:
    """Allocate the budget by non-iterative water-filling and return (queue, source_size, target).

    Sources are exhausted in order of capacity per unit weight. For each source, assuming all earlier ones are
    exhausted gives a candidate level (words per unit weight) for the rest. The true level is the maximum candidate.
    """
    valid_weights = weights.filter((col("weight") > 0) & (col("weight") < float("inf")))
    valid_weights = valid_weights.groupBy(_null_safe_source_key(col("source"))).agg(
        F.sum("weight").cast("double").alias("weight")
    )
    capacities = sources.withColumn("supply", col("source_size") * max_epochs).join(
        valid_weights, "queue", "left"
    )
    ranked = capacities.filter("weight > 0").withColumn(
        "supply_per_weight", col("supply") / col("weight")
    )
    totals = add_running_totals(
        ranked, [], ["supply_per_weight", "queue"], ["supply", "weight"]
    )
    remaining_words = budget - (col("supply_so_far") - col("supply"))
    remaining_weight = greatest(
        col("weight_total") - col("weight_so_far"), lit(0.0)
    ) + col("weight")
    level = totals.agg(F.max(remaining_words / remaining_weight)).first()[0] or 0.0
    target = least(col("supply").cast("double"), level * coalesce("weight", lit(0.0)))
    return capacities.select("queue", "source_size", target.alias("target"))


def _schedule_copies(
    with_targets: DataFrame, budget: float, settings: MixSettings
) -> DataFrame:
    """Return (key, repeat_no, start) for each copy within the budget. The last is included if at least half fits."""
    n_epochs = least(
        ceil(col("target") / col("source_size")), lit(settings.max_epochs)
    ).cast("int")
    fallback_id = when(col("key.unnamed"), col("key.content"))
    copies = (
        with_targets.filter("size > 0 AND target > 0")
        .select(
            "queue",
            *_ROW_KEYS,
            "size",
            "target",
            explode(sequence(lit(1), n_epochs)).alias("epoch"),
        )
        .withColumn(
            "ticket",
            xxhash64(lit(settings.seed), "epoch", "key.id", fallback_id, "repeat_no"),
        )
    )
    queued = add_running_totals(
        copies, ["queue"], ["epoch", "ticket", *_ROW_KEYS], ["size"]
    )
    finish_times = queued.select(
        *_ROW_KEYS,
        "epoch",
        "size",
        (col("size_so_far") / col("target")).alias("finish"),
    )
    merged = add_running_totals(
        finish_times, [], ["finish", *_ROW_KEYS, "epoch"], ["size"]
    )
    within_budget = merged.filter(col("size_so_far") - col("size") / 2 <= budget)
    return within_budget.select(
        *_ROW_KEYS, (col("size_so_far") - col("size")).alias("start")
    )
