"""Validate, parse and upsert delivered CSV files, which are stored as one row per line."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    avg,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    lit,
    size,
    split,
    struct,
    substring_index,
    when,
)
from pyspark.sql.types import IntegralType, StructType

from txrisk.functions import csv_fields
from txrisk.functions.times import transaction_date
from txrisk.ingest.checks import FULL_EXTRACT, REQUIRED_COLUMNS, Bounds
from txrisk.operators.joins import broadcast_if_small
from txrisk.operators.wide import spread
from txrisk.sources import schemas
from txrisk.sources.parts import month_part, parts_of
from txrisk.sources.schemas import KEY, LABEL, TIME
from txrisk.sources.scratch import stage
from txrisk.sources.tables import Folder, PartitionedTable

OK = "ok"
FIELD_COUNT = "field_count"
BAD_VALUE = "bad_value"
INSERTED = "inserted"
UPDATED = "updated"
KEPT = "kept"

# Sort order for deduplication: the latest line for each transaction is kept.
DELIVERY_ORDER = ("delivered_at", "file_name", "line_no")
LINEAGE_COLUMN = "_delivery"

_BYTES_PER_ID = 16


@dataclass(frozen=True)
class FileSpec:
    """A file type, defined by its file name prefix, its schema and a SQL predicate that valid lines must satisfy."""

    name: str
    schema: StructType
    rule: str

    def matches(self) -> Column:
        return col("file_name").startswith(f"{self.name}_")


TRANSACTION_FILES = FileSpec(
    "transaction",
    schemas.TRANSACTIONS,
    f"{KEY} IS NOT NULL AND {TIME} IS NOT NULL AND {LABEL} IN (0, 1)",
)
IDENTITY_FILES = FileSpec("identity", schemas.IDENTITY, f"{KEY} IS NOT NULL")


def _with_non_inlined_column(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column via a single-element explode so downstream filters do not inline and re-evaluate it."""
    return df.select("*", explode(array(value)).alias(name))


def classify_lines(lines: DataFrame, spec: FileSpec) -> DataFrame:
    """Return the data lines of files matching ``spec``, with a validation ``status`` and parsed integer columns.

    Only the leading fields are split and cast here; the rest are validated with a single regex.
    """
    int_fields = {
        index: field
        for index, field in enumerate(spec.schema)
        if isinstance(field.dataType, IntegralType)
    }
    cast_exprs = csv_fields.typed_fields_sql("_head", spec.schema)
    in_range = " AND ".join(
        f"({field.name} IS NOT NULL OR _head[{index}] = '')"
        for index, field in int_fields.items()
    )
    status = (
        when(csv_fields.count_fields(col("_plain")) != len(spec.schema), FIELD_COUNT)
        .when(
            expr(f"{spec.rule} AND {in_range}")
            & csv_fields.has_valid_numbers(col("_plain"), spec.schema),
            OK,
        )
        .otherwise(BAD_VALUE)
    )
    data_lines = lines.filter(spec.matches() & (col("line_no") > 1))
    padded = concat(
        substring_index("_plain", ",", max(int_fields) + 1), lit("," * max(int_fields))
    )
    return (
        _with_non_inlined_column(
            data_lines, "_plain", csv_fields.strip_quoting(col("line_text"))
        )
        .withColumn("_head", split(padded, ","))
        .selectExpr("*", *(cast_exprs[index] for index in int_fields))
        .transform(_with_non_inlined_column, "status", status)
        .drop("_plain", "_head")
    )


def get_accepted_lines(classified: DataFrame) -> DataFrame:
    return classified.filter(col("status") == OK)


def get_rejected_lines(classified: DataFrame) -> DataFrame:
    return classified.filter(col("status") != OK).select(
        *DELIVERY_ORDER, "status", "line_text"
    )


def parse_typed_rows(
    lines: DataFrame, schema: StructType, passthrough_cols: Sequence[str] = ()
) -> DataFrame:
    """Parse accepted lines into typed columns, preceded by ``passthrough_cols``."""
    split_lines = _with_non_inlined_column(
        lines, "_fields", csv_fields.split_fields(col("line_text"))
    )
    return split_lines.selectExpr(
        *passthrough_cols, *csv_fields.typed_fields_sql("_fields", schema)
    )


def get_latest_lines(classified: DataFrame) -> DataFrame:
    """Return each transaction's latest valid line and its lineage. Each task shuffles only one line per key."""
    latest = F.max(struct(struct(*DELIVERY_ORDER).alias(LINEAGE_COLUMN), "line_text"))
    return (
        get_accepted_lines(classified)
        .groupBy(KEY)
        .agg(latest.alias("last"))
        .select(KEY, "last.*")
    )


def with_lineage_field(schema: StructType) -> StructType:
    """Return the schema plus the lineage column that identifies each row's source line."""
    return StructType([*schema]).add(
        LINEAGE_COLUMN, StructType([schemas.CSV_LINES[name] for name in DELIVERY_ORDER])
    )


def quarantine(classified: DataFrame, output: Folder, name: str) -> None:
    """Merge rejected lines into a quarantine table, dropping duplicates."""
    rejected = get_rejected_lines(classified)
    PartitionedTable(output, name, rejected.schema, month_part("delivered_at")).merge(
        rejected, lambda lines: lines.distinct()
    )


def validate_files(lines: DataFrame, bounds: Bounds = FULL_EXTRACT) -> DataFrame:
    """Return one row per transaction file: header check, line counts, duplicate id count, fraud rate and pass/fail."""
    is_ok = col("status") == OK
    data_lines = classify_lines(lines, TRANSACTION_FILES).select(
        "file_name",
        "line_no",
        when(is_ok, col(KEY)).alias(KEY),
        when(is_ok, col(LABEL)).alias(LABEL),
    )
    missing_cols = array_except(lit(list(REQUIRED_COLUMNS)), split("line_text", ","))
    headers = lines.filter(TRANSACTION_FILES.matches() & (col("line_no") <= 1)).select(
        "file_name",
        "line_no",
        ((col("line_no") == 1) & (size(missing_cols) == 0)).alias("has_required"),
    )
    file_stats = (
        data_lines.unionByName(headers, allowMissingColumns=True)
        .distinct()
        .groupBy("file_name")
        .agg(
            (count_if("has_required") > 0).alias("has_required"),
            count_if(col("line_no") > 1).alias("n_lines"),
            count(KEY).alias("n_ok"),
            (count(KEY) - count_distinct(KEY)).alias("n_repeated_ids"),
            avg(LABEL).alias("fraud_rate"),
        )
    )
    rate_in_bounds = (col("fraud_rate") > bounds.min_fraud_rate) & (
        col("fraud_rate") < bounds.max_fraud_rate
    )
    passed = col("has_required") & (col("n_repeated_ids") == 0) & rate_in_bounds
    return file_stats.withColumn("passed", passed.eqNullSafe(True))


def upsert_transactions(
    classified: DataFrame, load_initial: Callable[[], DataFrame], output: Folder
) -> DataFrame:
    """Upsert valid lines into the output folder's ``card_transactions`` and return the changes.

    The first run seeds the table from ``load_initial``. Each stored row tracks its source line and is only
    overwritten by a later one, so files can be applied in any order. Only the old and new month partitions of
    changed rows are rewritten.
    """
    month = month_part(transaction_date())
    schema = with_lineage_field(schemas.TRANSACTIONS)
    table = PartitionedTable(output, "card_transactions", schema, month)
    is_first_run = not table.exists()
    existing = (
        load_initial().withColumn(
            LINEAGE_COLUMN, lit(None).cast(schema[LINEAGE_COLUMN].dataType)
        )
        if is_first_run
        else table.read()
    )

    existing_keys = existing.select(
        KEY, col(LINEAGE_COLUMN).alias("stored_delivery"), month.alias("stored_month")
    )
    action = when(col("stored_month").isNull(), INSERTED).otherwise(UPDATED)
    changes = (
        get_latest_lines(classified)
        .join(existing_keys, KEY, "left")
        .withColumn("action", action)
    )
    changes = stage(
        changes.filter(
            f"stored_delivery IS NULL OR {LINEAGE_COLUMN} >= stored_delivery"
        )
    )
    pending_changes = changes.filter(f"NOT {LINEAGE_COLUMN} <=> stored_delivery")
    new_rows = parse_typed_rows(pending_changes, schemas.TRANSACTIONS, [LINEAGE_COLUMN])
    updates = pending_changes.filter(col("action") == UPDATED)
    # Anti-join on updated ids only, not inserts. They usually fit in a broadcast, which avoids shuffling existing rows.
    updated_keys = broadcast_if_small(
        updates.select(KEY), updates.count() * _BYTES_PER_ID
    )

    def apply_changes(df: DataFrame) -> DataFrame:
        return df.join(updated_keys, KEY, "left_anti").unionByName(new_rows)

    if is_first_run:
        table.write(apply_changes(spread(existing)))
    else:
        affected_months = parts_of(updates, col("stored_month")) | parts_of(
            new_rows, month
        )
        table.replace(apply_changes(table.read(affected_months)), affected_months)
    return changes.select(KEY, "action", f"{LINEAGE_COLUMN}.*", "line_text")
