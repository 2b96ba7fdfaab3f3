"""Ingest out-of-order CSV lines, keeping the latest version of each transaction joined with its identity data."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, lit
from pyspark.sql.types import StructType

from txrisk.functions.times import CALENDAR_COLUMNS, with_calendar
from txrisk.ingest import deliveries
from txrisk.ingest.deliveries import LINEAGE_COLUMN, IDENTITY_FILES, TRANSACTION_FILES
from txrisk.operators.ordering import top_n_per_group
from txrisk.operators.wide import union_all
from txrisk.session import run_concurrently
from txrisk.sources.parts import id_bucket, parts_of
from txrisk.sources.schemas import CSV_LINES, IDENTITY, KEY, TRANSACTIONS
from txrisk.sources.scratch import checkpoint
from txrisk.sources.tables import Folder, PartitionedTable

_DERIVED_SCHEMA = ", ".join(
    [*(f"{name} int" for name in CALENDAR_COLUMNS), "has_identity boolean"]
)


class DeliveryWriter:
    """Upserts each batch of lines into ``delivered_identity``, ``delivered_transactions`` and ``delivery_quarantine``.

    The stream is stateless. Each stored row records its source line and is overwritten only by a later one,
    so replaying a batch is idempotent. Only the ID buckets affected by a batch are read and rewritten.
    """

    def __init__(self, output: Folder):
        self._output = output
        schema = deliveries.with_lineage_field(
            StructType(
                [*TRANSACTIONS, *IDENTITY[1:], *StructType.fromDDL(_DERIVED_SCHEMA)]
            )
        )
        self.transactions = PartitionedTable(
            output, "delivered_transactions", schema, id_bucket(KEY)
        )
        self._identity = PartitionedTable(
            output,
            "delivered_identity",
            deliveries.with_lineage_field(IDENTITY),
            id_bucket(KEY),
        )

    def __call__(self, lines: DataFrame, batch_no: int) -> None:
        classified_dfs = (
            deliveries.classify_lines(lines, kind)
            for kind in (TRANSACTION_FILES, IDENTITY_FILES)
        )
        classified = checkpoint(
            union_all(
                df.select(*CSV_LINES.names, KEY, "status") for df in classified_dfs
            )
        )
        run_concurrently(
            self._output.spark,
            lambda: self._merge(classified),
            lambda: deliveries.quarantine(
                classified, self._output, "delivery_quarantine"
            ),
        )

    def _merge(self, classified: DataFrame) -> None:
        transactions, identity = (
            deliveries.parse_typed_rows(
                deliveries.get_latest_lines(classified.filter(kind.matches())),
                kind.schema,
                [LINEAGE_COLUMN],
            )
            for kind in (TRANSACTION_FILES, IDENTITY_FILES)
        )
        accepted = deliveries.get_accepted_lines(classified)
        self._identity.merge(
            identity,
            _get_latest_records,
            parts_of(accepted.filter(IDENTITY_FILES.matches()), id_bucket(KEY)),
        )

        affected_buckets = parts_of(accepted, id_bucket(KEY))
        existing = self.transactions.read(affected_buckets).selectExpr(
            *transactions.columns
        )
        identity_lookup = (
            self._identity.read(affected_buckets)
            .drop(LINEAGE_COLUMN)
            .withColumn("has_identity", lit(True))
        )
        joined = (
            _get_latest_records(existing.union(transactions))
            .join(identity_lookup, KEY, "left")
            .fillna({"has_identity": False})
        )
        self.transactions.replace(with_calendar(joined), affected_buckets)


def _get_latest_records(rows: DataFrame) -> DataFrame:
    return top_n_per_group(rows, [KEY], [desc(LINEAGE_COLUMN)], 1)
