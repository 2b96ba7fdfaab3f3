import csv
import io

import pyarrow.csv
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from tests.helpers import assert_same_rows, read_pandas
from txrisk.errors import DataQualityError, MissingInputError
from txrisk.functions import csv_fields
from txrisk.ingest import jobs
from txrisk.ingest.snapshot import is_sparse, load_snapshot
from txrisk.sources.schemas import TRANSACTIONS
from txrisk.sources.tables import Folder, create_small_dataframe


@pytest.mark.parametrize(
    ("n_missing", "dropped"), [(500_000, False), (500_050, False), (500_051, True)]
)
def test_column_is_sparse_when_rounded_null_rate_exceeds_half(n_missing, dropped):
    assert is_sparse(n_missing, 1_000_000) is dropped


def test_snapshot_is_written_with_metadata_and_checks(spark, awkward_dir, tmp_path):
    jobs.ingest_snapshot(spark, awkward_dir, str(tmp_path))
    output = Folder(spark, tmp_path)
    assert_same_rows(
        load_snapshot(spark, output.path), load_snapshot(spark, awkward_dir)
    )
    columns = output.read_json("snapshot_metadata")["column_names"]
    assert columns == output.read("snapshot").columns
    assert {"d1", "d2", "id_01", "device_type"} <= set(columns) and not {
        "d3",
        "id_02",
    } & set(columns)
    failed = {
        check["check_name"]
        for check in output.read_json("raw_checks")
        if not check["passed"]
    }
    assert failed == {
        "transaction_rows",
        "identity_rows",
        "fraud_rate",
        "join_extra_rows",
    }


def test_csv_ingest_matches_parquet_and_overwrites_existing_snapshot(
    spark, small_dir, tmp_path
):
    for table in ("card_transactions", "tx_identity"):
        arrow_table = pyarrow.Table.from_pandas(
            read_pandas(small_dir, table),
            pq.read_schema(f"{small_dir}/{table}.parquet"),
        )
        pyarrow.csv.write_csv(arrow_table, tmp_path / f"{table}.csv")
    output = Folder(spark, tmp_path / "out")
    output.write("snapshot", spark.range(1))
    jobs.ingest_snapshot(spark, str(tmp_path), output.path)
    assert_same_rows(output.read("snapshot"), load_snapshot(spark, small_dir))


def test_strict_mode_reports_failed_checks_and_writes_no_snapshot(
    spark, small_dir, tmp_path
):
    with pytest.raises(DataQualityError, match="transaction_rows.*identity_rows"):
        jobs.validate_raw_tables(spark, small_dir, strict=True)
    with pytest.raises(DataQualityError):
        jobs.ingest_snapshot(spark, small_dir, str(tmp_path), strict=True)
    with pytest.raises(MissingInputError, match="run ingest_snapshot first"):
        load_snapshot(spark, str(tmp_path))


@settings(max_examples=3, deadline=None, database=None, derandomize=True)
@given(st.lists(st.text('",a é', max_size=9), min_size=150, max_size=150, unique=True))
def test_field_splitting_matches_csv_module(spark, lines):
    line = col("line")
    parsed_df = create_small_dataframe(spark, zip(lines), "line string").select(
        line,
        csv_fields.split_fields(line),
        csv_fields.count_fields(csv_fields.strip_quoting(line)),
    )
    for text, fields, count in parsed_df.collect():
        assert fields == next(csv.reader(io.StringIO(text)), [""])
        assert count == len(fields)


def test_every_line_is_either_parsed_or_quarantined(spark, awkward_dir, tmp_path):
    statuses = jobs.parse_transaction_csv(spark, awkward_dir, str(tmp_path))
    parsed_df, quarantine_df = (
        Folder(spark, tmp_path).read(f"transaction_{table}")
        for table in ("rows", "quarantine")
    )
    assert parsed_df.drop("file_name", "line_no").schema == TRANSACTIONS
    assert parsed_df.count() + quarantine_df.count() == statuses.count()
    assert quarantine_df.where("line_text = ''").first().status == "field_count"
    amounts = (
        parsed_df.where("transaction_id BETWEEN 910 AND 939")
        .orderBy("transaction_id")
        .collect()
    )
    assert [row.transaction_amt for row in amounts] == [1000.0, -0.5, 2.0, 7.0, None]


def test_upsert_deliveries_is_idempotent(spark, awkward_dir, tmp_path):
    output = Folder(spark, tmp_path)
    jobs.upsert_deliveries(spark, awkward_dir, output.path)
    initial_df = output.read("card_transactions")
    rerun_df = jobs.upsert_deliveries(spark, awkward_dir, output.path)
    assert initial_df.schema == TRANSACTIONS
    assert_same_rows(output.read("card_transactions"), initial_df)
    assert rerun_df.where("action = 'inserted'").isEmpty()


def test_orphan_reports_are_quarantined(spark, awkward_dir, tmp_path):
    jobs.upsert_confirmed_labels(spark, awkward_dir, str(tmp_path))
    reports = read_pandas(awkward_dir, "label_reports")
    transaction_ids = read_pandas(awkward_dir, "card_transactions")["transaction_id"]
    orphan_ids = sorted(
        set(reports["report_id"][~reports["transaction_id"].isin(transaction_ids)])
    )
    quarantined = Folder(spark, tmp_path).read("orphan_reports").collect()
    assert orphan_ids and orphan_ids == sorted(row.report_id for row in quarantined)
