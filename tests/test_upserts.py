"""Test that upserts are independent of how input is split across runs and rewrite only affected partitions."""

import datetime

import pytest

from tests.helpers import assert_same_rows
from txrisk.functions.times import date_to_offset
from txrisk.ingest import jobs
from txrisk.ingest.snapshot import load_period, load_snapshot
from txrisk.sources.schemas import CSV_LINES, TRANSACTIONS
from txrisk.sources.tables import Folder


def run_job(job, source: Folder, table: str, df, output: Folder):
    """Run a job on the source transactions, with ``df`` supplied as the input table ``table``."""
    staging = output.child("arrivals")
    if not staging.has("card_transactions"):
        staging.write("card_transactions", source.read("card_transactions"))
    staging.write(table, df)
    return job(output.spark, staging.path, output.path)


def get_partition_names(paths) -> set[str]:
    return {path.split("/")[-2] for path in paths}


@pytest.mark.parametrize(
    ("job", "table", "key", "stored"),
    [
        (
            jobs.upsert_deliveries,
            "csv_lines",
            "line_no",
            ("card_transactions", "transaction_quarantine"),
        ),
        (
            jobs.upsert_confirmed_labels,
            "label_reports",
            "report_id",
            ("labels", "orphan_reports"),
        ),
    ],
)
def test_upsert_is_independent_of_run_order(
    spark, awkward_dir, tmp_path, job, table, key, stored
):
    source = Folder(spark, awkward_dir)
    single_run_output = Folder(spark, tmp_path / "at_once")
    job(spark, source.path, single_run_output.path)
    for order in ("01", "10"):
        output = Folder(spark, tmp_path / order)
        for parity in order:
            run_job(
                job,
                source,
                table,
                source.read(table).filter(f"pmod({key}, 2) = {parity}"),
                output,
            )
        for name in stored:
            assert_same_rows(output.read(name), single_run_output.read(name))


def test_upsert_rewrites_affected_partitions_and_ignores_stale_updates(
    spark, small_dir, tmp_path
):
    source = Folder(spark, small_dir)
    output = Folder(spark, tmp_path)
    tx_id = (
        source.read("card_transactions")
        .orderBy("transaction_dt")
        .first()
        .transaction_id
    )

    def upsert_transaction(delivery_day: int, tx_date: datetime.date):
        text = f"{tx_id},0,{date_to_offset(tx_date)}" + "," * (len(TRANSACTIONS) - 3)
        line = {
            "file_name": f"transaction_{delivery_day}.csv",
            "line_no": 2,
            "line_text": text,
        }
        lines = spark.createDataFrame(
            [{**line, "delivered_at": datetime.datetime(2018, 6, delivery_day)}],
            CSV_LINES,
        )
        merged = run_job(jobs.upsert_deliveries, source, "csv_lines", lines, output)
        return merged.filter(f"transaction_id = {tx_id}").first(), set(
            output.read("card_transactions").inputFiles()
        )

    _, initial_files = upsert_transaction(1, datetime.date(2017, 12, 5))
    corrected, files = upsert_transaction(20, datetime.date(2018, 3, 5))
    assert (
        get_partition_names(files - initial_files) == {"part=201712", "part=201803"}
        and len(get_partition_names(files)) == 6
    )
    stale_result, final_files = upsert_transaction(10, datetime.date(2018, 1, 5))
    assert (stale_result.transaction_dt, stale_result.action, final_files) == (
        corrected.transaction_dt,
        "kept",
        files,
    )


def test_load_period_prunes_partitions(spark, small_dir, tmp_path):
    jobs.ingest_snapshot(spark, small_dir, str(tmp_path))
    actual = load_period(
        spark, str(tmp_path), datetime.date(2017, 12, 31), datetime.date(2018, 1, 31)
    )
    assert get_partition_names(actual.inputFiles()) == {"part=201712", "part=201801"}
    expected = load_snapshot(spark, small_dir).filter(
        "tx_month = 1 OR tx_month = 12 AND tx_day_of_month = 31"
    )
    assert_same_rows(actual, expected)
