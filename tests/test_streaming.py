"""Test that streaming jobs match batch results regardless of micro-batch boundaries, failures and restarts."""

import datetime
import os
import shutil
from functools import partial
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests import awkward
from tests.helpers import (
    assert_same_rows,
    run_reference_query,
    read_pandas,
    roc_auc,
    override_spark_conf,
    to_pandas,
)
from txrisk.models.store import load_model
from txrisk.sources import files, schemas
from txrisk.sources.tables import COMMIT_MARKER, Folder
from txrisk.streaming import jobs
from txrisk.streaming.runner import BatchLog, TriggerSettings

N_PARTS = 3


class StreamFeed:
    """An input directory where streaming tables arrive one file at a time and static tables are available up front."""

    def __init__(self, source_dir: str, input_dir: Path, streaming_tables: list[str]):
        self.path, self._parts = str(input_dir), {}
        input_dir.mkdir()
        for path in Path(source_dir).glob("*.parquet"):
            if path.stem not in streaming_tables:
                (input_dir / path.name).symlink_to(path)
                continue
            (input_dir / path.name).mkdir()
            table = pq.read_table(path)
            if path.stem == "score_requests":
                table = table.sort_by(
                    [("received_at", "ascending"), ("request_id", "ascending")]
                )
            self._parts[input_dir / path.name] = [
                table.take(indices)
                for indices in np.array_split(range(len(table)), N_PARTS)
            ]

    def deliver(self, *part_ids: int) -> None:
        for table_dir, parts in self._parts.items():
            for part_id in part_ids:
                pq.write_table(parts[part_id], table_dir / f"{part_id}.parquet")
                os.utime(
                    table_dir / f"{part_id}.parquet", (1e9 + part_id, 1e9 + part_id)
                )


def run_with_injected_failure(
    spark, monkeypatch, job, feed: StreamFeed, output_dir: str, last_table: str
):
    """Process the first part, fail right after committing the second to ``last_table``, then restart and finish."""
    trigger = TriggerSettings(files_per_batch=1)
    create_text = files.create_text
    assert job(spark, feed.path, output_dir, pace=trigger).isEmpty()
    feed.deliver(0)
    job(spark, feed.path, output_dir, pace=trigger)
    feed.deliver(*range(1, N_PARTS))

    def commit_then_fail(session, path: str, text: str) -> None:
        create_text(session, path, text)
        if path.startswith(f"{output_dir}/{last_table}/") and path.endswith(
            COMMIT_MARKER
        ):
            raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="InterruptedError"
    ):
        patch.setattr(files, "create_text", commit_then_fail)
        job(spark, feed.path, output_dir, pace=trigger)
    return job(spark, feed.path, output_dir, pace=trigger)


def read_batch_log(output: Folder, name: str, batch_glob: str = "*") -> pd.DataFrame:
    paths = Path(output.path).glob(f"{name}/batch-{batch_glob}/**/*.parquet")
    return pd.concat(
        [pd.DataFrame(), *(pq.ParquetFile(path).read().to_pandas() for path in paths)],
        ignore_index=True,
    )


@pytest.fixture
def check_stream(spark, monkeypatch, awkward_dir, tmp_path):
    """Check a failed and restarted stream against its reference query, and return a reader for its tables and logs."""
    output = Folder(spark, tmp_path / "out")

    def check(job_name: str, streaming_tables: list[str], last_table: str, **options):
        feed = StreamFeed(awkward_dir, tmp_path / "in", streaming_tables)
        job = partial(getattr(jobs, job_name), **options)
        with override_spark_conf(
            spark, {"spark.sql.session.timeZone": "America/New_York"}
        ):
            result = run_with_injected_failure(
                spark, monkeypatch, job, feed, output.path, last_table
            )
        assert_same_rows(result, run_reference_query(job_name, awkward_dir))
        assert len(list(tmp_path.glob("out/checkpoints/*/commits/[0-9]"))) == N_PARTS
        assert not list(tmp_path.glob("out/checkpoints/*/state/*"))
        return lambda table: (
            to_pandas(output.read(table))
            if output.has(table)
            else read_batch_log(output, table)
        )

    return check


def test_batch_log_compaction_limits_directories_read(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("txrisk.streaming.runner._MERGED_TOGETHER", 3)
    log = BatchLog(Folder(spark, tmp_path), "log", "id bigint, parity bigint")
    for batch_id in [*range(9), *range(8, 14)]:
        log.append(
            batch_id,
            spark.range(batch_id, batch_id + 1, 1, 1).selectExpr(
                "id", "id % 2 AS parity"
            ),
        )
    for end_batch_id in (0, 1, 8, 9, 14):
        assert sorted(row.id for row in log.read(end_batch_id).collect()) == list(
            range(end_batch_id)
        )
    assert len({path.rpartition("/")[0] for path in log.read().inputFiles()}) == 4


def test_stream_routes_decisions_and_quarantines_late_requests(
    check_stream, awkward_dir
):
    read_output = check_stream(
        "stream_predict_requests", ["score_requests"], "decisions"
    )
    decisions = read_output("decisions")
    quarantine = read_output("request_quarantine")
    invalid = quarantine.query("reason == 'invalid'")
    routes = {
        "flagged": read_output("review_queue"),
        "blocked": read_output("declines"),
        "invalid": invalid,
    }
    for decision, routed in routes.items():
        assert sorted(routed["request_id"]) == sorted(
            decisions["request_id"][decisions["decision"] == decision]
        )
    requests = read_pandas(awkward_dir, "score_requests").drop_duplicates(
        ["request_id", "received_at"]
    )
    late = requests[
        requests["received_at"] - requests["requested_at"] > datetime.timedelta(days=1)
    ]
    assert len(late) and sorted(
        quarantine.query("reason == 'late'")["request_id"]
    ) == sorted(late["request_id"])


def test_duplicate_request_file_adds_no_rows(spark, small_dir, tmp_path):
    requests_dir = tmp_path / "score_requests.parquet"
    output = Folder(spark, tmp_path / "out")
    requests_dir.mkdir()
    for file_name in ("first.parquet", "again.parquet"):
        shutil.copyfile(f"{small_dir}/score_requests.parquet", requests_dir / file_name)
        jobs.stream_predict_requests(
            spark, str(tmp_path), output.path, models_dir=small_dir
        )
    for log_name in ("decisions", "request_quarantine"):
        assert len(output.versions(f"{log_name}/batch-*")) == 2
        assert [
            read_batch_log(output, log_name, f"*{batch_id}").empty
            for batch_id in (0, 1)
        ] == [False, True]


def test_stream_card_velocity_matches_reference(check_stream):
    read_output = check_stream(
        "stream_card_velocity", ["score_requests"], "request_velocity"
    )
    assert read_output("request_velocity")["request_id"].is_unique


@pytest.mark.parametrize("last_table", ["labelled_scores", "score_histograms"])
def test_stream_weekly_monitoring_matches_reference(check_stream, last_table):
    check_stream("stream_weekly_monitoring", ["score_log"], last_table, max_error=0)


def test_approximate_weekly_monitoring_is_within_error_bound(spark, medium_dir):
    actual = jobs.stream_weekly_monitoring(spark, medium_dir)
    expected = run_reference_query("stream_weekly_monitoring", medium_dir)
    assert_same_rows(
        actual.drop("pr_auc", "alert"), expected.drop_columns(["pr_auc", "alert"])
    )
    joined = to_pandas(actual).merge(
        expected.to_pandas(), on=["model_name", "week_start"]
    )
    np.testing.assert_allclose(joined["pr_auc_x"], joined["pr_auc_y"], atol=0.01)


def test_stream_review_verdicts_matches_reference(check_stream):
    check_stream(
        "stream_review_verdicts", ["score_log", "label_reports"], "review_events"
    )


def test_stream_ingests_deliveries_and_quarantines_invalid_lines(
    check_stream, awkward_dir
):
    read_output = check_stream(
        "stream_ingest_deliveries", ["csv_lines"], "delivered_transactions"
    )
    assert {*schemas.TRANSACTIONS.names, *schemas.IDENTITY.names, "tx_month"} <= set(
        read_output("delivered_transactions")
    )
    parsed = (
        run_reference_query(f"parse_{kind}_csv", awkward_dir)
        for kind in ("transaction", "identity")
    )
    lines = (line for table in parsed for line in table.to_pylist())
    invalid = [list(line.values())[:3] for line in lines if line["status"] != "ok"]
    assert sorted(
        read_output("delivery_quarantine")[
            ["file_name", "line_no", "status"]
        ].values.tolist()
    ) == sorted(invalid)


def test_online_correction_adapts_to_concept_drift(spark, small_dir, tmp_path):
    # Synthetic transactions where fraud shifts to the product the saved model rates as lowest risk.
    # Only fraud in the first half is reported.
    rng = np.random.default_rng(2)
    source_dir = tmp_path / "source"
    transactions = []
    for tx_id in range(1_200):
        is_fraud = int(rng.random() < 0.2)
        product = "W" if rng.random() < (0.95 if is_fraud else 0.05) else "C"
        count_features = {f"c{i}": float(rng.integers(6)) for i in range(1, 15)}
        fields = {
            "transaction_id": tx_id,
            "is_fraud": is_fraud,
            "transaction_dt": tx_id * 600,
            "product_cd": product,
        }
        transactions.append(fields | count_features)
    report_fields = {"channel": "chargeback", "reported_at": awkward.DST_TRANSITION}
    reports = [
        {**row, **report_fields, "report_id": row["transaction_id"]}
        for row in transactions[:600]
        if row["is_fraud"]
    ]
    awkward.write_table(
        source_dir / "card_transactions.parquet", schemas.TRANSACTIONS, transactions
    )
    awkward.write_table(
        source_dir / "label_reports.parquet", schemas.LABEL_REPORTS, reports
    )

    feed = StreamFeed(str(source_dir), tmp_path / "in", ["label_reports"])
    output_dir = str(tmp_path / "out")

    def run():
        return jobs.online_boosting_layer(
            spark,
            feed.path,
            output_dir,
            models_dir=small_dir,
            pace=TriggerSettings(files_per_batch=1),
        )

    assert not to_pandas(run())["correction"].any()
    feed.deliver(*range(N_PARTS))
    scores = run()
    holdout = to_pandas(scores).query("transaction_id >= 600")
    assert roc_auc(holdout) > max(0.85, roc_auc(holdout, "base_score") + 0.2)
    assert holdout["correction"].min() < 0 < holdout["correction"].max()
    assert_same_rows(run(), scores)
    corrected_model, base_model = (
        load_model(spark, output_dir, name) for name in ("corrected", "full")
    )
    assert len(corrected_model.trees) <= len(base_model.trees) + 5 * N_PARTS

    # Duplicate reports and late-arriving superseded labels must not update the model.
    superseded = [
        {**row, "report_id": -1 - row["report_id"], "is_fraud": 0} for row in reports
    ]
    awkward.write_table(
        tmp_path / "in/label_reports.parquet/late.parquet",
        schemas.LABEL_REPORTS,
        reports + superseded,
    )
    awkward.write_table(
        tmp_path / "in/label_reports.parquet/later.parquet",
        schemas.LABEL_REPORTS,
        superseded,
    )
    assert_same_rows(run(), scores)
