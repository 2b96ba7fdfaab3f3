from unittest.mock import Mock
from urllib.parse import urlparse

import pytest

from txrisk.errors import DataQualityError, MissingInputError
from txrisk.sources.scratch import CHECKPOINT_SETTING, get_checkpoint_root, stage
from txrisk.sources.tables import Folder, output_folder


def test_table_can_be_overwritten_by_query_on_itself(spark, tmp_path):
    folder = Folder(spark, tmp_path)
    folder.write("numbers", spark.range(5))
    folder.write("numbers", folder.read("numbers").filter("id > 2"))
    assert sorted(row.id for row in folder.read("numbers").collect()) == [3, 4]


def test_failed_write_preserves_previous_version(spark, tmp_path):
    folder = Folder(spark, tmp_path)
    folder.write("numbers", spark.range(5))
    with pytest.raises(InterruptedError), folder.new_version("numbers") as version_path:
        spark.range(9).write.parquet(version_path)
        raise InterruptedError
    assert folder.read("numbers").count() == 5
    assert (
        folder.write("numbers", spark.range(2)).count()
        == folder.read("numbers").count()
        == 2
    )


def test_json_round_trip(spark, tmp_path):
    folder = Folder(spark, tmp_path)
    for document in ({"a": 1}, {"naïve": [0.1, None]}):
        folder.write_json("facts", document)
        assert folder.read_json("facts") == document


def test_csv_columns_are_matched_by_header(spark, tmp_path):
    (tmp_path / "tx_identity.csv").write_text(
        'DeviceInfo,TransactionID,id-01\n"10"" tab, grey",7,\n'
    )
    (row,) = Folder(spark, tmp_path).read("tx_identity").collect()
    assert list(row.asDict().items()) == [
        ("transaction_id", 7),
        ("id_01", None),
        ("device_info", '10" tab, grey'),
    ]
    (tmp_path / "card_transactions.csv").write_text("transaction_id,colour\n7,red\n")
    with pytest.raises(DataQualityError, match="colour"):
        Folder(spark, tmp_path).read("card_transactions")


def test_missing_input_error_includes_input_name(spark, tmp_path):
    with pytest.raises(MissingInputError, match="score_log"):
        Folder(spark, tmp_path).read("score_log")
    with pytest.raises(MissingInputError, match="facts"):
        Folder(spark, tmp_path).read_json("facts")


def test_scratch_data_uses_session_checkpoint_dir(spark):
    staged_files = stage(spark.range(3)).inputFiles()
    checkpoint_dir = urlparse(
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    ).path
    assert all(
        urlparse(path).path.startswith(checkpoint_dir)
        for path in [*staged_files, output_folder(spark, None).path]
    )


def test_cluster_requires_checkpoint_dir():
    cluster_session = Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    cluster_session.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        get_checkpoint_root(cluster_session)
