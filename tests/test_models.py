import datetime
from dataclasses import replace

import numpy as np
import pytest

from tests.helpers import roc_auc, to_pandas
from txrisk.errors import MissingInputError
from txrisk.features.jobs import stratified_split
from txrisk.features.splits import is_before
from txrisk.ingest.snapshot import load_snapshot
from txrisk.models import store
from txrisk.sources.tables import Folder


def get_validation_rows(scores):
    return to_pandas(scores).query("split == 'validation'")


def test_saved_models_round_trip(spark, small_dir, tmp_path):
    models = store.load_models(spark, small_dir)
    store.save_models(
        Folder(spark, tmp_path),
        [models["linear"], replace(models["full"], base_margin=9.0)],
    )
    store.save_models(Folder(spark, tmp_path), [models["full"], models["surrogate"]])
    assert store.load_models(spark, str(tmp_path)) == models
    with pytest.raises(MissingInputError, match="'other'"):
        store.get_first_available_model(models, "other")
