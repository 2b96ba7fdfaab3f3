"""Tests for the path from training to serving, and the label feedback loop back to training."""

from dataclasses import replace

import numpy as np
import pytest

from tests.helpers import to_pandas
from txrisk.evaluation.jobs import best_f2_threshold, hard_block_threshold
from txrisk.evaluation.thresholds import ThresholdObjective
from txrisk.explain.jobs import predict_requests
from txrisk.ingest.jobs import ingest_snapshot
from txrisk.ingest.snapshot import load_snapshot


def test_objective_affects_review_and_block_thresholds(spark, medium_dir):
    def get_champion_row(job, **settings):
        return (
            job(spark, medium_dir, ThresholdObjective(**settings))
            .where("model_name = 'champion'")
            .first()
        )

    assert (
        get_champion_row(best_f2_threshold, beta=0.5).threshold
        > get_champion_row(best_f2_threshold, beta=4).threshold
    )
    strict, lenient = (
        get_champion_row(hard_block_threshold, block_precision=precision)
        for precision in (0.9, 0.5)
    )
    assert strict.lowest_threshold > lenient.lowest_threshold
