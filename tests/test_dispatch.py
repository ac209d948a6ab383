"""The command-line dispatcher: train, predict and combine by name."""

from __future__ import annotations

import pytest

from helpers import assert_same_rows
from scorewise.operators import scores as sc
from scorewise.plans import dispatch
from scorewise.plans import score_jobs as sj
from scorewise.session import new_work_dir, read_table
from scorewise.sources import score_store


def test_unknown_job_and_domain(spark):
    with pytest.raises(ValueError):
        dispatch.dispatch(spark, "evaluate", "/nowhere")
    with pytest.raises(ValueError):
        dispatch.dispatch(spark, "train", "/nowhere", domain="travel", input_path="/nowhere")


def test_cli_requires_input_for_train():
    with pytest.raises(SystemExit):
        dispatch.main(["train", "--base", "/nowhere"])


def test_combine_saved_scores_by_id(spark, small):
    base = new_work_dir(spark, "t-dispatch")
    score_store.write_domain_scores(sc.current_scores(read_table(spark, small, "domain_scores")), base)
    got = dispatch.dispatch(spark, "combine", base)
    assert_same_rows(got, sj.combine_saved_scores(spark, base))
    with pytest.raises(Exception):
        dispatch.dispatch(spark, "combine", base)
