"""Tests for shared directory resolution and concurrent Spark actions."""

from types import SimpleNamespace

import pytest

from txnrisk.session import (
    CHECKPOINT_DIR,
    run_concurrently,
    get_shared_dir,
    get_unique_work_dir,
)


def make_mock_session(master, conf):
    context = SimpleNamespace(
        master=master, getCheckpointDir=lambda: None, setCheckpointDir=lambda path: None
    )
    return SimpleNamespace(conf=conf, sparkContext=context)


def test_work_dirs_are_unique_and_under_configured_checkpoint_dir():
    cluster_session = make_mock_session(
        "yarn", {CHECKPOINT_DIR: "hdfs://shared/scratch/"}
    )
    assert get_unique_work_dir(cluster_session, "job").startswith(
        "hdfs://shared/scratch/txnrisk/job-"
    )
    assert get_unique_work_dir(cluster_session, "job") != get_unique_work_dir(
        cluster_session, "job"
    )


def test_checkpoint_dir_is_required_except_in_local_mode():
    assert get_shared_dir(make_mock_session("local[2]", {}))
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR):
        get_shared_dir(make_mock_session("yarn", {}))


def test_run_concurrently_raises_after_other_actions_finish(spark):
    counts = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: counts.append(spark.range(5).count())
        )
    assert counts == [5]
