"""Check storage of intermediate results and recovery from task failures."""

from __future__ import annotations

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_repeat, count, lit, repeat, struct

from reelroute import workspace
from reelroute.operators.joins import join_lookup
from reelroute.operators.ranking import number_rows
from reelroute.sources import folders
from tests.support import assert_rows


def _session_without_checkpoints(master: str, **settings: str) -> SimpleNamespace:
    context = SimpleNamespace(
        master=master, getCheckpointDir=lambda: None, setCheckpointDir=lambda path: None
    )
    return SimpleNamespace(conf=settings, sparkContext=context)


def test_shared_root_uses_configured_checkpoint_dir():
    session = _session_without_checkpoints(
        "yarn", **{"spark.checkpoint.dir": "hdfs:///shared/"}
    )
    assert workspace.shared_root(session) == "hdfs:///shared"


def test_shared_root_falls_back_to_temp_dir_only_in_local_mode():
    assert Path(
        workspace.shared_root(_session_without_checkpoints("local[2]"))
    ).is_dir()
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.shared_root(_session_without_checkpoints("yarn"))


def test_work_scope_removes_only_folders_created_in_scope(spark):
    outer_folder = workspace.new_work_folder(spark, "test")
    with workspace.work_scope(spark):
        scoped_folder = workspace.new_work_folder(spark, "test")
        for folder in (outer_folder, scoped_folder):
            folders.write_text(spark, f"{folder}/file", "text")
        checkpoint_df = workspace.checkpoint(spark.range(3))
    assert (
        folders.exists(spark, outer_folder)
        and not folders.exists(spark, scoped_folder)
        and checkpoint_df.count() == 3
    )


def test_scratch_tables_are_cleaned_up_on_exception(spark):
    with pytest.raises(ZeroDivisionError), workspace.ScratchSpace(spark) as scratch:
        scratch_df = scratch.store(spark.range(5))
        files = scratch_df.inputFiles()
        assert scratch_df.count() == 5
        raise ZeroDivisionError
    assert files and not any(folders.exists(spark, file) for file in files)


def test_size_estimate_includes_nested_values(spark):
    nested = array(
        struct(
            repeat(lit("é"), 500).alias("text"),
            array_repeat(lit(0.5), 100).alias("vector"),
        )
    )
    measured = workspace.measured_checkpoint(
        spark.range(10).withColumn("nested", nested), top=F.max("id")
    )
    assert (measured.n_rows, measured.totals) == (10, {"top": 9})
    assert 10 * 1800 <= measured.n_bytes <= 10 * 2200


def test_observed_metrics_are_recomputed_on_timeout(spark, monkeypatch):
    monkeypatch.setattr(workspace, "_DELIVERY_SECONDS", 0.05)
    assert workspace.ObservedFrame(spark.range(7), n=count("*")).totals() == {"n": 7}


def test_results_are_exact_when_every_task_fails_once(spark, frame, as_if_huge):
    def fail_on_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("stopped by the test")

    flaky_df = (
        spark.range(60, numPartitions=2)
        .mapInArrow(fail_on_first_attempt, "id bigint")
        .withColumn("key", lit(1))
    )
    joined_df = join_lookup(
        flaky_df, frame([(1, "one")], "key int, name string"), ["key"]
    )
    numbered_df = number_rows(joined_df, ["name"], ["id"], "n")
    assert_rows(numbered_df.select("id", "n"), [(i, i + 1) for i in range(60)])
