"""Tests for scratch storage, temporary config overrides and task code serialization."""

import os
import subprocess
import sys
from types import SimpleNamespace

import pytest
from pyspark import cloudpickle

from feedpulse.functions.matrices import nearest_centers
from feedpulse.scratch import (
    CHECKPOINT_DIR_KEY,
    cached,
    materialize,
    new_scratch_path,
    stored,
)
from feedpulse.session import overridden


def test_materialize_writes_to_checkpoint_dir(spark):
    materialized = materialize(spark.range(3), "numbers")
    assert materialized.count() == 3
    assert all(
        spark.conf.get(CHECKPOINT_DIR_KEY) in path for path in materialized.inputFiles()
    )


def test_stored_removes_only_its_own_files_on_exit(spark):
    materialize(spark.range(1), "neighbour")
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY)
    entries_before = sorted(os.listdir(checkpoint_dir))
    with stored(spark.range(3)) as df:
        assert (
            df.count() == 3
            and len(os.listdir(checkpoint_dir)) == len(entries_before) + 1
        )
    assert sorted(os.listdir(checkpoint_dir)) == entries_before


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match=CHECKPOINT_DIR_KEY):
        new_scratch_path(SimpleNamespace(sparkContext=context, conf={}), "anything")


def test_overridden_config_is_restored_after_exception(spark):
    original_conf = spark.conf.getAll
    overrides = {
        "spark.sql.shuffle.partitions": "77",
        "spark.sql.caseSensitive": "true",
    }
    with pytest.raises(KeyError), overridden(spark, overrides):
        assert spark.conf.getAll == original_conf | overrides
        raise KeyError
    assert spark.conf.getAll == original_conf


def test_cached_unpersists_on_exit(spark):
    with cached(spark.range(3)) as df:
        assert df.storageLevel.useMemory
    assert not df.storageLevel.useMemory


def test_pickled_task_runs_without_package_installed():
    executor_script = """
import pickle, sys, numpy
sys.modules["feedpulse"] = None
assert pickle.load(sys.stdin.buffer)(numpy.eye(2), numpy.eye(2))[0].tolist() == [0, 1]"""
    pickled_task = cloudpickle.dumps(nearest_centers)
    subprocess.run(
        [sys.executable, "-c", executor_script],
        input=pickled_task,
        check=True,
        timeout=120,
    )
