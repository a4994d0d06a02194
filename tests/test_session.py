"""Intermediate tables in the shared folder."""

from __future__ import annotations

import os

from chorus.session import SHUFFLE_CLEANUP_CONF, discard, saved, shared_dir


def folders(spark, name):
    return [f for f in os.listdir(shared_dir(spark)) if f.startswith(name)]


def test_discard_removes_only_what_was_saved(spark, tmp_path):
    spark.range(3).write.parquet(str(tmp_path / "input"))
    given = spark.read.parquet(str(tmp_path / "input"))
    table = saved(given.groupBy("id").count(), "kept-sums")
    derived = table.where("id > 0")
    discard(given, derived)
    assert derived.count() == 2 and given.count() == 3 and len(folders(spark, "kept-sums")) == 1
    discard(table, table)
    assert folders(spark, "kept-sums") == [] and given.count() == 3


def test_saving_keeps_the_sessions_own_setting(spark):
    before = spark.conf.get(SHUFFLE_CLEANUP_CONF, "false")
    sums = spark.range(100).selectExpr("id % 7 as k").groupBy("k").count()
    assert saved(sums, "sums").count() == sums.count() == saved(sums, "sums").count() == 7
    assert spark.conf.get(SHUFFLE_CLEANUP_CONF, "false") == before
