"""Forgetting in place: a rerun removes nothing more and the table stays readable."""

from __future__ import annotations

import os

import pytest

from faretrail.plans.maintenance import forget_in_place, stored_trip_table
from faretrail.sources.readers import read_forget_list
from faretrail.sources.tables import SnapshotTable


def test_rerun_removes_nothing(spark):
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    folder = f"{root.rstrip('/')}/sf0.001"
    table = stored_trip_table(spark, folder)
    forget = read_forget_list(spark, f"{folder}/forget_requests.parquet")
    first = forget_in_place(spark, table, forget).first()
    second = forget_in_place(spark, table, forget).first()
    assert first.rows_removed > 0
    assert second.rows_removed == 0 and second.rows_before == first.rows_after
    assert SnapshotTable(spark, table).read().count() == first.rows_after
    listed = {int(r.taxi_id) for r in forget.where("taxi_id IS NOT NULL").collect()}
    files = spark.read.option("recursiveFileLookup", True).option("pathGlobFilter", "*.parquet").parquet(table)
    assert files.count() == first.rows_after
    assert not listed & {r.taxi_id for r in files.select("taxi_id").distinct().collect()}
