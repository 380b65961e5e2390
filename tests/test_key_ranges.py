"""Reading a source in ranges of its key."""

import os

import pytest

from pricewright.sources import key_ranges


def scans(df):
    return [line for line in df._jdf.queryExecution().executedPlan().toString().splitlines() if "PushedFilters" in line]


@pytest.mark.parametrize("ranges", [1, 2, 7])
def test_ranges_take_every_row_once(spark, ranges):
    keys = [None, None, *range(50), *[20] * 400, -5]
    source = spark.createDataFrame([(k, i) for i, k in enumerate(keys)], "k long, i int")
    read = key_ranges.read_in_ranges(source, "k", ranges)
    assert sorted(r.i for r in read.collect()) == list(range(len(keys)))


def test_ranges_are_even_and_reach_the_scan(spark, tmp_dir):
    path = os.path.join(tmp_dir, "source")
    # keys grow ever sparser, so ranges of equal width would be very uneven
    spark.range(40_000).selectExpr("id * id as k").write.parquet(path)
    source = spark.read.parquet(path)
    filters = key_ranges.range_filters("k", key_ranges.split_points(source, "k", 4))
    assert all(9_000 < source.where(f).count() < 11_000 for f in filters)
    plan = scans(key_ranges.read_in_ranges(source, "k", 4))
    assert len(plan) == 4 and all("Than" in scan for scan in plan)


def test_a_busy_key_is_read_by_several_tasks(spark, tmp_dir, monkeypatch):
    path = os.path.join(tmp_dir, "source")
    spark.range(0, 8000, 1, 8).selectExpr("if(id % 3 = 0, id, 7) as k").write.parquet(path)
    monkeypatch.setattr(key_ranges, "ROWS_PER_TASK", 1000)
    read = key_ranges.read_in_ranges(spark.read.parquet(path), "k", 4)
    per_task = [r["count"] for r in read.groupBy(key_ranges.F.spark_partition_id()).count().collect()]
    assert sum(per_task) == 8000 and max(per_task) <= 2000


def test_small_ranges_are_read_side_by_side(spark):
    source = spark.range(100).withColumnRenamed("id", "k")
    with key_ranges.side_by_side(spark):
        assert key_ranges.read_in_ranges(source, "k", 4).rdd.getNumPartitions() == 4


def test_an_empty_source_has_no_rows(spark):
    assert key_ranges.read_in_ranges(spark.createDataFrame([], "k long"), "k").count() == 0
