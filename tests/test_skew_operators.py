"""The skew-safe operators against brute-force versions on small inputs."""

import datetime as dt
from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from pricewright.operators.bags import except_all, replicate
from pricewright.operators.skew import ordered_neighbours, salted_join


def test_replicate_expands_large_counts_in_chunks(spark):
    df = spark.createDataFrame([("x", 25), ("y", 1), ("z", 0), (None, 3)], "k string, n long")
    out = Counter(r.k for r in replicate(df, "n", chunk=4).collect())
    assert out == Counter({"x": 25, "y": 1, None: 3})


def test_except_all_is_a_bag_difference(spark):
    a = spark.createDataFrame([(1, "a")] * 3 + [(2, None)] * 2 + [(3, "c")], "i int, s string")
    b = spark.createDataFrame([(1, "a"), (2, None), (2, None), (2, None), (4, "d")], "i int, s string")
    got = Counter(tuple(r) for r in except_all(a, b).collect())
    assert got == Counter({(1, "a"): 2, (3, "c"): 1})


def _events(spark):
    base = dt.datetime(2021, 1, 1)
    rows = []
    # key 1 is hot and spans many hours; key 2 has one row; key 3 has rows in one hour
    for i in range(300):
        rows.append((1, base + dt.timedelta(minutes=17 * i), i if i % 7 else None))
    rows.append((2, base, 5))
    rows += [(None, base, 1), (None, base + dt.timedelta(hours=3), 2)]
    for i in range(5):
        rows.append((3, base + dt.timedelta(minutes=i), i))
    return spark.createDataFrame(rows, "k long, t timestamp, v int")


def test_ordered_neighbours_match_a_plain_window(spark):
    df = _events(spark)
    got = ordered_neighbours(df, "k", [F.col("t")], F.date_trunc("hour", "t"), ["v", "t"]).select(
        "k", "t", F.col("_prev.v").alias("pv"), F.col("_prev.t").alias("pt"), F.col("_next.t").alias("nt")
    )
    rows = sorted((tuple(r) for r in df.collect()), key=lambda r: (r[0] is not None, r[0] or 0, r[1]))
    expected = []
    for idx, (k, t, v) in enumerate(rows):
        prev = rows[idx - 1] if idx > 0 and rows[idx - 1][0] == k else None
        nxt = rows[idx + 1] if idx + 1 < len(rows) and rows[idx + 1][0] == k else None
        expected.append((k, t, prev[2] if prev else None, prev[1] if prev else None, nxt[1] if nxt else None))
    assert sorted((tuple(r) for r in got.collect()), key=str) == sorted(expected, key=str)


def test_salted_join_matches_a_plain_join(spark):
    left = spark.createDataFrame([(1, i) for i in range(200)] + [(2, 0), (3, 1), (None, 2)], "k long, x int")
    right = spark.createDataFrame([(1, "one"), (2, "two"), (4, "four")], "k long, name string")
    for how in ("inner", "left"):
        got = Counter(tuple(r) for r in salted_join(left, right, "k", how, share=0.1, rows_per_task=16).select("k", "x", "name").collect())
        want = Counter(tuple(r) for r in left.join(right, "k", how).select("k", "x", "name").collect())
        assert got == want
    # null-safe: a NULL key meets a NULL key
    right_with_null = right.unionByName(spark.createDataFrame([(None, "none")], "k long, name string"))
    got = Counter(tuple(r) for r in salted_join(left, right_with_null, "k", "inner", share=0.1, rows_per_task=16, null_safe=True).select("k", "x", "name").collect())
    want = Counter(tuple(r) for r in left.join(right_with_null, left["k"].eqNullSafe(right_with_null["k"])).select(left["k"], "x", "name").collect())
    assert got == want and (None, 2, "none") in got


def test_neighbours_over_range_buckets_when_one_instant_holds_most_rows(spark):
    from pricewright.operators.skew import with_range_buckets

    base = dt.datetime(2021, 1, 1)
    # one key, and most rows of it at the very same instant, told apart by a second column
    rows = [(1, base, i, i) for i in range(400)] + [(1, base + dt.timedelta(hours=i), -i, i) for i in range(1, 30)]
    rows += [(2, base, 0, 7)]
    df = spark.createDataFrame(rows, "k long, t timestamp, s int, v int")
    order = [F.col("t"), F.col("s")]
    ranged = with_range_buckets(df, "k", order, parts=8)
    assert ranged.select("_rb").distinct().count() > 4
    got = ordered_neighbours(ranged, "k", order, F.col("_rb"), ["v"]).select(
        "k", "t", "s", F.col("_prev.v").alias("pv"), F.col("_next.v").alias("nv")
    )
    ordered = sorted(rows)
    expected = []
    for idx, (k, t, s, v) in enumerate(ordered):
        prev = ordered[idx - 1] if idx > 0 and ordered[idx - 1][0] == k else None
        nxt = ordered[idx + 1] if idx + 1 < len(ordered) and ordered[idx + 1][0] == k else None
        expected.append((k, t, s, prev[3] if prev else None, nxt[3] if nxt else None))
    assert sorted(tuple(r) for r in got.collect()) == sorted(expected)



@settings(max_examples=6, deadline=None)
@given(
    st.lists(
        st.tuples(st.sampled_from([1, 2, 3, None]), st.integers(0, 50), st.integers(0, 3), st.integers(-5, 5)),
        min_size=1,
        max_size=60,
        unique_by=lambda r: (r[0], r[1], r[2]),
    ),
    st.sampled_from(["time", "range"]),
)
def test_neighbours_match_brute_force_on_random_rows(spark, rows, bucketing):
    from pricewright.operators.skew import with_range_buckets

    base = dt.datetime(2022, 1, 1)
    data = [(k, base + dt.timedelta(minutes=17 * m), s, v) for k, m, s, v in rows]
    df = spark.createDataFrame(data, "k long, t timestamp, s int, v int")
    order = [F.col("t"), F.col("s")]
    if bucketing == "range":
        df = with_range_buckets(df, "k", order, parts=4)
        bucket = F.col("_rb")
    else:
        bucket = F.date_trunc("hour", "t")
    got = ordered_neighbours(df, "k", order, bucket, ["v"]).select(
        "k", "t", "s", F.col("_prev.v").alias("pv"), F.col("_next.v").alias("nv")
    )
    ordered = sorted(data, key=lambda r: (r[0] is not None, r[0] or 0, r[1], r[2]))
    expected = []
    for i, (k, t, s, v) in enumerate(ordered):
        prev = ordered[i - 1] if i > 0 and ordered[i - 1][0] == k else None
        nxt = ordered[i + 1] if i + 1 < len(ordered) and ordered[i + 1][0] == k else None
        expected.append((k, t, s, prev[3] if prev else None, nxt[3] if nxt else None))
    assert sorted((tuple(r) for r in got.collect()), key=str) == sorted(expected, key=str)


@settings(max_examples=10, deadline=None)
@given(st.lists(st.integers(0, 40), min_size=1, max_size=8), st.integers(1, 7))
def test_replicate_matches_counts(spark, counts, chunk):
    df = spark.createDataFrame([(i, n) for i, n in enumerate(counts)], "k int, n long")
    got = Counter(r.k for r in replicate(df, "n", chunk=chunk).collect())
    assert got == Counter({i: n for i, n in enumerate(counts) if n > 0})
