"""Neighbourhood means against brute force, on houses made up for the tests."""

import random

from pricewright.operators.neighbours import LAST_LEVEL, distinct_levels, levels_to_search, neighbourhood_means

SALES = "id long, lat double, long double, sqft_living int, sqft_lot int"


def brute_means(houses, count):
    for h in houses:
        others = sorted((10_000 * round((h[1] - o[1]) * 1e4) ** 2 + 67**2 * round((h[2] - o[2]) * 1e4) ** 2, o[0], o[3], o[4]) for o in houses if o[0] != h[0])[:count]
        yield (*h, *(sum(o[k] for o in others) / len(others) if others else None for k in (2, 3)))


def test_crowded_places_lone_houses_and_frequent_ids(spark):
    draws = random.Random(4)
    tower = [(i, 47.5, -122.3, draws.randint(50, 90), 0) for i in range(60)]
    rebuilt = [(7, 47.5 + k % 3 / 1e4, -122.3, 100 + k, k) for k in range(50)]
    town = [(100 + i, round(47.5 + draws.gauss(0, 0.002), 4), round(-122.3 + draws.gauss(0, 0.002), 4), draws.randint(50, 400), i) for i in range(150)]
    lone = [(900, 10.0, 20.0, 80, 1), (901, -33.5, 151.2, 90, 2), (902, 47.9, -122.3, 70, 3)]
    houses = sorted(set(tower + rebuilt + town + lone))
    unknown = [(None, 47.5, -122.3, 1, 1), (5, float("nan"), -122.3, 1, 1), (5, 47.5, -122.3, None, 1)]
    sales = spark.createDataFrame(houses + houses[:20] + unknown, SALES)
    for count in (3, 15):
        assert sorted(map(tuple, neighbourhood_means(sales, count).collect())) == list(brute_means(houses, count))


def test_few_houses(spark):
    one = [(1, 47.5, -122.3, 100, 10), (1, 47.6, -122.3, 120, 10)]
    assert {r[5:] for r in map(tuple, neighbourhood_means(spark.createDataFrame(one, SALES)).collect())} == {(None, None)}
    assert neighbourhood_means(spark.createDataFrame([], SALES)).count() == 0


def test_tables_with_a_row_per_level_are_never_broadcast(spark, tmp_dir):
    houses = [(i, 47.5 + i % 40 / 1e4, -122.3 + i // 40 / 1e4, 100 + i, i) for i in range(400)]
    spark.createDataFrame(houses, SALES).write.parquet(f"{tmp_dir}/houses")
    means = neighbourhood_means(spark.read.parquet(f"{tmp_dir}/houses"))
    assert "Broadcast" not in means._jdf.queryExecution().executedPlan().toString()
    assert means.count() == 400


def test_lone_places_look_through_smaller_cells():
    """Levels that few places need cost more than they save: every house would be sent there."""
    assert levels_to_search({4: 10_000, 5: 8_000, 9: 3, LAST_LEVEL: 1}, 30_000) == {4: 4, 5: 5, 9: 5, LAST_LEVEL: LAST_LEVEL}
    assert levels_to_search({}, 0) == {}


def test_levels_that_hold_all_places_count_once(spark):
    places = spark.createDataFrame([(-1000, 8), (-990, 8), (-994, 9)], "x long, y long")
    assert distinct_levels(places) == [0, 1, 2, 3, 4, 5, LAST_LEVEL]
    assert distinct_levels(places.where("x > 0")) == [LAST_LEVEL]


def test_lone_houses_beside_a_dense_town(spark):
    """Enough houses, made up for the test, that the lone ones search in the small cells of the town."""
    draws = random.Random(7)
    town = [(i, round(47.5 + draws.gauss(0, 0.01), 4), round(-122.3 + draws.gauss(0, 0.01), 4), draws.randint(50, 400), i) for i in range(1200)]
    lone = [(5000 + i, round(47.6 + i / 50, 4), -122.1, 80 + i, i) for i in range(8)]
    houses = sorted(town + lone)
    assert sorted(map(tuple, neighbourhood_means(spark.createDataFrame(houses, SALES)).collect())) == list(brute_means(houses, 15))
