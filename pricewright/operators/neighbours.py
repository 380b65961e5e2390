"""Averages over the nearest houses, exact and without comparing each house with each.

Coordinates are whole numbers of 0.0001 degrees, so distances compare exactly.
Square cells of doubling size cover the map. Each place looks around from its
smallest cell that holds enough houses: their distances say how far the search
must go, and only houses within that radius are passed on. Dense and empty
areas thus both compare a house with some dozens of others, however many
houses there are.

To be found in cells of one size, every house must be sent there once. So the
search uses only sizes that many places need; the few other places look through
more cells of a smaller size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricewright.session import stored

HOUSE = ["id", "lat", "long", "sqft_living", "sqft_lot"]
NEIGHBOURS = 15
# Length of a degree of longitude in percent of one of latitude, at the latitude of the houses.
LONGITUDE_PERCENT = 67
# Cells have sides of 2^level steps of 0.0001 degrees; the single cell of the last level holds everything.
LAST_LEVEL = 22
SIZES = ["id", "sqft_living", "sqft_lot"]
CELL = ["level", "cx", "cy"]


def steps(degrees: str) -> Column:
    return F.round(F.round(degrees, 4) * 10_000).cast("long")


def in_cells(places: DataFrame, levels: list[int]) -> DataFrame:
    """Each row once per level, with its cell there."""
    cell = "if(level = {last}, 0L, shiftright({axis}, level))"
    leveled = places.withColumn("level", F.explode(F.array(*map(F.lit, levels)).cast("array<int>")))
    return leveled.withColumns({f"c{axis}": F.expr(cell.format(last=LAST_LEVEL, axis=axis)) for axis in "xy"})


def first_of_each_place(houses: DataFrame, order: list[str], count: int) -> DataFrame:
    """The first houses of each place (x, y) that are enough to find ``count`` of another id, whatever that id is.

    Of one id, no more than ``count`` can be needed. So among twice as many
    there are ``count`` of other ids, if the place has them.
    """
    own = F.row_number().over(Window.partitionBy("x", "y", "id").orderBy(*order))
    all_ = F.row_number().over(Window.partitionBy("x", "y").orderBy(*order))
    return houses.withColumn("place", own).where(F.col("place") <= count).withColumn("place", all_).where(F.col("place") <= 2 * count).drop("place")


def distinct_levels(places: DataFrame) -> list[int]:
    """The levels that cut the map differently: from where one cell holds all places on, only the last counts."""
    found = places.agg(*[f(axis).alias(f"{f.__name__}_{axis}") for axis in "xy" for f in (F.min, F.max)]).first()
    if found["min_x"] is None:
        return [LAST_LEVEL]
    return [level for level in range(LAST_LEVEL) if any(found[f"min_{axis}"] >> level != found[f"max_{axis}"] >> level for axis in "xy")] + [LAST_LEVEL]


def own_cells(offered: DataFrame, places: DataFrame, neighbours: int) -> DataFrame:
    """(x, y, level, cx, cy): the smallest cell around each place that surely holds more than ``neighbours`` ids.

    Each id counts at one of its places only, so that counts just add up.
    """
    once = offered.groupBy("id").agg(F.min(F.struct("x", "y")).alias("at")).groupBy("at.x", "at.y").agg(F.count("*").alias("ids"))
    levels = distinct_levels(places)
    crowded = in_cells(once, levels).groupBy(*CELL).agg(F.sum("ids").alias("ids")).where(F.col("ids") > neighbours)
    # the last level always counts, so that every place has one
    fitting = in_cells(places, levels).join(crowded.hint("merge"), CELL, "left").where(F.col("ids").isNotNull() | (F.col("level") == LAST_LEVEL))
    return fitting.groupBy("x", "y").agg(F.min(F.struct(*CELL)).alias("cell")).select("x", "y", "cell.*")


def with_distance(met: DataFrame, longitude_percent: int) -> DataFrame:
    """Add the squared distance between (x, y) and (other_x, other_y)."""
    east, north = longitude_percent * (F.col("x") - F.col("other_x")), 100 * (F.col("y") - F.col("other_y"))
    return met.withColumn("distance", east * east + north * north)


def with_radius(own: DataFrame, offered: DataFrame, levels: list[int], neighbours: int, longitude_percent: int) -> DataFrame:
    """Add the squared distance within which a place's own cell has enough houses of other ids; NULL if it has too few."""
    others = in_cells(offered.select("x", "y", "id").distinct(), levels).withColumnsRenamed({"x": "other_x", "y": "other_y"})
    met = with_distance(own.join(others.hint("merge"), CELL), longitude_percent)
    # all by cell first: the pairs stay in the task that made them
    nearest = met.groupBy(*CELL, "x", "y", "id").agg(F.min("distance").alias("distance"))
    rank = F.row_number().over(Window.partitionBy(*CELL, "x", "y").orderBy("distance"))
    nearest = nearest.withColumn("rank", rank).where(F.col("rank") <= neighbours + 1)
    enough = F.max(F.when(F.col("rank") == neighbours + 1, F.col("distance")))
    return nearest.groupBy(*CELL, "x", "y").agg(enough.alias("radius"))


def places_by_level(own: DataFrame) -> dict[int, int]:
    return {row["level"]: row["count"] for row in own.groupBy("level").count().collect()}


def levels_to_search(places: dict[int, int], houses: int) -> dict[int, int]:
    """For the places of each level, the level of the cells that they look through.

    A place looks through about four cells, and through four times as many one
    level below. A level is left out while that is less than every house once.
    """
    found, waiting, cells = {}, [], 0
    for level in sorted(range(LAST_LEVEL), reverse=True):
        cells = 4 * (cells + places.get(level, 0))
        waiting += [level] if level in places else []
        if 4 * cells > houses or level == 0:
            found |= dict.fromkeys(waiting, level)
            waiting, cells = [], 0
    return found | ({LAST_LEVEL: LAST_LEVEL} if LAST_LEVEL in places else {})


def cells_to_search(places: DataFrame, levels: dict[int, int], longitude_percent: int) -> DataFrame:
    """(x, y, radius, level, cx, cy): the cells, of the level for the place's own, that reach into its radius."""
    scale = {"x": longitude_percent, "y": 100}
    level = F.coalesce(*[F.when(F.col("level") == own, F.lit(used)) for own, used in levels.items()], F.lit(LAST_LEVEL))
    found, side, near = places.select("x", "y", "radius", level.alias("level")), F.expr("shiftleft(1L, level)"), F.lit(0)
    for axis, weight in scale.items():
        # a step more covers rounding, here and below; a cell too many changes nothing
        reach = F.ceil(F.sqrt("radius") / weight) + 1
        first, last = (F.floor((F.col(axis) + sign * reach) / side) for sign in (-1, 1))
        found = found.withColumn(f"c{axis}", F.explode(F.when(F.col("level") == LAST_LEVEL, F.array(F.lit(0).cast("long"))).otherwise(F.sequence(first, last))))
        at, other = F.col(axis), F.col(f"c{axis}") * side
        near += F.pow(weight * F.greatest(F.lit(0), other - at, at - other - side + 1), F.lit(2))
    return found.where((F.col("level") == LAST_LEVEL) | (near <= F.col("radius") * (1 + 1e-9))).select("x", "y", "radius", *CELL)


def neighbourhood_means(sales: DataFrame, neighbours: int = NEIGHBOURS, longitude_percent: int = LONGITUDE_PERCENT) -> DataFrame:
    """Each distinct house with the mean living area and lot size of the nearest houses with another id.

    Rows with a NULL or NaN in what makes a house are left out. Equal distances
    go to the smaller id, living area and lot. If there are fewer other houses,
    all count; without any, the means are NULL.

    Joins are merge joins throughout: a table with a row per level is many
    times larger than its source, by which Spark would choose to broadcast it.
    """
    known = sales.select(*HOUSE).dropna().distinct()
    houses = stored(known.withColumns({"x": steps("long"), "y": steps("lat")}), "houses")
    offered = stored(first_of_each_place(houses.select("x", "y", *SIZES), SIZES, neighbours), "houses-offered")
    own = stored(own_cells(offered, offered.select("x", "y").distinct(), neighbours), "house-cells")
    places = places_by_level(own)
    levels = levels_to_search(places, offered.count())
    searches = stored(with_radius(own, offered, sorted(places), neighbours, longitude_percent), "house-searches")

    others = in_cells(offered, sorted(set(levels.values()))).withColumnsRenamed({"x": "other_x", "y": "other_y"})
    met = with_distance(cells_to_search(searches, levels, longitude_percent).join(others.hint("merge"), CELL), longitude_percent)
    met = met.where(F.col("radius").isNull() | (F.col("distance") <= F.col("radius"))).select("x", "y", "distance", *SIZES)
    near = first_of_each_place(met.repartition("x", "y"), ["distance", *SIZES], neighbours)
    near = near.groupBy("x", "y").agg(F.array_sort(F.collect_list(F.struct("distance", *SIZES))).alias("near"))

    chosen = F.slice(F.filter("near", lambda other: other["id"] != F.col("id")), 1, neighbours)
    found = houses.join(near.hint("merge"), ["x", "y"]).select(*HOUSE, chosen.alias("chosen"))
    return found.select(*HOUSE, mean("sqft_living").alias("sqft_living15"), mean("sqft_lot").alias("sqft_lot15"))


def mean(size: str) -> Column:
    """The mean of one field of the chosen houses; NULL if there are none."""
    total = F.aggregate(F.col("chosen")[size], F.lit(0).cast("long"), lambda so_far, value: so_far + value)
    return F.when(F.size("chosen") > 0, total.cast("double") / F.size("chosen"))
