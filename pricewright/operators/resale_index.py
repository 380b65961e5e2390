"""A house-price index from repeat sales: only sales of the same house are compared.

Pairs of consecutive sales are added up per pair of years, which leaves at
most one row for each two years, however many houses there are. The index
levels are the least-squares solution over that small table.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

INDEX = "year int, resales bigint, price_index double"


def resales_by_year(sales: DataFrame) -> DataFrame:
    """(earlier, later, pairs, growth): consecutive sales of a house in different years, with the sum of their log price ratios.

    Sales of a house on one day count as one, at their mean price, so a house
    has no more rows to put in order than there are days.
    """
    daily = sales.groupBy("id", "sale_date").agg(F.avg("price").alias("price"))
    after = Window.partitionBy("id").orderBy("sale_date")
    pairs = daily.select(
        F.year("sale_date").alias("earlier"),
        F.year(F.lead("sale_date").over(after)).alias("later"),
        F.ln(F.lead("price").over(after) / F.col("price")).alias("growth"),
    )
    pairs = pairs.where(F.col("earlier") < F.col("later"))
    return pairs.groupBy("earlier", "later").agg(F.count("*").alias("pairs"), F.sum("growth").alias("growth"))


def index_levels(pairs: Iterable[tuple[int, int, int, float]]) -> list[tuple[int, int, float | None]]:
    """(year, resales, index) of each year in some pairs; the earliest year has 100.

    A year that no chain of pairs links to the earliest has no index.
    """
    pairs = list(pairs)
    years = sorted({year for earlier, later, *_ in pairs for year in (earlier, later)})
    place = {year: i for i, year in enumerate(years)}
    resales = dict.fromkeys(years, 0)
    links, growth = np.zeros((len(years), len(years))), np.zeros(len(years))
    for earlier, later, count, total in pairs:
        a, b = place[earlier], place[later]
        resales[earlier] += count
        resales[later] += count
        links[[a, b], [b, a]] -= count
        links[[a, b], [a, b]] += count
        growth[b] += total
        growth[a] -= total
    linked = set(years[:1])
    while more := {b for a, b in ((p, q) for e, l, *_ in pairs for p, q in ((e, l), (l, e))) if a in linked} - linked:
        linked |= more
    free = [place[year] for year in years[1:] if year in linked]
    levels = dict(zip(years[:1], [0.0])) | dict(zip((years[i] for i in free), np.linalg.solve(links[np.ix_(free, free)], growth[free]).tolist()))
    return [(year, resales[year], 100 * float(np.exp(levels[year])) if year in levels else None) for year in years]


def repeat_sales_index(sales: DataFrame) -> DataFrame:
    """The price index of prepared sales: one row per year with a resale."""
    pairs = resales_by_year(sales).collect()  # at most one row for each two years
    return sales.sparkSession.createDataFrame(index_levels(map(tuple, pairs)), INDEX)
