"""Mixing sources to target weights by systematic sampling.

Each source gets a target share of all words. A document's expected number of
copies is its source's target over its source's size. Within a source, these
expectations are summed along a fixed order, one random offset is added, and a
document is taken once for each whole number its stretch of the sum crosses.

The order runs from long to short documents, so the copies taken are spread
evenly over all lengths and the words taken stay close to the target. Places
in that order come from counts per (source, size class, hash bucket): no task
holds a whole source, however large.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricewright.llm.work_tables import WorkTables

WORD = r"[^\x20\x09-\x0D]+"
MOST_REPEATS = 3
# Documents whose lengths differ by less than 5% share a size class; each class is dealt over so many buckets.
CLASSES_PER_DOUBLING = 16
BUCKETS = 64
# Documents with more than this share of their source's target are drawn before the others.
LONG_SHARE = 0.01


def word_count(text: Column | str) -> Column:
    """Number of words of a text; 0 if it is null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def cycling_weights(cycle: tuple[float, ...] = (1.0, 2.0, 3.0)) -> Column:
    """Weights in turn over the sources by code point, a null source last."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    return F.element_at(F.array(*map(F.lit, cycle)), (place - 1) % len(cycle) + 1)


def source_targets(sizes: DataFrame, weight: Column, most_repeats: float = MOST_REPEATS) -> DataFrame:
    """(source, source_size, target) of each source of a table with columns source and size.

    Targets share the total size by weight, but none exceeds ``most_repeats``
    times its source's size; what is left over is shared by weight among the
    others. Sources enter in the order in which their limit is reached, so the
    level at which the total is spent follows from running sums. There is one
    row per source here, whatever the number of documents.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size")).withColumn("weight", weight)
    limit = most_repeats * F.col("source_size")
    order = Window.orderBy(limit / F.col("weight"), F.col("source"))
    before, rest = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    total = F.sum("source_size").over(Window.partitionBy())
    # what one unit of weight gets if the sources before this one are at their limit
    level = (total - F.coalesce(F.sum(limit).over(before), F.lit(0.0))) / F.sum("weight").over(rest)
    # rises while the sources before are rightly at their limit and falls after that
    common = F.max("level").over(Window.partitionBy())
    return sources.withColumn("level", level).select("source", "source_size", F.least(limit, common * F.col("weight")).alias("target"))


def mix_sources(docs: DataFrame, weight: Column | None = None, seed: int = 0, most_repeats: int = MOST_REPEATS) -> DataFrame:
    """(doc_id, source, size, source_size, target, copies) of each document.

    ``weight`` gives each source's weight, from its column ``source``; by
    default 1, 2 and 3 in turn. A null source is a source of its own. Empty
    documents count no words and follow their source's rate. The same table
    and seed give the same mix. Equal rows may get different copies.
    """
    tables = WorkTables(docs.sparkSession, "source-mix")
    size = word_count("text")
    klass = F.ceil(F.log2(F.col("size") + 1) * CLASSES_PER_DOUBLING).cast("int")
    draw = F.xxhash64(F.lit(seed), "doc_id", "source")
    sized = docs.select("doc_id", "source", size.alias("size")).withColumns({"klass": klass, "draw": draw})
    sized = tables.write("sizes", sized.withColumn("bucket", F.pmod("draw", F.lit(BUCKETS)).cast("int")))
    targets = source_targets(sized, cycling_weights() if weight is None else weight, most_repeats)
    cell = ["source", "klass", "bucket"]
    order = Window.partitionBy("source").orderBy(F.desc("klass"), "bucket").rowsBetween(Window.unboundedPreceding, -1)
    cells = sized.groupBy(cell).agg(F.count("*").alias("n")).withColumn("before", F.coalesce(F.sum("n").over(order), F.lit(0)))
    cells = cells.join(targets.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of")))
    cells = cells.select(*[F.col(c).alias(f"cell_{c}") for c in cell], "before", "source_size", "target")
    placed = sized.withColumn("place", F.row_number().over(Window.partitionBy(cell).orderBy(F.desc("size"), "draw", "doc_id")))
    same = [F.col(c).eqNullSafe(F.col(f"cell_{c}")) for c in cell]
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    placed = placed.join(cells, same[0] & same[1] & same[2]).withColumns({"rate": rate, "place": F.col("before") + F.col("place")})
    placed = tables.write("places", placed.select("doc_id", "source", "size", "source_size", "target", "rate", "place"))
    offset = F.pmod(F.xxhash64(F.lit(seed), F.lit("offset"), "source"), F.lit(1 << 30)) / F.lit(float(1 << 30))
    crossed = lambda place, rate: F.floor(place * F.col(rate) + offset)
    copies = lambda rate: F.least(crossed(F.col("place"), rate) - crossed(F.col("place") - 1, rate), F.lit(most_repeats)).cast("int")
    # a very long document is taken or not, as a whole: the others make up for what it adds or lacks
    long = F.col("size") > LONG_SHARE * F.col("target")
    sums = placed.groupBy("source", "target").agg(
        F.coalesce(F.sum(F.when(long, F.col("size") * copies("rate"))), F.lit(0)).alias("taken_long"),
        F.coalesce(F.sum(F.when(~long, F.col("size"))), F.lit(0)).alias("others"),
    )
    others_rate = F.when(F.col("others") > 0, F.greatest(F.col("target") - F.col("taken_long"), F.lit(0)) / F.col("others")).otherwise(F.lit(0.0))
    rates = sums.select(F.col("source").alias("rate_of"), F.least(others_rate, F.lit(float(most_repeats))).alias("others_rate"))
    mixed = placed.join(rates, F.col("source").eqNullSafe(F.col("rate_of")))
    return mixed.select("doc_id", "source", "size", "source_size", "target", F.when(long, copies("rate")).otherwise(copies("others_rate")).alias("copies"))


def mix_documents(docs: DataFrame, weight: Column | None = None, seed: int = 0) -> DataFrame:
    """The mixed corpus itself: each document as often as the mix takes it."""
    copies = mix_sources(docs, weight, seed).select(F.col("doc_id").alias("taken_id"), F.col("source").alias("taken_source"), "copies")
    # rows repeating a doc_id share the copies drawn for the first of them
    copies = copies.groupBy("taken_id", "taken_source").agg(F.max("copies").alias("taken copies"))
    rows = docs.select(F.struct("*").alias("document"))  # other columns of the documents may have any name
    taken = rows.join(copies, F.col("document.doc_id").eqNullSafe(F.col("taken_id")) & F.col("document.source").eqNullSafe(F.col("taken_source")))
    return taken.where("`taken copies` > 0").withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("taken copies")))).select("document.*")
