"""Exact duplicates by distributed most-significant-first radix partitioning.

A text is read as its byte length followed by its bytes. Documents are split
by successive pieces of that string: each round groups the documents still
undecided by (group so far, next piece). A group of one is unique and leaves;
a group whose texts have ended holds equal texts. Equality is decided by the
bytes themselves, never by a digest.

Pieces grow from round to round, so a text of n bytes takes O(log n) rounds.
Groups are counted with map-side aggregation before anything is joined, and
only documents in groups of two or more take their text into later rounds.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricewright.llm.work_tables import WorkTables

FIRST_PIECE = 32
PIECE_GROWTH = 16
DIGEST = "text digest of the copies"


def text_bytes():
    return F.coalesce("text", F.lit("")).cast("binary")


def text_digest():
    return F.sha2(text_bytes(), 256).alias("text_sha256")


def duplicate_groups(docs: DataFrame, first_piece: int = FIRST_PIECE, growth: int = PIECE_GROWTH) -> DataFrame:
    """(doc_id, text_sha256, keep_id, group_size) of each row whose text another row has too.

    ``keep_id`` is the largest doc_id of the group. A null text is an empty
    text. Rows without a doc_id are left out: nothing could refer to them.
    The digest only tells apart rows that repeat a doc_id with another text.
    """
    tables = WorkTables(docs.sparkSession, "exact-duplicates")
    rest = docs.where("doc_id is not null").select("doc_id", text_digest(), text_bytes().alias("rest"))
    rest = rest.withColumn("group", F.octet_length("rest").cast("long"))
    found, length, round_ = [], first_piece, 0
    while True:
        piece, ended = F.substring("rest", 1, length), F.octet_length("rest") <= length
        counted = rest.groupBy(F.col("group").alias("of"), piece.alias("shared")).agg(F.count("*").alias("group_size"), F.max("doc_id").alias("keep_id"))
        # stored first, so that a group keeps its number if a task runs again
        groups = tables.write(f"groups{round_}", counted.where("group_size > 1").withColumn("next", F.monotonically_increasing_id()))
        tail = F.when(ended, F.lit(None)).otherwise(F.expr(f"substring(rest, {length + 1})"))
        # both sides grow with the corpus, so they are always merged by key
        step = rest.join(groups.hint("merge"), (F.col("group") == F.col("of")) & (piece == F.col("shared")))
        step = tables.write(f"round{round_}", step.select("doc_id", "text_sha256", "keep_id", "group_size", tail.alias("rest"), F.col("next").alias("group")))
        tables.drop(f"groups{round_}")
        found.append(step.where("rest is null").select("doc_id", "text_sha256", "keep_id", "group_size"))
        rest = step.where("rest is not null").select("doc_id", "text_sha256", "rest", "group")
        if rest.isEmpty():
            return reduce(DataFrame.unionByName, found)
        length, round_ = length * growth, round_ + 1


def mark_duplicates(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, keep_id, group_size, kept and the SHA-256 of the text.

    Rows repeating both doc_id and text are copies as well: one of them is kept.
    A row without a doc_id is kept, with a null keep_id and a group of its own.
    """
    texts = docs.select("doc_id", text_digest())
    groups = duplicate_groups(docs).distinct()
    repeat = F.row_number().over(Window.partitionBy("doc_id", "text_sha256").orderBy("keep_id"))
    return texts.join(groups, ["doc_id", "text_sha256"], "left").select(
        "doc_id",
        F.coalesce("keep_id", "doc_id").alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        (F.col("doc_id").isNull() | F.col("keep_id").isNull() | ((F.col("doc_id") == F.col("keep_id")) & (repeat == 1))).alias("kept"),
        "text_sha256",
    )


def drop_duplicates(docs: DataFrame) -> DataFrame:
    """The documents without exact copies: of equal texts, one row with the largest doc_id stays."""
    groups = duplicate_groups(docs)
    keyed = docs.withColumn(DIGEST, text_digest())
    named = lambda df: df.select(F.col("doc_id"), F.col("text_sha256").alias(DIGEST)).distinct()
    others = keyed.join(named(groups), ["doc_id", DIGEST], "left_anti")
    kept = keyed.join(named(groups.where("doc_id = keep_id")), ["doc_id", DIGEST], "left_semi").dropDuplicates(["doc_id", DIGEST])
    return others.unionByName(kept).select(docs.columns)
