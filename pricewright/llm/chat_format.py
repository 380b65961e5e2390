"""Chat formatting with Spark expressions only.

A conversation becomes one string. Adjacent turns of the same role form one
block: ``<s>role``, a line feed, the texts with ``<t>`` between them, ``</s>``.
Control strings inside a role or a text are escaped by one backslash after
their first character, in front of any that are there already; taking one
away restores the text exactly. A loss mask marks the assistant's texts.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OPEN, NEXT, CLOSE = "<s>", "<t>", "</s>"
# Turns whose places are worked out together.
PART_TURNS = 128
# What a text in UTF-32 may begin with; without it, a text's own first character could be taken for it.
BYTE_ORDER = b"\x00\x00\xfe\xff"
# the template's own strings, and the instruction marks that other chat templates use
CONTROL = r"([<\[])(\\*)(/?[st]>|/?INST\]|<SYS>>|</SYS>>)"
ESCAPED = r"([<\[])\\(\\*)(/?[st]>|/?INST\]|<SYS>>|</SYS>>)"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, CONTROL, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, ESCAPED, "$1$2$3")


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, even where ``use`` needs it for each element of an array."""
    return F.transform(F.array(value), use)[0]


def text_spans(sizes: Column) -> Column:
    """(start, length, role) of each text, from the sizes of what stands before it and of itself.

    An array that grows by one is copied each time. So spans are collected in
    parts of bounded size, each starting where the parts before it end.
    """
    size = lambda p: p.before + p.text
    total = lambda numbers: F.aggregate(numbers, F.lit(0).cast("long"), lambda done, n: done + n)

    def spans(part: Column, start: Column) -> Column:
        nothing = F.struct(start.alias("at"), F.array().cast("array<struct<start:bigint,length:bigint,role:string>>").alias("spans"))
        added = lambda at, p: F.array(F.struct((at + p.before).alias("start"), p.text.cast("long").alias("length"), p.role.alias("role")))
        grow = lambda done, p: F.struct((done.at + size(p)).alias("at"), F.concat(done.spans, added(done.at, p)).alias("spans"))
        return F.aggregate(part, nothing, grow, lambda done: done.spans)

    def joined(parts: Column) -> Column:
        sums = F.transform(parts, lambda part: total(F.transform(part, lambda p: size(p).cast("long"))))
        return bound(sums, lambda s: F.flatten(F.transform(parts, lambda part, i: spans(part, total(F.slice(s, F.lit(1), i))))))

    firsts = F.sequence(F.lit(1), F.size(sizes), F.lit(PART_TURNS))
    return bound(F.transform(firsts, lambda first: F.slice(sizes, first, F.lit(PART_TURNS))), joined)


def format_conversations(turns: DataFrame, learned_role: str = "assistant") -> DataFrame:
    """(conv_id, formatted, loss_spans) of each conversation of (conv_id, turn, role, text).

    ``loss_spans`` holds (start, length) in characters of each text of the
    learned role. Turns go by their number, those without one first; equal
    numbers go by role, then text, so repeated rows stay and reruns agree.
    Null roles and texts are empty; a line feed in a role becomes a space. Turns without a conv_id form one
    conversation. A conversation is one row, so its turns meet in one task.
    """
    row = F.struct(
        F.col("turn"),
        F.translate(F.coalesce("role", F.lit("")), "\n", " ").alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
    )
    ordered = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(row)).alias("turns"))
    # one piece per turn: what stands before its text, the text, and its role
    before = lambda t, i: F.when(i == 0, F.concat(F.lit(OPEN), escape(t.role), F.lit("\n"))).when(
        F.col("turns")[F.greatest(i - 1, F.lit(0))].role == t.role, F.lit(NEXT)
    ).otherwise(F.concat(F.lit(CLOSE + OPEN), escape(t.role), F.lit("\n")))
    pieces = ordered.withColumn(
        "pieces", F.transform("turns", lambda t, i: F.struct(before(t, i).alias("before"), escape(t.text).alias("text"), t.role.alias("role")))
    )
    sizes = F.transform("pieces", lambda p: F.struct(F.char_length(p.before).alias("before"), F.char_length(p.text).alias("text"), p.role.alias("role")))
    placed = bound(sizes, text_spans)
    learned = F.transform(F.filter(placed, lambda s: s.role == learned_role), lambda s: F.struct(s.start, s.length))
    return pieces.select(
        "conv_id",
        F.concat(F.array_join(F.transform("pieces", lambda p: F.concat(p.before, p.text)), ""), F.lit(CLOSE)).alias("formatted"),
        learned.alias("loss_spans"),
    )


def read_conversations(formatted: DataFrame) -> DataFrame:
    """(conv_id, turns, loss_texts) read back from the formatted strings and their loss spans.

    ``turns`` holds (role, text) of every turn before merging, in order.
    """
    blocks = F.split(F.expr(f"substring(formatted, {len(OPEN) + 1}, char_length(formatted) - {len(OPEN + CLOSE)})"), CLOSE + OPEN)
    head = lambda b: F.substring_index(b, "\n", 1)
    texts = lambda b: F.split(F.substr(b, F.char_length(head(b)) + 2), NEXT)
    read = lambda b: F.transform(texts(b), lambda t: F.struct(unescape(head(b)).alias("role"), unescape(t).alias("text")))
    # four bytes per character: a span is cut out without counting characters from the start
    cut = lambda wide, s: F.substr(wide, (4 * s.start + 1).cast("int"), (4 * s.length).cast("int"))
    text = lambda wide, s: F.decode(F.concat(F.lit(BYTE_ORDER), cut(wide, s)), "UTF-32")
    masked = bound(F.encode("formatted", "UTF-32"), lambda wide: F.transform("loss_spans", lambda s: unescape(text(wide, s))))
    return formatted.select("conv_id", "formatted", F.flatten(F.transform(blocks, read)).alias("turns"), masked.alias("loss_texts"))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format every conversation, read it back, and report counts and digests of what was read.

    conv_id, n_turns, the digest of all roles and texts, length and digest of
    the text under the loss mask, and the length of the formatted string.
    """
    read = read_conversations(format_conversations(turns))
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n"))), "")
    learned = F.array_join("loss_texts", "")
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(lines.cast("binary"), 256).alias("turns_sha256"),
        F.char_length(learned).cast("long").alias("loss_chars"),
        F.sha2(learned.cast("binary"), 256).alias("loss_sha256"),
        F.char_length("formatted").cast("long").alias("formatted_chars"),
    )
