"""Quality rules: base rules on counts of a text, then boosted trees over its statistics."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricewright.llm.boosted_trees import TreeModel, fit_trees
from pricewright.llm.labelled_rows import labelled_sample
from pricewright.llm.word_arrays import IS_SPACE, SpanHasher, TextBlock, find_words, mixed, run_hashes, text_blocks

MAX_TRAINING_ROWS = 20_000
REPEAT_WINDOW = 8
LEAST_WORDS, MOST_REPEATED_PERCENT = 20, 30
KEEP_FROM = 0.5

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
# Share of a text's words, lines or characters, and whether a higher one may only lower the verdict.
FEATURES = {
    "words": 0, "mean_word_chars": 0, "symbols_per_word": -1, "duplicate_lines_per_line": -1, "repeated_word_share": -1,
    "capitals_per_char": -1, "digits_per_char": 0, "exclamations_per_word": -1, "same_word_again_share": -1,
    "full_stops_per_word": 0, "words_per_line": 0, "distinct_word_share": 0,
}

SYMBOLS = np.isin(np.arange(256), [ord(c) for c in "#*$%&|<>"])
CAPITALS = (np.arange(256) >= 65) & (np.arange(256) < 91)
DIGITS = (np.arange(256) >= 48) & (np.arange(256) < 58)


def per_text(marks: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """How many of the marked positions lie in each text."""
    sums = np.concatenate([[0], np.cumsum(marks, dtype=np.int64)])
    return sums[bounds[1:]] - sums[bounds[:-1]]


def seen_before(keys: np.ndarray) -> np.ndarray:
    """Marks each key that an earlier position holds too."""
    again = np.ones(len(keys), bool)
    again[np.unique(keys, return_index=True)[1]] = False
    return again


def text_statistics(block: TextBlock) -> tuple[np.ndarray, np.ndarray]:
    """Counts (columns of COUNTS) and statistics (columns of FEATURES) of each text."""
    data, bounds, n = block.data, block.bounds, block.size
    words, hashes = find_words(block), SpanHasher(data)
    n_words = words.counts()
    character = (data & 0xC0) != 0x80  # first byte of each character
    word_chars, chars = per_text(character & ~IS_SPACE[data], bounds), per_text(character, bounds)
    # lines, each with the number of its text mixed in, so that equal keys mean one text
    breaks = np.flatnonzero(data == 10)
    starts = np.union1d(bounds[:-1][np.diff(bounds) > 0], breaks + 1)
    starts = starts[starts < len(data)]
    text = np.searchsorted(bounds, starts, "right") - 1
    ends = np.minimum(np.append(starts[1:], len(data)), bounds[text + 1])
    ends = ends - ((data[ends - 1] == 10) & (ends > starts))
    filled = np.searchsorted(words.start, ends) > np.searchsorted(words.start, starts)
    starts, ends, text = starts[filled], ends[filled], text[filled]
    lines = np.bincount(text, minlength=n)
    dup_lines = np.bincount(text[seen_before(hashes(starts, ends) ^ mixed(text.astype(np.uint64) + np.uint64(1)))], minlength=n)
    # windows of words that stand in the text twice
    each = hashes(words.start, words.end)
    own = each ^ mixed(words.text.astype(np.uint64) + np.uint64(1))
    whole = words.text[REPEAT_WINDOW - 1 :] == words.text[: len(each) - REPEAT_WINDOW + 1] if len(each) >= REPEAT_WINDOW else np.zeros(0, bool)
    places = np.flatnonzero(whole)
    _, group, count = np.unique(run_hashes(own, REPEAT_WINDOW)[places], return_inverse=True, return_counts=True)
    places = places[count[group] > 1]
    cover = np.zeros(len(each) + 1, np.int64)
    np.add.at(cover, places, 1)
    np.add.at(cover, places + REPEAT_WINDOW, -1)
    repeated = per_text(np.cumsum(cover[:-1]) > 0, words.bounds)
    symbols = per_text(SYMBOLS[data], bounds)
    same = np.zeros(len(each), bool)
    same[1:] = own[1:] == own[:-1]
    by_word, by_char, by_line = np.maximum(n_words, 1), np.maximum(chars, 1), np.maximum(lines, 1)
    statistics = [
        n_words, word_chars / by_word, symbols / by_word, dup_lines / by_line, repeated / by_word,
        per_text(CAPITALS[data], bounds) / by_char, per_text(DIGITS[data], bounds) / by_char, per_text(data == 33, bounds) / by_word,
        per_text(same, words.bounds) / by_word, per_text(data == 46, bounds) / by_word, n_words / by_line,
        per_text(~seen_before(own), words.bounds) / by_word,
    ]
    return np.stack([n_words, word_chars, symbols, dup_lines, repeated], 1), np.stack(statistics, 1).astype(float)


def training_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        statistics = [text_statistics(block)[1] for block in text_blocks(batch.column("text"))]
        if statistics:
            columns = [pa.array(column) for column in np.vstack(statistics).T]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns, batch.column("label")], names=["doc_id", *FEATURES, "label"])


def judge_batches(model: TreeModel, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in text_blocks(batch.column("text")):
            counts, statistics = text_statistics(block)
            columns = [batch.column("doc_id")[block.first : block.first + block.size], *map(pa.array, counts.T), pa.array(model.scores(statistics))]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", *COUNTS, "score"])


def judge_quality(docs: DataFrame, labels: DataFrame, max_training_rows: int = MAX_TRAINING_ROWS) -> DataFrame:
    """Counts, base rules and verdict of each document.

    A text fails the base rules with fewer than 20 words, or if over 30% of
    its words lie in runs of 8 that it repeats. The others are kept if the
    trees give them at least even odds; without labels they all are. The trees
    are fitted on a bounded sample of labelled rows. A null text has no words.
    """
    sample = labelled_sample(docs, labels, "quality", max_training_rows)
    types = ", ".join(f"{name} double" for name in FEATURES)
    rows = sample.mapInArrow(training_rows, f"doc_id bigint, {types}, label int").toPandas().sort_values(["doc_id", *FEATURES])
    model = fit_trees(rows[list(FEATURES)].to_numpy(float), rows["label"].to_numpy(float), np.array(list(FEATURES.values())))
    judged = docs.select("doc_id", "text").mapInArrow(partial(judge_batches, model), f"doc_id bigint, {', '.join(f'{c} bigint' for c in COUNTS)}, score double")
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words"))
    return judged.withColumn("base_failed", failed).withColumn("kept", ~failed & (F.col("score") >= KEEP_FROM))
