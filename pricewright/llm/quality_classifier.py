"""Text quality from random-indexing word vectors and a small neural network.

Random indexing gives each word a fixed sparse random vector; the vector of a
word is the sum of those of the words around it in the training texts. Words
are read twice: as written, and by their shape (case, digits, symbols, length,
repetition), which also places words never seen in training. A document is
the mean over its words. A two-layer network turns that into a probability,
whose temperature is set on rows kept out of the fit.

The network and the vectors are fitted on a bounded sample of labelled rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricewright.llm.labelled_rows import is_held_out, labelled_sample
from pricewright.llm.word_arrays import IS_SPACE, SpanHasher, TextBlock, find_words, text_blocks
from pricewright.llm.work_tables import WorkTables

MAX_TRAINING_ROWS = 8000
WORD_SLOTS, SHAPES, DIMENSIONS, NONZERO, WINDOW = 1 << 15, 1 << 11, 32, 4, 2
HIDDEN, EPOCHS, BATCH_ROWS, STEP, DECAY = 32, 60, 128, 3e-3, 1e-4

_BYTES = np.arange(256)
UPPER = (_BYTES >= 65) & (_BYTES < 91)
DIGIT = (_BYTES >= 48) & (_BYTES < 58)
LETTER = UPPER | ((_BYTES >= 97) & (_BYTES < 123)) | (_BYTES >= 128)
SYMBOL = ~(LETTER | DIGIT | IS_SPACE) & ~np.isin(_BYTES, [ord(c) for c in ".,;:'\"()-"])


def word_codes(block: TextBlock) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Slot and shape of each word, and the first word of each text."""
    words = find_words(block)
    slots = (SpanHasher(block.data)(words.start, words.end) % np.uint64(WORD_SLOTS)).astype(np.int32)
    length = words.end - words.start

    def share(kind: np.ndarray) -> np.ndarray:
        """0: none of the word's bytes, 1: some, 2: half or more."""
        sums = np.concatenate([[0], np.cumsum(kind[block.data])])
        found = sums[words.end] - sums[words.start]
        return (found > 0).astype(np.int32) + (2 * found >= length)

    again = np.zeros(len(slots), np.int32)
    again[1:] = (slots[1:] == slots[:-1]) & (words.text[1:] == words.text[:-1])
    size = np.minimum(np.log2(length + 1).astype(np.int32), 7)
    shape = (((share(UPPER) * 3 + share(DIGIT)) * 3 + share(SYMBOL)) * 3 + share(LETTER)) * 8 + size
    return slots, shape * 2 + again, words.bounds


def index_vectors(size: int, seed: int) -> np.ndarray:
    """A sparse vector of ones and minus ones for each of ``size`` slots."""
    draws = np.random.default_rng(seed)
    vectors = np.zeros((size, DIMENSIONS), np.float32)
    for _ in range(NONZERO):
        vectors[np.arange(size), draws.integers(0, DIMENSIONS, size)] += draws.choice([-1.0, 1.0], size)
    return vectors


def add_contexts(sums: np.ndarray, index: np.ndarray, codes: np.ndarray, bounds: np.ndarray) -> None:
    text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    for step in range(1, WINDOW + 1):
        near = text[step:] == text[:-step]
        left, right = codes[:-step][near], codes[step:][near]
        np.add.at(sums, left, index[right])
        np.add.at(sums, right, index[left])


def unit_rows(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-6)


def pooled(vectors: np.ndarray, codes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Mean vector of each text's words; zero for a text without words."""
    out = np.zeros((len(bounds) - 1, vectors.shape[1]), np.float32)
    counts = np.diff(bounds)
    filled = counts > 0
    if filled.any():
        out[filled] = np.add.reduceat(vectors[codes], bounds[:-1][filled], axis=0) / counts[filled, None]
    return out


@dataclass
class QualityModel:
    words: np.ndarray
    shapes: np.ndarray
    centre: np.ndarray
    scale: np.ndarray
    layers: list[np.ndarray]  # weights and biases of the two layers
    temperature: float = 1.0

    def features(self, slots: np.ndarray, shapes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        length = np.log1p(np.diff(bounds))[:, None].astype(np.float32)
        return np.hstack([pooled(self.words, slots, bounds), pooled(self.shapes, shapes, bounds), length])

    def scores(self, features: np.ndarray) -> np.ndarray:
        w1, b1, w2, b2 = self.layers
        hidden = np.maximum((features - self.centre) / self.scale @ w1 + b1, 0)
        return 1 / (1 + np.exp(-np.clip((hidden @ w2 + b2)[:, 0] / self.temperature, -30, 30)))


def fit_layers(x: np.ndarray, y: np.ndarray, seed: int) -> list[np.ndarray]:
    """Weights of the network, by Adam on the log loss."""
    draws = np.random.default_rng(seed)
    layers = [draws.normal(0, (2 / x.shape[1]) ** 0.5, (x.shape[1], HIDDEN)), np.zeros(HIDDEN), draws.normal(0, (1 / HIDDEN) ** 0.5, (HIDDEN, 1)), np.zeros(1)]
    means, squares, steps = [np.zeros_like(p) for p in layers], [np.zeros_like(p) for p in layers], 0
    for _ in range(EPOCHS):
        order = draws.permutation(len(x))
        for at in range(0, len(x), BATCH_ROWS):
            rows, steps = order[at : at + BATCH_ROWS], steps + 1
            hidden = np.maximum(x[rows] @ layers[0] + layers[1], 0)
            error = (1 / (1 + np.exp(-np.clip(hidden @ layers[2] + layers[3], -30, 30))) - y[rows, None]) / len(rows)
            back = (error @ layers[2].T) * (hidden > 0)
            slopes = [x[rows].T @ back + DECAY * layers[0], back.sum(0), hidden.T @ error + DECAY * layers[2], error.sum(0)]
            for p, slope, mean, square in zip(layers, slopes, means, squares):
                mean += 0.1 * (slope - mean)
                square += 0.001 * (slope**2 - square)
                p -= STEP * (mean / (1 - 0.9**steps)) / (np.sqrt(square / (1 - 0.999**steps)) + 1e-8)
    return layers


def text_contexts(seed: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The summed contexts of every word and shape in this task's texts; shapes are numbered after the words."""
    indexes = [index_vectors(size, seed + k) for k, size in enumerate((WORD_SLOTS, SHAPES))]
    sums = [np.zeros_like(index) for index in indexes]
    for batch in batches:
        for block in text_blocks(batch.column("text")):
            codes = word_codes(block)
            for k in (0, 1):
                add_contexts(sums[k], indexes[k], codes[k], codes[2])
    found = np.concatenate(sums)
    used = np.flatnonzero(found.any(axis=1))
    yield pa.RecordBatch.from_arrays([pa.array(used, pa.int32()), pa.array(list(found[used]), pa.list_(pa.float32()))], names=["slot", "context"])


def word_vectors(texts: DataFrame, seed: int) -> list[np.ndarray]:
    """Vectors of all words and of all shapes, from the contexts in some texts.

    The tasks' sums are added up in Spark, so what arrives here has a fixed size, whatever the texts.
    """
    contexts = texts.select("text").mapInArrow(partial(text_contexts, seed), "slot int, context array<float>")
    totals = contexts.groupBy("slot").agg(*[F.sum(F.col("context")[i]).alias(str(i)) for i in range(DIMENSIONS)]).toArrow()
    sums = np.zeros((WORD_SLOTS + SHAPES, DIMENSIONS), np.float32)
    sums[totals["slot"].to_numpy()] = np.column_stack([totals[str(i)].to_numpy() for i in range(DIMENSIONS)])
    # a word keeps a part of its own vector; one not seen in training has nothing else
    parts = (sums[:WORD_SLOTS], WORD_SLOTS), (sums[WORD_SLOTS:], SHAPES)
    return [(unit_rows(of) + unit_rows(index_vectors(size, seed + k))).astype(np.float32) for k, (of, size) in enumerate(parts)]


def text_features(model: QualityModel, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [row for block in text_blocks(batch.column("text")) for row in model.features(*word_codes(block))]
        features = pa.array(found, pa.list_(pa.float32()))
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("label"), features], names=["doc_id", "label", "features"])


def fit_quality(sample: DataFrame, seed: int = 0) -> QualityModel:
    """Fit vectors, network and temperature to (doc_id, text, label); without any rows, every score is 0.5.

    Texts stay in the tasks: only their features, of fixed size, are collected.
    """
    width = 2 * DIMENSIONS + 1
    flat = [np.zeros((width, HIDDEN)), np.zeros(HIDDEN), np.zeros((HIDDEN, 1)), np.zeros(1)]
    model = QualityModel(*word_vectors(sample, seed), np.zeros(width), np.ones(width), flat)
    rows = sample.mapInArrow(partial(text_features, model), "doc_id bigint, label int, features array<float>").toArrow().sort_by("doc_id")
    if not rows.num_rows:
        return model
    labels = rows["label"].to_numpy().astype(float)
    x = rows["features"].combine_chunks().flatten().to_numpy().reshape(len(labels), width)
    model.centre, model.scale = x.mean(0), x.std(0) + 1e-3
    held = np.arange(len(x)) % 5 == 4
    model.layers = fit_layers((x[~held] - model.centre) / model.scale, labels[~held], seed)
    if held.any():
        losses = {}
        for temperature in np.geomspace(0.25, 8, 41):
            model.temperature = float(temperature)
            p = np.clip(model.scores(x[held]), 1e-6, 1 - 1e-6)
            losses[model.temperature] = -np.mean(np.where(labels[held] == 1, np.log(p), np.log(1 - p)))
        model.temperature = min(losses, key=losses.get)
    return model


def score_batches(model: QualityModel, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        scores = [model.scores(model.features(*word_codes(block))) for block in text_blocks(batch.column("text"))]
        found = pa.array(np.concatenate(scores) if scores else np.zeros(0), pa.float64())
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), found], names=["doc_id", "score"])


def score_quality(docs: DataFrame, labels: DataFrame, max_training_rows: int = MAX_TRAINING_ROWS) -> DataFrame:
    """(doc_id, held_out, score) of each document: the probability that its text is of good quality.

    Only the text is scored; a null text is empty. Repeated rows get equal scores.
    """
    tables = WorkTables(docs.sparkSession, "quality-classifier")
    model = fit_quality(tables.write("sample", labelled_sample(docs, labels, "quality", max_training_rows)))
    tables.drop("sample")
    scored = docs.select("doc_id", "text").mapInArrow(partial(score_batches, model), "doc_id bigint, score double")
    return scored.select("doc_id", is_held_out().alias("held_out"), "score")
