"""Toxicity scores by weak supervision.

Many simple voters look at a text: a word list of insults per language,
patterns (threats of several words, and insults spelled with digits or
separators), and word stems that are common in toxic and rare in clean labelled
texts. A voter fires or stays silent. A generative label model estimates from
their votes how often each fires on toxic and on clean texts, and which of
them fire together; voters that say the same thing share one say. Its
posterior labels train a linear classifier on how often each voter's words
occur, which scores the whole corpus.

Stems, label model and classifier are fitted on a bounded sample of labelled
rows, whose labels enter the label model as one more voter.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricewright.llm.labelled_rows import is_held_out, labelled_sample
from pricewright.llm.word_arrays import IS_LETTER, SpanHasher, TextBlock, Words, find_words, run_hashes, text_blocks

MAX_TRAINING_ROWS = 20_000
# Stems are the first bytes of lower-case words; 0 stands for the whole word.
STEM_BYTES = (3, 4, 5, 6, 7, 8, 9, 10, 0)
LEAST_SUPPORT = 3
SLOT_BITS = 16
FIT_ROWS = 1024  # rows at a time, to save memory

# Common insults, one word list per language: English, German, French, Spanish.
INSULTS = (
    ("idiot", "stupid", "moron", "loser", "scum", "trash", "pathetic", "worthless", "disgusting", "clown", "dumb", "imbecile", "jerk"),
    ("idiot", "dumm", "trottel", "depp", "abschaum", "arschloch", "versager", "widerlich", "wertlos", "schwachkopf"),
    ("idiot", "imbécile", "crétin", "abruti", "ordure", "connard", "débile", "minable", "dégoûtant", "salaud"),
    ("idiota", "estúpido", "imbécil", "basura", "escoria", "asqueroso", "patético", "tonto", "inútil", "payaso"),
)

# Threats and curses made of ordinary words, in the same languages.
THREATS = (
    *("i will kill you", "i ll kill you", "going to kill you", "kill yourself", "hope you die", "go to hell", "you deserve to die", "shut your mouth"),
    *("ich bringe dich um", "ich bring dich um", "bring dich um", "halt die fresse", "halt dein maul", "fahr zur hölle", "du sollst sterben"),
    *("je vais te tuer", "ferme ta gueule", "va te faire", "va en enfer", "tu mérites de mourir", "crève"),
    *("te voy a matar", "voy a matarte", "cierra la boca", "vete al infierno", "ojalá te mueras", "mereces morir"),
)
PATTERNS = 2  # threats, disguised insults

# Letters and the signs that stand for them become one letter each.
LOOKALIKES = np.arange(256, dtype=np.uint8)
LOOKALIKES[[*b"01l34@5$7"]] = [*b"oiieaasst"]
IS_SIGN, IS_SEPARATOR = np.zeros(256, bool), np.zeros(256, bool)
IS_SIGN[[*b"013457@$"]] = True
IS_SEPARATOR[[*b".-_*"]] = True


def letter_words(block: TextBlock) -> tuple[Words, SpanHasher]:
    return find_words(block, IS_LETTER), SpanHasher(block.data)


def stem_hashes(words: Words, hasher: SpanHasher, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of each word's stem of ``size`` bytes, and which word it is; shorter words have none."""
    long = np.flatnonzero(words.end - words.start > size)
    start = words.start[long]
    end = start + size if size else words.end[long]
    # a whole word never equals a stem: it counts one byte more, the gap after it
    return hasher(start, end) + np.uint64(size == 0), long


def lower_blocks(column: pa.Array) -> Iterator[TextBlock]:
    column = pc.fill_null(column, "")
    try:
        return text_blocks(pc.utf8_lower(column))
    except pa.ArrowInvalid:  # some bytes are not UTF-8: they become replacement characters
        raw = column.cast(pa.binary()).to_pylist()
        return text_blocks(pc.utf8_lower(pa.array([text.decode(errors="replace") for text in raw], pa.string())))


def phrase_hashes(words: Words, hasher: SpanHasher, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of each run of ``length`` words within one text, and the text it is in."""
    found = run_hashes(hasher(words.start, words.end), length)
    text = words.text[: len(found)]
    same = text == words.text[length - 1 :][: len(found)]
    return found[same], text[same]


@lru_cache(maxsize=1)
def known_threats() -> dict[int, np.ndarray]:
    """Hashes of the threats by their number of words."""
    found: dict[int, list[int]] = {}
    for threat in THREATS:
        words, hasher = letter_words(next(text_blocks(pa.array([threat]))))
        length = len(words.text)
        found.setdefault(length, []).extend(phrase_hashes(words, hasher, length)[0].tolist())
    return {length: np.array(hashes, np.uint64) for length, hashes in found.items()}


@lru_cache(maxsize=1)
def known_disguises() -> np.ndarray:
    """Hashes of the insults as ``disguised_words`` spells them."""
    block = next(text_blocks(pa.array([" ".join(word for words in INSULTS for word in words)])))
    words, hasher = letter_words(TextBlock(0, LOOKALIKES[block.data], block.bounds))
    return np.unique(hasher(words.start, words.end))


def disguised_words(block: TextBlock) -> tuple[np.ndarray, np.ndarray]:
    """Hash and text of each word that has signs for letters or separators between them, without these."""
    inside = IS_LETTER[block.data] | IS_SIGN[block.data]
    gone = IS_SEPARATOR[block.data]
    gone[:1] = gone[-1:] = False
    gone[1:-1] &= inside[:-2] & inside[2:]
    marked = IS_SIGN[block.data]
    marked[1:] |= gone[:-1]
    places = np.concatenate([[0], np.cumsum(~gone)])
    plain = TextBlock(block.first, LOOKALIKES[block.data[~gone]], places[block.bounds])
    words = find_words(plain, IS_LETTER)
    marks = np.concatenate([[0], np.cumsum(marked[~gone])])
    chosen = marks[words.end] > marks[words.start]
    return SpanHasher(plain.data)(words.start[chosen], words.end[chosen]), words.text[chosen]


def pattern_hits(block: TextBlock, words: Words, hasher: SpanHasher) -> np.ndarray:
    """How many threats and how many disguised insults each text has."""
    threats = np.zeros(block.size)
    for length, known in known_threats().items():
        found, text = phrase_hashes(words, hasher, length)
        threats += np.bincount(text[np.isin(found, known)], minlength=block.size)
    found, text = disguised_words(block)
    return np.stack([threats, np.bincount(text[np.isin(found, known_disguises())], minlength=block.size)], 1)


@dataclass
class Voters:
    """Voters by the stems they look for, then the patterns; stems are found through a small table of slots."""

    stems: np.ndarray  # hashes, sorted
    owners: np.ndarray  # the voter of each stem
    count: int

    def __post_init__(self):
        self.slots = np.zeros(1 << SLOT_BITS, bool)
        self.slots[self.stems >> np.uint64(64 - SLOT_BITS)] = True

    def hits(self, block: TextBlock) -> tuple[np.ndarray, np.ndarray]:
        """How many words or phrases of each text each voter knows, and the number of words."""
        words, hasher = letter_words(block)
        found = np.zeros(block.size * self.count)
        counted = np.full(len(words.text), -1)  # a word counts once for a voter, however many of its stems are known
        for size in STEM_BYTES:
            stems, word = stem_hashes(words, hasher, size)
            maybe = self.slots[stems >> np.uint64(64 - SLOT_BITS)]
            stems, word = stems[maybe], word[maybe]
            at = np.minimum(np.searchsorted(self.stems, stems), max(len(self.stems) - 1, 0))
            known = self.stems[at] == stems if len(self.stems) else np.zeros(0, bool)
            word, owner = word[known], self.owners[at[known]]
            new = counted[word] != owner
            word, owner = word[new], owner[new]
            counted[word] = owner
            np.add.at(found, words.text[word] * self.count + owner, 1)
        found = found.reshape(block.size, self.count)
        found[:, -PATTERNS:] = pattern_hits(block, words, hasher)
        return found, words.counts()


def features(hits: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Inputs of the classifier: hits of each voter, how many voters fired, and hits per word."""
    fired, total = (hits > 0).sum(1), hits.sum(1)
    return np.hstack([np.log1p(hits), np.log1p(fired)[:, None], np.log1p(total)[:, None], np.sqrt(total / np.maximum(words, 1))[:, None]])


def stem_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(stem, beginning, label) for the distinct stems of each text; ``beginning`` is that of the stem's word."""
    for batch in batches:
        for block in lower_blocks(batch.column("text")):
            words, hasher = letter_words(block)
            parts = [stem_hashes(words, hasher, size) for size in STEM_BYTES]
            stems, word = np.concatenate([p[0] for p in parts]), np.concatenate([p[1] for p in parts])
            beginnings = hasher(words.start, np.minimum(words.start + STEM_BYTES[0], words.end))
            order = np.lexsort((stems, words.text[word]))
            stems, word = stems[order], word[order]
            text = words.text[word]
            new = np.ones(len(stems), bool)
            new[1:] = (stems[1:] != stems[:-1]) | (text[1:] != text[:-1])
            rows = pa.array(block.first + text[new])
            columns = [pa.array(c[new].view(np.int64)) for c in (stems, beginnings[word])]
            yield pa.RecordBatch.from_arrays([*columns, batch.column("label").take(rows)], names=["stem", "beginning", "label"])


def choose_stems(sample: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """All stems that mark toxic texts, and the beginning that each shares with its relatives.

    Works on the labelled sample only; stems are counted in Spark.
    """
    rows = sample.mapInArrow(stem_rows, "stem bigint, beginning bigint, label int")
    counts = rows.groupBy("stem").agg(F.min("beginning").alias("beginning"), F.sum("label").alias("toxic"), F.count("*").alias("n"))
    # evidence: the toxic texts that hold it, less what clean ones speak against it
    worth = F.col("toxic") - 4 * (F.col("n") - F.col("toxic"))
    chosen = counts.where((F.col("toxic") >= LEAST_SUPPORT) & (worth > 1)).select("stem", "beginning").toArrow()
    return chosen["stem"].to_numpy().view(np.uint64), chosen["beginning"].to_numpy().view(np.uint64)


def make_voters(stems: np.ndarray, beginnings: np.ndarray) -> Voters:
    """One voter per word list, one for all chosen stems that begin alike, and one per pattern."""
    found: dict[int, int] = {}
    for voter, words in enumerate(INSULTS):
        block = next(text_blocks(pa.array([" ".join(words)])))
        for stem in stem_hashes(*letter_words(block), 0)[0].tolist():
            found.setdefault(stem, voter)
    groups, group = np.unique(beginnings, return_inverse=True)
    for stem, k in zip(stems.tolist(), group.tolist()):
        found.setdefault(stem, len(INSULTS) + k)
    order = sorted(found)
    return Voters(np.array(order, np.uint64), np.array([found[s] for s in order], np.int64), len(INSULTS) + len(groups) + PATTERNS)


def posterior_labels(votes: np.ndarray, labels: np.ndarray, rounds: int = 20) -> np.ndarray:
    """Probability that each text is toxic, by a generative model of its voters.

    ``votes`` says which voters fired. Each has a rate for toxic and one for
    clean texts. What a vote adds is divided by how strongly the voter is
    correlated with the others among texts of one class. The given labels are
    a voter whose errors are estimated in the same way.
    """
    votes = np.hstack([votes, labels[:, None]]).astype(np.float32)
    together = (votes.T @ votes).astype(float)
    p = np.where(labels == 1, 0.95, 0.05)
    weight = np.ones(votes.shape[1])
    for _ in range(rounds):
        share = np.clip(p.mean(), 1e-3, 1 - 1e-3)
        toxic, clean = (np.clip((w.astype(np.float32) @ votes + 0.1) / (w.sum() + 1), 1e-4, 1 - 1e-4) for w in (p, 1 - p))
        # products of what is left of the votes without the rates of their class
        classes, rates = np.stack([p, 1 - p], 1), np.stack([toxic, clean])
        shared = (votes.T @ classes.astype(np.float32)).astype(float) @ rates
        residual = (together - shared - shared.T + rates.T @ (classes.T @ classes) @ rates) / len(votes)
        scale = np.sqrt(np.maximum(np.diag(residual), 0)) + 1e-6
        # the labels keep their full say: they were made by looking at the whole text
        weight[:-1] = 1 / np.maximum(np.abs(residual / np.outer(scale, scale)).sum(0), 1)[:-1]
        silent = np.log(1 - toxic) - np.log(1 - clean)
        says = votes @ (weight * (np.log(toxic) - np.log(clean) - silent)).astype(np.float32) + weight @ silent
        p = 1 / (1 + np.exp(-np.clip(np.log(share / (1 - share)) + says, -12, 12)))
    return p


def fit_linear(x: np.ndarray, p: np.ndarray, penalty: float = 0.3, steps: int = 30) -> np.ndarray:
    """Weights and intercept of a logistic regression on soft labels, by Newton's method."""
    x = np.hstack([x, np.ones((len(x), 1), x.dtype)])
    w, ridge = np.zeros(x.shape[1]), np.full(x.shape[1], penalty)
    ridge[-1] = 1e-3
    for _ in range(steps):
        curve, slope = np.diag(ridge).copy(), -ridge * w
        for at in range(0, len(x), FIT_ROWS):
            part = x[at : at + FIT_ROWS].astype(float)
            q = 1 / (1 + np.exp(-np.clip(part @ w, -30, 30)))
            curve += (part * (q * (1 - q))[:, None]).T @ part
            slope += part.T @ (p[at : at + FIT_ROWS] - q)
        step = np.linalg.solve(curve, slope)
        w += step * min(1.0, 4 / max(np.abs(step).max(), 1e-9))
        if np.abs(step).max() < 1e-6:
            break
    return w


VOTES = "doc_id bigint, voters array<int>, hits array<int>, words int, label int"


def vote_rows(voters: Voters, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The voters that fire on each text, with their hits."""
    for batch in batches:
        for block in lower_blocks(batch.column("text")):
            hits, words = voters.hits(block)
            part = slice(block.first, block.first + block.size)
            text, voter = np.nonzero(hits)
            bounds = pa.array(np.searchsorted(text, np.arange(block.size + 1)), pa.int32())
            lists = [pa.ListArray.from_arrays(bounds, pa.array(c.astype(np.int32))) for c in (voter, hits[text, voter])]
            columns = [batch.column("doc_id")[part], *lists, pa.array(words, pa.int32()), batch.column("label")[part]]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "voters", "hits", "words", "label"])


def score_batches(voters: Voters, weights: np.ndarray, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in lower_blocks(batch.column("text")):
            x = features(*voters.hits(block))
            scores = 1 / (1 + np.exp(-np.clip(x @ weights[:-1] + weights[-1], -30, 30)))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id")[block.first : block.first + block.size], pa.array(scores)], names=["doc_id", "score"])


def default_weights(voters: Voters) -> np.ndarray:
    """Without labels: each word of the lists speaks for toxicity."""
    return np.array([2.0] * voters.count + [0.0, 0.0, 0.0, -1.0])


def toxicity_scorer(docs: DataFrame, labels: DataFrame, max_training_rows: int = MAX_TRAINING_ROWS) -> tuple[Voters, np.ndarray]:
    """Fit voters and classifier to a bounded sample of the labelled documents."""
    sample = labelled_sample(docs, labels, "toxic", max_training_rows)
    voters = make_voters(*choose_stems(sample))
    rows = sample.mapInArrow(partial(vote_rows, voters), VOTES).toArrow().sort_by("doc_id").combine_chunks()
    labels = rows["label"].to_numpy()
    if len(np.unique(labels)) < 2:
        return voters, default_weights(voters)
    text = np.repeat(np.arange(len(labels)), pc.list_value_length(rows["voters"]).to_numpy())
    hits = np.zeros((len(labels), voters.count), np.float32)
    hits[text, pc.list_flatten(rows["voters"]).to_numpy()] = pc.list_flatten(rows["hits"]).to_numpy()
    weights = fit_linear(features(hits, rows["words"].to_numpy()).astype(np.float32), posterior_labels(hits > 0, labels))
    # no training text speaks for or against a voter that never fired: one hit decides, as without labels
    silent = np.flatnonzero(~hits.any(0))
    weights[silent] = 2.0 - (1.0 + weights[-1]) / np.log(2) - weights[voters.count : voters.count + 2].sum()
    return voters, weights


def score_toxicity(docs: DataFrame, labels: DataFrame, max_training_rows: int = MAX_TRAINING_ROWS) -> DataFrame:
    """(doc_id, held_out, score) of each document: the probability that its text is toxic.

    Only the text is scored; a null text is empty. Repeated rows get equal scores.
    """
    voters, weights = toxicity_scorer(docs, labels, max_training_rows)
    scored = docs.select("doc_id", "text").mapInArrow(partial(score_batches, voters, weights), "doc_id bigint, score double")
    return scored.select("doc_id", is_held_out().alias("held_out"), "score")


def drop_toxic(docs: DataFrame, labels: DataFrame, threshold: float = 0.5) -> DataFrame:
    """The documents that score below the threshold."""
    voters, weights = toxicity_scorer(docs, labels)

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [b.column("score") for b in score_batches(voters, weights, [batch])]
            if scores:
                yield batch.filter(pc.less(pa.concat_arrays(scores), threshold))

    return docs.mapInArrow(clean, docs.schema)
