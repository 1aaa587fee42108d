"""Document quality from a conditional random field over lines.

Each line is described by the shares of character classes in it and in its
neighbours.  A linear-chain conditional random field with the labels good
and bad gives every line the probability of being bad, by the
forward-backward recursion.  The average over a document, weighted by line
length, is its share of bad text, and a logistic curve turns that into the
probability that the document is of good quality.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from formweave.llm.sampling import bounded_sample, held_out
from formweave.llm.text_bytes import text_blocks, word_hashes

SAMPLE_DOCUMENTS = 4000
SAMPLE_LINES = 500
TRAINING_STEPS = 200
# Text described at once. Its numbers take up to a hundred times as much memory as the text.
BLOCK_BYTES = 1 << 20

# Character classes: lower case and non-ASCII, upper case, digit, space, sentence sign, dash or slash, other sign.
_CLASSES = 7
_CLASS_OF = np.full(256, 6, np.uint8)
_CLASS_OF[128:] = 0
_CLASS_OF[97:123] = 0
_CLASS_OF[65:91] = 1
_CLASS_OF[48:58] = 2
_CLASS_OF[[9, 11, 12, 13, 32]] = 3
_CLASS_OF[[ord(c) for c in ".,;:'\"?()"]] = 4
_CLASS_OF[[ord(c) for c in "-/_"]] = 5
# Shares of the seven classes, whether the line is empty, its length, its mean word length and its share of
# words that repeat the word before.
OWN_FEATURES = _CLASSES + 4
FEATURES = 3 * OWN_FEATURES + 1


def line_features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features and byte lengths of all lines of a block, and each text's first line.

    A text always has a line, if only an empty one.
    """
    breaks = np.flatnonzero(data == 10)
    starts = np.sort(np.concatenate([offsets[:-1], breaks + 1]), kind="stable")
    line_of_text = np.searchsorted(breaks, offsets) + np.arange(len(offsets))
    ends = np.append(starts[1:], len(data))
    ends[:-1] -= (np.isin(starts[1:] - 1, breaks) & (starts[1:] > starts[:-1]))
    ends[line_of_text[1:] - 1] = offsets[1:]
    lengths = np.maximum(ends - starts, 0)
    owner = np.repeat(np.arange(len(starts)), lengths)
    inside = np.ones(len(data), bool)
    inside[breaks] = False
    # A break that ends a text belongs to no line but starts an empty last one.
    codes = _CLASS_OF[data[inside]].astype(np.int64)
    counts = np.bincount(owner * _CLASSES + codes, minlength=len(starts) * _CLASSES).reshape(-1, _CLASSES)
    size = np.maximum(lengths, 1)
    own = np.empty((len(starts), OWN_FEATURES), np.float32)
    own[:, :_CLASSES] = counts / size[:, None]
    own[:, _CLASSES] = lengths == 0
    own[:, _CLASSES + 1] = np.log1p(lengths) / 8
    own[:, _CLASSES + 2] = np.minimum(size / (counts[:, 3] + 1), 40) / 20
    words, begins = word_hashes(data, starts)
    line_of_word = np.searchsorted(starts, begins, side="right") - 1
    repeats = np.zeros(len(words), bool)
    repeats[1:] = (words[1:] == words[:-1]) & (line_of_word[1:] == line_of_word[:-1])
    total = np.maximum(np.bincount(line_of_word, minlength=len(starts)), 1)
    own[:, _CLASSES + 3] = np.bincount(line_of_word[repeats], minlength=len(starts)) / total
    first, last = line_of_text[:-1], line_of_text[1:] - 1
    before, after = np.roll(own, 1, axis=0), np.roll(own, -1, axis=0)
    before[first], after[last] = 0, 0
    return np.hstack([own, before, after, np.ones((len(own), 1), np.float32)]), lengths, line_of_text


def _steps(firsts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Texts from most to fewest lines, and how many have a line at each position."""
    counts = np.diff(firsts)
    order = np.argsort(-counts, kind="stable")
    return order, np.searchsorted(-counts[order], -np.arange(counts.max() if len(counts) else 0), side="left")


def bad_line_odds(scores: np.ndarray, links: np.ndarray, firsts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Per line P(bad), and per line after the first P(label before, label), by forward-backward.

    ``scores`` holds each line's weight for bad against good, ``links`` the
    2 x 2 transition weights.  All texts advance together, line by line.
    """
    order, active = _steps(firsts)
    begin = firsts[:-1][order]
    local = np.stack([np.zeros_like(scores), scores], axis=1)
    local = np.exp(local - local.max(axis=1, keepdims=True))
    move = np.exp(links)
    forward, backward = local.copy(), np.ones_like(local)
    forward[begin] /= forward[begin].sum(axis=1, keepdims=True)
    for step in range(1, len(active)):
        at = begin[:active[step]] + step
        value = (forward[at - 1] @ move) * local[at]
        forward[at] = value / value.sum(axis=1, keepdims=True)
    for step in range(len(active) - 1, 0, -1):
        at = begin[:active[step]] + step
        value = (backward[at] * local[at]) @ move.T
        backward[at - 1] = value / value.sum(axis=1, keepdims=True)
    both = forward * backward
    odds = both[:, 1] / both.sum(axis=1)
    inner = np.ones(len(scores), bool)
    inner[firsts[:-1]] = False
    at = np.flatnonzero(inner)
    pairs = forward[at - 1][:, :, None] * move * (local[at] * backward[at])[:, None, :]
    return odds, pairs / pairs.sum(axis=(1, 2), keepdims=True)


@dataclass
class LineModel:
    """Weights of the field and of the curve from bad text to document quality."""

    weights: np.ndarray
    links: np.ndarray
    slope: float
    level: float

    def bad_share(self, features: np.ndarray, lengths: np.ndarray, firsts: np.ndarray) -> np.ndarray:
        odds, _ = bad_line_odds(features @ self.weights, self.links, firsts)
        weight = np.maximum(lengths, 1)
        return np.add.reduceat(odds * weight, firsts[:-1]) / np.add.reduceat(weight, firsts[:-1])

    def score(self, texts: pa.Array) -> np.ndarray:
        """The probability of good quality of each text; null counts as empty."""
        scores = np.empty(len(texts))
        for start, end, data, offsets in text_blocks(texts, BLOCK_BYTES):
            share = self.bad_share(*line_features(data, offsets))
            scores[start:end] = _curve(self.level + self.slope * share)
        return scores


def _curve(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -50, 50)))


def _descend(gradient, size: int, steps: int = TRAINING_STEPS, rate: float = 0.1) -> np.ndarray:
    """Minimise with Adam from zero."""
    value, mean, square = np.zeros(size), np.zeros(size), np.zeros(size)
    for step in range(1, steps + 1):
        slope = gradient(value)
        mean = 0.9 * mean + 0.1 * slope
        square = 0.99 * square + 0.01 * slope ** 2
        value = value - rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)
    return value


def fit(features: np.ndarray, lengths: np.ndarray, firsts: np.ndarray, good: np.ndarray) -> LineModel:
    """Fit the field to documents of which only the whole is labelled.

    A first classifier of single lines tells which lines of bad documents look
    bad; the worst line of a bad document always counts as bad.  The field
    learns from these line labels.
    """
    bad = np.repeat(~good, np.diff(firsts))
    penalty = 1e-4

    def single(weights):
        error = _curve(features @ weights) - bad
        return features.T @ error / len(bad) + penalty * weights

    guess = features @ _descend(single, features.shape[1])
    worst = np.repeat(np.maximum.reduceat(guess, firsts[:-1]), np.diff(firsts))
    usual = np.median(guess[~bad]) if (~bad).any() else 0.0
    labels = bad & (guess >= np.minimum(worst, (worst + usual) / 2))
    inner = np.ones(len(labels), bool)
    inner[firsts[:-1]] = False
    at = np.flatnonzero(inner)
    seen = np.bincount(2 * labels[at - 1] + labels[at], minlength=4)

    def chain(values):
        odds, pairs = bad_line_odds(features @ values[:-4], values[-4:].reshape(2, 2), firsts)
        return np.concatenate([features.T @ (odds - labels),
                               pairs.sum(axis=0).ravel() - seen]) / len(labels) + penalty * values

    values = _descend(chain, features.shape[1] + 4)
    model = LineModel(values[:-4], values[-4:].reshape(2, 2), 0.0, 0.0)
    share = model.bad_share(features, lengths, firsts)

    def curve(v):
        error = _curve(v[0] + v[1] * share) - good
        return np.array([error.mean(), (error * share).mean()]) + 1e-5 * v

    level, slope = _descend(curve, 2, steps=1000)
    return LineModel(model.weights, model.links, float(slope), float(level))


def train_quality_model(spark: SparkSession, docs: DataFrame, labels: DataFrame, id_column: str = "doc_id",
                        text_column: str = "text", label_column: str = "quality",
                        sample: int = SAMPLE_DOCUMENTS, sample_lines: int = SAMPLE_LINES) -> LineModel:
    """Learn from at most ``sample`` labelled documents outside the hold-out fold.

    Of a document with more than ``sample_lines`` lines, those in the middle
    are learned from; scores always take in all lines.  Only the features of
    the sampled lines come to the driver.  A document with
    several labels counts as good if most say so.  Without any label every
    document gets the score 0.5.
    """
    known = (labels.where(F.col(label_column).isNotNull() & ~held_out(F.col(id_column)))
             .groupBy(F.col(id_column).alias("labelled")).agg((F.avg(label_column) >= 0.5).alias("good")))
    chosen = F.broadcast(bounded_sample(known, "labelled", sample))
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))

    @F.arrow_udf("struct<features: binary, lengths: binary>")
    def describe(column: pa.Array) -> pa.Array:
        rows = []
        for _, _, data, offsets in text_blocks(column, BLOCK_BYTES):
            features, lengths, firsts = line_features(data, offsets)
            for a, b in zip(firsts[:-1], firsts[1:]):
                spare = max(b - a - sample_lines, 0)
                a, b = a + spare // 2, b - (spare + 1) // 2
                rows.append((features[a:b].tobytes(), lengths[a:b].tobytes()))
        return pa.StructArray.from_arrays([pa.array([r[i] for r in rows], pa.binary()) for i in (0, 1)],
                                          names=["features", "lengths"])

    rows = (texts.join(chosen, texts.id == F.col("labelled")).select("id", "good", describe("text").alias("lines"))
            .select("id", "good", "lines.*").collect())
    if not rows:
        return LineModel(np.zeros(FEATURES), np.zeros((2, 2)), 0.0, 0.0)
    rows.sort(key=lambda r: (r.id, r.lengths, r.features))
    features = np.concatenate([np.frombuffer(r.features, np.float32) for r in rows]).reshape(-1, FEATURES)
    lengths = [np.frombuffer(r.lengths, np.int64) for r in rows]
    firsts = np.cumsum([0, *map(len, lengths)])
    return fit(features, np.concatenate(lengths), firsts, np.array([r.good for r in rows], bool))


def quality_score(spark: SparkSession, model: LineModel, text: Column) -> Column:
    """The model's probability (0 to 1) that a text is of good quality."""
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(shared.value.score(texts))

    return score(text)
