"""Language of a text by a small convolutional network over its bytes.

A text is cut into windows of 256 bytes.  Filters of two to five bytes slide
over every window; each keeps its strongest response, and a softmax over
these gives the language.  The answer for a text is the average over all of
its windows, weighted by their length.  The network is trained with numpy on
a bounded sample of labelled windows.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from formweave.llm.sampling import held_out
from formweave.llm.text_bytes import text_blocks

WINDOW = 256
WIDTHS = (2, 3, 4, 5)
FILTERS = 8
SAMPLE_PER_LANGUAGE = 600
WINDOWS_PER_TEXT = 4
EPOCHS = 12
UNKNOWN = "und"


def windows_of(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All windows of a block's texts, zero-padded, their lengths, and each text's first window."""
    sizes = np.diff(offsets)
    counts = np.maximum(-(-sizes // WINDOW), 1)
    firsts = np.concatenate([[0], np.cumsum(counts)])
    places = np.arange(len(data)) + np.repeat(firsts[:-1] * WINDOW - offsets[:-1], sizes)
    cells = np.zeros(firsts[-1] * WINDOW, np.uint8)
    cells[places] = data
    inner = np.arange(firsts[-1]) - np.repeat(firsts[:-1], counts)
    lengths = np.clip(np.repeat(sizes, counts) - inner * WINDOW, 0, WINDOW)
    return cells.reshape(-1, WINDOW), lengths, firsts


@dataclass
class ByteNetwork:
    """Filter weights per width, place and byte, and the softmax on top."""

    languages: list[str]
    filters: list[np.ndarray]
    weights: np.ndarray
    bias: np.ndarray

    @classmethod
    def fresh(cls, languages: list[str], rng: np.random.Generator) -> ByteNetwork:
        filters = [rng.normal(0, 0.1, (width, 256, FILTERS)).astype(np.float32) for width in WIDTHS]
        for weights in filters:
            weights[:, 0] = 0
        size = len(WIDTHS) * FILTERS
        return cls(languages, filters, rng.normal(0, 0.1, (size, len(languages))).astype(np.float32),
                   np.zeros(len(languages), np.float32))

    def responses(self, windows: np.ndarray) -> list[np.ndarray]:
        """Per width, each filter's response at every place: (window, place, filter)."""
        found = []
        for weights in self.filters:
            places = windows.shape[1] - len(weights) + 1
            total = weights[0][windows[:, :places]]
            for at in range(1, len(weights)):
                total += weights[at][windows[:, at:at + places]]
            found.append(total)
        return found

    def probabilities(self, pooled: np.ndarray) -> np.ndarray:
        scores = np.maximum(pooled, 0) @ self.weights + self.bias
        scores = np.exp(scores - scores.max(axis=1, keepdims=True))
        return scores / scores.sum(axis=1, keepdims=True)

    def predict(self, windows: np.ndarray) -> np.ndarray:
        parts = [self.probabilities(np.hstack([r.max(axis=1) for r in self.responses(windows[i:i + 64])]))
                 for i in range(0, len(windows), 64)]
        return np.concatenate(parts)

    def learn(self, windows: np.ndarray, labels: np.ndarray, sums: list[np.ndarray], rate: float = 0.05) -> None:
        """One gradient step (Adagrad) on a batch; ``sums`` keeps the squared gradients."""
        responses = self.responses(windows)
        best = [r.argmax(axis=1) for r in responses]
        pooled = np.hstack([np.take_along_axis(r, b[:, None], 1)[:, 0] for r, b in zip(responses, best)])
        error = self.probabilities(pooled)
        error[np.arange(len(labels)), labels] -= 1
        error /= len(labels)
        back = (error @ self.weights.T) * (pooled > 0)
        steps = []
        for k, (weights, place) in enumerate(zip(self.filters, best)):
            slope = np.zeros_like(weights)
            part = back[:, k * FILTERS:(k + 1) * FILTERS]
            for at in range(len(weights)):
                np.add.at(slope[at], (np.take_along_axis(windows, place + at, 1), np.arange(FILTERS)), part)
            slope[:, 0] = 0
            steps.append((weights, slope))
        steps += [(self.weights, np.maximum(pooled, 0).T @ error + 1e-4 * self.weights), (self.bias, error.sum(axis=0))]
        for (value, slope), total in zip(steps, sums):
            total += slope ** 2
            value -= rate * slope / (np.sqrt(total) + 1e-6)


def fit(windows: np.ndarray, lengths: np.ndarray, labels: np.ndarray, languages: list[str]) -> ByteNetwork:
    """Train on labelled windows; half of them are shortened so that short texts are learnt too."""
    rng = np.random.default_rng(7)
    network = ByteNetwork.fresh(languages, rng)
    sums = [np.zeros_like(x) for x in (*network.filters, network.weights, network.bias)]
    for _ in range(EPOCHS):
        order = rng.permutation(len(windows))
        for batch in np.array_split(order, max(1, len(order) // 64)):
            rows = windows[batch].copy()
            cut = np.where(rng.random(len(batch)) < 0.5, rng.integers(8, WINDOW, len(batch)), WINDOW)
            rows[np.arange(WINDOW) >= np.minimum(cut, lengths[batch])[:, None]] = 0
            network.learn(rows, labels[batch], sums)
    return network


def train_language_model(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                         lang_column: str = "lang", sample: int = SAMPLE_PER_LANGUAGE) -> ByteNetwork | None:
    """Learn from labelled documents outside the hold-out fold; None if there are none.

    About ``sample`` documents per language, chosen by the hash of their id,
    send up to four windows from anywhere in their text to the driver.
    """
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"), F.col(lang_column).alias("lang"))
    rows = rows.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}") & ~held_out(F.col("id")))
    counts = {r.lang: r.n for r in rows.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    if not counts:
        return None
    shares = F.create_map(*[F.lit(x) for lang, n in counts.items() for x in (lang, min(1.0, sample / n))])
    place = F.pmod(F.xxhash64("id", F.lit("language")), F.lit(1_000_000)) / 1_000_000

    @F.arrow_udf("binary")
    def pick(texts: pa.Array) -> pa.Array:
        picked = []
        for _, _, data, offsets in text_blocks(texts):
            windows, lengths, firsts = windows_of(data, offsets)
            for first, end in zip(firsts[:-1], firsts[1:]):
                chosen = np.unique(np.linspace(first, end - 1, WINDOWS_PER_TEXT).astype(int))
                picked.append(windows[chosen].tobytes())
        return pa.array(picked, pa.binary())

    chosen = sorted((r.lang, r.windows) for r in rows.where(place < shares[F.col("lang")]).select(
        "lang", pick("text").alias("windows")).collect())
    languages = sorted({lang for lang, _ in chosen})
    if not languages:
        return None
    windows = np.frombuffer(b"".join(w for _, w in chosen), np.uint8).reshape(-1, WINDOW)
    labels = np.repeat([languages.index(lang) for lang, _ in chosen], [len(w) // WINDOW for _, w in chosen])
    return fit(windows, (windows != 0).sum(axis=1), labels, languages)


def predict_language(spark: SparkSession, model: ByteNetwork | None, text: Column) -> Column:
    """struct(lang, score) of a whole text; ``und`` with score 0 for null and for texts without letters."""
    kind = "struct<lang: string, score: double>"
    nothing = F.struct(F.lit(UNKNOWN).alias("lang"), F.lit(0.0).alias("score"))
    if model is None:
        return nothing
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf(kind)
    def predict(texts: pa.Array) -> pa.Array:
        langs, scores = [], []
        for _, _, data, offsets in text_blocks(texts):
            windows, lengths, firsts = windows_of(data, offsets)
            odds = shared.value.predict(windows) * np.maximum(lengths, 1)[:, None]
            odds = np.add.reduceat(odds, firsts[:-1]) / np.add.reduceat(np.maximum(lengths, 1), firsts[:-1])[:, None]
            langs += [shared.value.languages[i] for i in odds.argmax(axis=1)]
            scores += np.clip(odds.max(axis=1), 0, 1).tolist()
        return pa.StructArray.from_arrays([pa.array(langs, pa.string()), pa.array(scores, pa.float64())],
                                          names=["lang", "score"])

    return F.when(F.coalesce(text, F.lit("")).rlike(r"\p{L}"), predict(text)).otherwise(nothing)
