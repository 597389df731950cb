"""Document quality from a linear-chain conditional random field over lines.

Every line of a document is good or bad. Features of the line and of its neighbours speak for either, and a learned
transition score ties neighbouring lines together. Forward and backward sums give each line's probability of being
good; their mean, weighted by the lines' length, is the document's quality.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from marketlens.llm.batches import slices

UPPER = bytes(range(65, 91))
LETTERS = UPPER + bytes(range(97, 123)) + bytes(range(128, 256))
DIGITS = bytes(range(48, 58))
SYMBOLS = b"#*$%&|<>{}[]=@^~_\\/"
OWN = 11


def line_features(line: bytes) -> tuple[float, ...]:
    """Shares and counts that tell prose from debris, each between 0 and about 1."""
    words = line.split()
    if not words:
        return (1.0,) + (0.0,) * (OWN - 1)
    size, count = len(line), len(words)
    letters = size - len(line.translate(None, LETTERS))
    return (
        0.0, letters / size, (size - len(line.translate(None, UPPER))) / (letters + 1),
        (size - len(line.translate(None, DIGITS))) / size, min(1.0, (size - len(line.translate(None, SYMBOLS))) / count),
        min(1.0, line.count(b"!") / count), len(set(words)) / count if count > 4 else 1.0,
        sum(map(bytes.__eq__, words, words[1:])) / count, min(1.0, size / count / 20), min(1.0, count / 50),
        float(words[-1][-1:] in (b".", b"!", b"?", b":", b'"')))


def inputs(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features of all lines of all texts with those of the lines around them, line counts, and line lengths."""
    lines = [text.split(b"\n") for text in texts]
    counts = np.array([len(x) for x in lines], dtype=np.int64)
    own = np.array([line_features(line) for x in lines for line in x], dtype=np.float64).reshape(-1, OWN)
    ends = np.cumsum(counts)
    before, after = np.roll(own, 1, axis=0), np.roll(own, -1, axis=0)
    before[ends - counts] = 0
    after[ends - 1] = 0
    return (np.hstack([own, before, after, np.ones((len(own), 1))]), counts,
            np.array([len(line) for x in lines for line in x], dtype=np.float64))


def forward_backward(emission: np.ndarray, ties: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each line's probabilities of (bad, good), and the summed probabilities of each pair of neighbours.

    ``emission`` has the lines of all documents in a row, ``ties`` the 2 x 2 transition scores. All documents advance
    together, longest first, so the steps taken are as many as the longest has lines.
    """
    order = np.argsort(-counts, kind="stable")
    begins, lengths = (np.cumsum(counts) - counts)[order], counts[order]
    likely = np.exp(emission - emission.max(axis=1, keepdims=True))
    tie = np.exp(ties - ties.max())
    active = np.searchsorted(-lengths, -np.arange(lengths[0] if len(lengths) else 0), side="left")
    ahead, behind = np.empty_like(likely), np.ones_like(likely)
    for at, n in enumerate(active):
        here = begins[:n] + at
        a = likely[here] * (ahead[here - 1] @ tie if at else 1)
        ahead[here] = a / a.sum(axis=1, keepdims=True)
    for at in range(len(active) - 1, 0, -1):
        here = begins[:active[at]] + at
        b = (likely[here] * behind[here]) @ tie.T
        behind[here - 1] = b / b.sum(axis=1, keepdims=True)
    chance = ahead * behind
    chance /= chance.sum(axis=1, keepdims=True)
    inner = np.ones(len(likely), dtype=bool)
    inner[begins] = False
    later = np.flatnonzero(inner)
    both = ahead[later - 1][:, :, None] * tie[None] * (likely[later] * behind[later])[:, None, :]
    return chance, (both / both.sum(axis=(1, 2), keepdims=True)).sum(axis=0) if len(later) else np.zeros((2, 2))


class LineField:
    """Weights of the features for (bad, good) lines and of their transitions."""

    def __init__(self) -> None:
        self.weights = np.zeros((3 * OWN + 1, 2))
        self.ties = np.zeros((2, 2))

    def fit(self, texts: Sequence[bytes], good: Sequence[int], rounds: int = 300, penalty: float = 1e-4) -> LineField:
        """Raise the likelihood of the documents' labels, which all their lines share. Both labels weigh the same."""
        if not len(texts):
            return self
        x, counts, _ = inputs(texts)
        label = np.repeat(np.asarray(good, dtype=np.int64), counts)
        truth = np.eye(2)[label]
        share = np.bincount(np.asarray(good, dtype=np.int64), minlength=2) / len(texts)
        weight = np.repeat(1 / np.maximum(counts, 1) / np.maximum(share[np.asarray(good, dtype=np.int64)], 1e-9), counts)[:, None] / len(texts)
        pairs = np.maximum(counts - 1, 0)
        wanted = np.diag([pairs[np.asarray(good) == k].sum() for k in (0, 1)]).astype(float)
        total = max(1, pairs.sum())
        means = [np.zeros_like(self.weights), np.zeros_like(self.ties)]
        squares = [np.zeros_like(self.weights), np.zeros_like(self.ties)]
        for step in range(1, rounds + 1):
            chance, met = forward_backward(x @ self.weights, self.ties, counts)
            slopes = [x.T @ (weight * (truth - chance)) - penalty * self.weights, (wanted - met) / total - 0.05 * self.ties]
            for i, (value, slope) in enumerate(zip((self.weights, self.ties), slopes)):  # Adam
                means[i] = 0.9 * means[i] + 0.1 * slope
                squares[i] = 0.99 * squares[i] + 0.01 * slope ** 2
                value += 0.1 * (means[i] / (1 - 0.9 ** step)) / (np.sqrt(squares[i] / (1 - 0.99 ** step)) + 1e-8)
        return self

    def scores(self, texts: Sequence[bytes]) -> np.ndarray:
        """Quality of each text between 0 and 1."""
        if not len(texts):
            return np.zeros(0)
        x, counts, sizes = inputs(texts)
        good = forward_backward(x @ self.weights, self.ties, counts)[0][:, 1]
        begins, sizes = np.cumsum(counts) - counts, sizes + 1e-6  # an empty text counts by its one empty line
        return np.clip(np.add.reduceat(good * sizes, begins) / np.add.reduceat(sizes, begins), 0, 1)


def train(labelled: DataFrame, text_col: str, label_col: str, max_documents: int = 3000, max_chars: int = 60_000_000) -> LineField:
    """Fit to labelled documents; rows without a label are left out.

    Texts are used whole, since a label speaks of all lines. At most ``max_documents`` different texts are drawn, those
    with the smallest hashes, and of them those that fit into ``max_chars`` characters together: this bounds what the
    driver reads. Scoring has no such bounds.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = labelled.where(F.col(label_col).isin(0, 1)).select(
        F.xxhash64(text).alias("draw"), text.alias("text"), F.col(label_col).cast("int").alias("good"))
    drawn, left = [], max_chars
    for r in rows.groupBy("draw").agg(F.max(F.length("text")).alias("chars")).orderBy("draw").limit(max_documents).collect():
        if r["chars"] <= left:
            drawn.append(r["draw"])
            left -= r["chars"]
    if not drawn:
        return LineField()
    sample = (rows.where(F.col("draw").isin(drawn)).groupBy("draw").agg(F.first("text").alias("text"), F.max("good").alias("good"))
              .orderBy("draw").collect())
    return LineField().fit([r["text"].encode() for r in sample], [r["good"] for r in sample])


def quality(text: Column, model: LineField) -> Column:
    """Column of quality scores between 0 and 1; a null text counts as empty."""

    @F.arrow_udf(DoubleType())
    def each(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in slices(batches):
            texts = [t or b"" for t in batch.cast(pa.binary()).to_pylist()]
            yield pa.array(model.scores(texts), pa.float64())

    return each(text)
