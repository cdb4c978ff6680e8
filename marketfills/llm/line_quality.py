"""Document quality from a linear-chain conditional random field over lines.

Every line of a document is good or bad. The evidence for a line is how its
characters follow each other by kind (letters, capitals, digits, marks), how often
words repeat, and the same figures of the lines next to it; transitions let
neighbouring lines agree. Forward-backward marginals, weighted by line length, give
the share of the document that is good, and a logistic curve turns that share into
a probability.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .byte_bpe import _slices
from .textgrams import hash_spans, raw_bytes, word_spans

KINDS = 8


def _kinds() -> np.ndarray:
    """Kind of every byte: lower case, capital, digit, white space, stop, other mark, part of a non-ASCII letter, control."""
    kind = np.full(256, 6, np.int64)
    kind[:32], kind[33:127] = 7, 5
    kind[97:123], kind[65:91], kind[48:58] = 0, 1, 2
    kind[[9, 10, 11, 12, 13, 32]] = 3
    kind[[ord(c) for c in ".,;:?'-"]] = 4
    return kind


_KIND = _kinds()
WIDTH = 2 * (KINDS * KINDS + 3) + 1


def line_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features and byte length of every non-blank line, and each text's first line."""
    data, offsets = raw_bytes(texts)
    breaks = np.flatnonzero(data == 10) + 1
    begins = np.union1d(offsets[:-1][np.diff(offsets) > 0], breaks)
    begins = begins[begins < len(data)]
    if not len(begins):
        return np.zeros((0, WIDTH)), np.zeros(0), np.zeros(len(offsets), np.int64)
    length = np.diff(begins, append=len(data))
    line_of = np.repeat(np.arange(len(begins)), length)
    kind = _KIND[data]
    pairs = line_of[1:] * (KINDS * KINDS) + kind[:-1] * KINDS + kind[1:]
    own = np.bincount(pairs, minlength=len(begins) * KINDS * KINDS).reshape(len(begins), -1) / length[:, None]
    starts, ends = word_spans(data, offsets)
    word_line = np.searchsorted(begins, starts, side="right") - 1
    hashes = hash_spans(data, starts, ends)
    words = np.bincount(word_line, minlength=len(begins))
    again = np.zeros(len(starts), bool)
    again[1:] = (hashes[1:] == hashes[:-1]) & (word_line[1:] == word_line[:-1])
    repeated = np.bincount(word_line, weights=again, minlength=len(begins))
    own = np.column_stack([np.sqrt(own), repeated / np.maximum(words, 1), np.log1p(words) / 5, length / np.maximum(words, 1) / 20])
    own[:, -1] = np.minimum(own[:, -1], 5)
    filled = words > 0
    own, length, begins = own[filled], length[filled], begins[filled]
    at = np.searchsorted(begins, offsets)
    near, weight = np.zeros_like(own), np.zeros(len(own))
    same = np.repeat(np.arange(len(at) - 1), np.diff(at))
    joined = same[1:] == same[:-1]
    near[1:][joined] += own[:-1][joined]
    near[:-1][joined] += own[1:][joined]
    weight[1:] += joined
    weight[:-1] += joined
    return np.column_stack([own, near / np.maximum(weight, 1)[:, None], np.ones(len(own))]), length.astype(float), at


def _running(steps: np.ndarray) -> np.ndarray:
    """A row of ones times the first matrix, the first two, and so on, up to a factor.

    The chain is cut into about as many blocks as a block has matrices; all blocks
    multiply at once, and one vector is then carried from block to block.
    """
    n = len(steps)
    side = int(np.ceil(np.sqrt(n)))
    blocks = np.concatenate([steps, np.tile(np.eye(2), (-n % side, 1, 1))]).reshape(-1, side, 2, 2)
    for t in range(1, side):
        product = blocks[:, t - 1] @ blocks[:, t]
        blocks[:, t] = product / product.max((1, 2), keepdims=True)
    carried, out = np.ones(2), np.empty(blocks.shape[:3])
    for k, block in enumerate(blocks):
        out[k] = carried @ block
        carried = out[k, -1] / out[k, -1].sum()
    return out.reshape(-1, 2)[:n]


def marginals(scores: np.ndarray, at: np.ndarray, moves: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward-backward over all texts as one chain: the probability that each line is
    good, and the expected number of moves between the two labels.

    A text's first line takes no notice of the line before it.
    """
    if not len(scores):
        return np.zeros(0), np.zeros((2, 2))
    emit = np.exp(np.column_stack([np.zeros(len(scores)), scores]) - np.maximum(scores, 0)[:, None])
    steps = np.exp(moves - moves.max()) * emit[:, None, :]
    first = np.zeros(len(scores), bool)
    first[at[:-1][np.diff(at) > 0]] = True
    steps[first] = emit[first][:, None, :]
    ahead, behind = _running(steps), np.ones((len(scores), 2))
    behind[:-1] = _running(steps[::-1].transpose(0, 2, 1))[-2::-1]
    both = ahead * behind
    joint = (ahead[:-1, :, None] * steps[1:] * behind[1:, None, :])[~first[1:]]
    return both[:, 1] / both.sum(1), (joint / joint.sum((1, 2), keepdims=True)).sum(0)


@dataclass
class LineModel:
    """Weights of the line features, label moves, and the curve from good share to probability."""

    weights: np.ndarray
    moves: np.ndarray
    slope: float = 1.0
    offset: float = 0.0

    def good_share(self, texts: pa.Array) -> np.ndarray:
        """Length-weighted mean of the lines' probabilities as log odds; texts without words get 0."""
        x, length, at = line_features(texts)
        good, _ = marginals(x @ self.weights, at, self.moves)
        sums = lambda v: np.diff(np.concatenate([[0], np.cumsum(v)])[at])
        share = np.clip(np.divide(sums(good * length), sums(length), out=np.full(len(texts), 0.5), where=np.diff(at) > 0), 1e-4, 1 - 1e-4)
        return np.log(share / (1 - share))

    def score(self, texts: pa.Array) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * self.good_share(texts) + self.offset, -30, 30)))


def fit_curve(x: np.ndarray, y: np.ndarray, steps: int = 60) -> np.ndarray:
    """Weights of a lightly held logistic regression by Newton's method; the last is the constant."""
    x = np.column_stack([x, np.ones(len(x))])
    w = np.zeros(x.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        hold = 1e-2 * np.eye(len(w))
        w -= np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + hold, x.T @ (p - y) + hold @ w)
    return w


def train(texts: list[str], labels: np.ndarray, steps: int = 150) -> LineModel:
    """Maximise the likelihood of the labels, every line carrying its text's label.

    Lines of a bad text that look like good text are then set free: a second run
    learns from the labels that the first model gives them.
    """
    texts = pa.array(texts, pa.string())
    x, length, at = line_features(texts)
    given = np.repeat(labels, np.diff(at)).astype(float)
    model = LineModel(np.zeros(WIDTH), np.zeros((2, 2)))
    for _ in range(2):
        if not len(x):
            break
        chained = np.ones(len(x), bool)
        chained[at[:-1][at[:-1] < len(x)]] = False
        seen = np.zeros((2, 2))
        np.add.at(seen, (given[np.flatnonzero(chained) - 1].round().astype(int), given[chained].round().astype(int)), 1)
        slopes = [np.zeros(WIDTH), np.zeros((2, 2))]
        squares = [np.zeros(WIDTH), np.zeros((2, 2))]
        for k in range(1, steps + 1):
            good, moved = marginals(x @ model.weights, at, model.moves)
            towards = [x.T @ (given - good) / len(x) - 1e-4 * model.weights, (seen - moved) / len(x) - 1e-4 * model.moves]
            for value, g, m, v in zip((model.weights, model.moves), towards, slopes, squares):
                m += 0.1 * (g - m)
                v += 0.01 * (g * g - v)
                value += 0.1 * (m / (1 - 0.9**k)) / (np.sqrt(v / (1 - 0.99**k)) + 1e-8)
        good, _ = marginals(x @ model.weights, at, model.moves)
        given = np.where(given > 0.5, 1.0, (good > 0.5).astype(float))
    if len(set(labels.tolist())) > 1:
        model.slope, model.offset = fit_curve(model.good_share(texts)[:, None], labels)
    else:
        model.slope, model.offset = 0.0, 6.0 if len(labels) and labels[0] else 0.0
    return model


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, keep, id_col: str, text_col: str, rows: int, most_bytes: int) -> DataFrame:
    """``text`` and ``y`` of at most ``rows`` labelled ids and ``most_bytes`` of text.

    Ids come in the order of their hash, from those that ``keep`` allows, and whole
    texts are taken until the bytes are used up. Rows that share an id share its label.
    """
    chosen = labels.where(F.col(label).isNotNull() & keep(F.col(id_col))).select(F.col(id_col).alias("id"), F.col(label).cast("int").alias("y"))
    chosen = chosen.orderBy(F.xxhash64("id"), "id").limit(rows)
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    sizes = texts.join(F.broadcast(chosen), "id").groupBy("id", "y").agg(F.sum(F.octet_length("text").cast("long") + 1).alias("size"))
    used = F.sum("size").over(Window.orderBy(F.xxhash64("id"), "id"))
    kept = sizes.where(F.col("size") <= most_bytes).withColumn("used", used).where(F.col("used") <= most_bytes)
    return texts.join(F.broadcast(kept.select("id", "y")), "id").select("text", "y")


def train_quality(docs: DataFrame, labels: DataFrame, keep, id_col: str = "doc_id", text_col: str = "text", label: str = "quality",
                  sample_rows: int = 3_000, sample_bytes: int = 8_000_000) -> LineModel:
    """A model from at most ``sample_rows`` labelled ids and ``sample_bytes`` of text, each text read whole.

    The driver holds the sample and, while it trains, about ten times as much.
    """
    rows = sorted(labelled_sample(docs, labels, label, keep, id_col, text_col, sample_rows, sample_bytes).collect())
    return train([r.text for r in rows], np.array([r.y for r in rows], float))


def good_probability(text: Column, model: LineModel) -> Column:
    """The probability, 0 to 1, that a whole text is good.

    Null, empty and blank texts have no lines and get the score of an even share.
    """

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        sizes = pa.compute.binary_length(texts).fill_null(0).to_pylist()
        parts = [model.score(texts.slice(a, b - a)) for a, b in _slices(sizes, 1_000_000)]
        return pa.array(np.concatenate(parts) if parts else [], pa.float64())

    return score(text)
