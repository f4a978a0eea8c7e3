"""Text quality by positive-unlabelled learning.

Trusted good documents are the positives; ordinary web text, good and bad
mixed, is the unlabelled side. A small network minimises the non-negative
unbiased risk: the loss on positives, weighted by the class prior, plus the loss
of calling unlabelled text bad less the share that good text has in it, cut at
zero. The prior is estimated first: it is the smallest ratio of unlabelled to
positive documents above any score of a plain positive-against-unlabelled model.

Features are shape statistics of the whole text: character classes, word and
line lengths, and how much words, neighbours and lines repeat.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.llm.textbytes import RangeHash, WHITE_SPACE, blocks, byte_codes, utf8, words
from riskframe.session import ship_package

BYTES = np.arange(256)
UPPER = (BYTES >= 65) & (BYTES <= 90)
LETTER = UPPER | (BYTES >= 97) & (BYTES <= 122) | (BYTES >= 128)
DIGIT = (BYTES >= 48) & (BYTES <= 57)
STOPS = np.isin(BYTES, [ord(c) for c in ".,;:'\"?-"])
SIGNS = ~(LETTER | DIGIT | STOPS | WHITE_SPACE)
LINE_BREAK = BYTES == 10


def ratios(hashes: np.ndarray, doc: np.ndarray, n: int) -> list[np.ndarray]:
    """Per document: distinct parts, the commonest part and repeats of the part before, each by the number of parts."""
    count = np.maximum(np.bincount(doc, minlength=n), 1)
    key = np.sort(doc.astype(np.uint64) << np.uint64(48) | hashes >> np.uint64(16))
    new = np.append(True, key[1:] != key[:-1])[:len(key)]
    at = np.flatnonzero(new)
    owner = (key[at] >> np.uint64(48)).astype(np.int64)
    most = np.zeros(n)
    np.maximum.at(most, owner, np.diff(np.append(at, len(key))))
    again = (hashes[1:] == hashes[:-1]) & (doc[1:] == doc[:-1])
    return [np.bincount(owner, minlength=n) / count, most / count, np.bincount(doc[1:][again], minlength=n) / count]


def shape(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One row of features per document; an empty text has zeros."""
    out = []
    for first, end, part, at in blocks(data, offsets):
        n, size = end - first, np.diff(at)
        doc = np.repeat(np.arange(n), size)

        def count(table: np.ndarray) -> np.ndarray:
            return np.bincount(doc[table[part]], minlength=n)

        letters, length = np.maximum(count(LETTER), 1), np.maximum(size, 1)
        begin, stop, owner = words(part, at, WHITE_SPACE)
        hashes = RangeHash(part, byte_codes())
        n_words = np.maximum(np.bincount(owner, minlength=n), 1)
        ends = np.bincount(owner[SIGNS[part[stop - 1]]], minlength=n) if len(stop) else np.zeros(n)
        line_begin, line_stop, line = words(part, at, LINE_BREAK)
        columns = [np.log1p(size), count(UPPER) / letters, count(DIGIT) / length, count(STOPS) / length, count(SIGNS) / length,
                   np.sqrt(count(SIGNS) / length), count(LETTER) / length, size / n_words / 10, ends / n_words,
                   np.log1p(np.bincount(line, minlength=n)), *ratios(hashes(begin, stop), owner, n),
                   *ratios(hashes(line_begin, line_stop), line, n)]
        out.append(np.stack(columns, axis=1))
    return np.concatenate(out) if out else np.zeros((0, 16))


@dataclass
class Model:
    """Standardisation and the two layers of the network, with the estimated prior."""

    mean: np.ndarray
    scale: np.ndarray
    weights: list[np.ndarray]
    prior: float

    def __call__(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-forward((x - self.mean) / self.scale, self.weights)[1]))


def forward(x: np.ndarray, weights: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    hidden = np.tanh(x @ weights[0] + weights[1])
    return hidden, np.clip(hidden @ weights[2] + weights[3][0], -30, 30)


def train(positive: np.ndarray, unlabelled: np.ndarray, prior: float | None, steps: int = 600, rate: float = 0.02,
          hidden: int = 16) -> list[np.ndarray]:
    """Minimise the non-negative risk with Adam; without a prior, plain positive-against-unlabelled loss."""
    random = np.random.default_rng(7)
    width = positive.shape[1]
    weights = [random.normal(size=(width, hidden)) / np.sqrt(width), np.zeros(hidden), random.normal(size=hidden) / 4, np.zeros(1)]
    first, second = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    x = np.concatenate([positive, unlabelled])
    good = np.arange(len(x)) < len(positive)
    for step in range(1, steps + 1):
        layer, value = forward(x, weights)
        chance = 1 / (1 + np.exp(-value))
        # Slopes of the logistic losses of calling a document bad and good.
        bad_slope, good_slope = chance, chance - 1
        if prior is None:
            slope = np.where(good, good_slope / good.sum(), bad_slope / (~good).sum())
        else:
            loss = np.logaddexp(0, value)
            negative = loss[~good].mean() - prior * loss[good].mean()
            part = np.where(good, -prior * bad_slope / good.sum(), bad_slope / (~good).sum())
            slope = np.where(good, prior * good_slope / good.sum(), 0) + part if negative >= 0 else -part
        back = np.outer(slope, weights[2]) * (1 - layer ** 2)
        grads = [x.T @ back, back.sum(axis=0), layer.T @ slope, np.array([slope.sum()])]
        for w, g, m, v in zip(weights, grads, first, second):
            g = g + 1e-4 * w
            m += 0.1 * (g - m)
            v += 0.001 * (g * g - v)
            w -= rate * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.999 ** step)) + 1e-8)
    return weights


def estimate_prior(positive: np.ndarray, unlabelled: np.ndarray) -> float:
    """Smallest ratio of unlabelled to positive shares above a score, with a margin for small counts."""
    edges = np.quantile(positive, np.linspace(0, 0.95, 96))
    p = np.array([(positive >= e).mean() for e in edges])
    u = np.array([(unlabelled >= e).mean() for e in edges])
    margin = np.sqrt(np.log(200) / 2 / len(unlabelled)) + np.sqrt(np.log(200) / 2 / len(positive))
    best = np.argmin((u + margin) / p)
    return float(np.clip(u[best] / p[best], 0.05, 0.99))


def fit(docs: DataFrame, trusted: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", max_positive: int = 10_000,
        max_unlabelled: int = 20_000) -> Model | None:
    """Learn from trusted good documents (ids in ``trusted``) and unlabelled ones (all of ``docs``).

    At most ``max_positive`` and ``max_unlabelled`` documents are used, in the
    order of a hash of their ids. Texts that are null are left out. None if
    either side is empty.
    """
    ship_package(docs.sparkSession)

    def some(ids: DataFrame, n: int) -> DataFrame:
        return F.broadcast(ids.select(F.col(id_col).alias("id")).distinct().orderBy(F.xxhash64("id"), "id").limit(n))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = shape(*utf8(batch.column(0)))
            yield pa.RecordBatch.from_arrays([pa.array(list(x), pa.list_(pa.float64()))], ["x"])

    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("t")).where("t is not null")
    sides = []
    for ids, n in ((trusted, max_positive), (docs, max_unlabelled)):
        rows = texts.join(some(ids, n), "id").select("t").mapInArrow(run, "x array<double>").collect()
        if not rows:
            return None
        sides.append(np.array([r[0] for r in rows]))
    both = np.concatenate(sides)
    mean, scale = both.mean(axis=0), both.std(axis=0) + 1e-6
    # Shuffled, because rows may arrive in an order that tells good from bad.
    positive, unlabelled = (np.random.default_rng(11).permutation((x - mean) / scale) for x in sides)
    # The plain model is judged on documents that it has not seen.
    plain = train(positive[::2], unlabelled[::2], None, steps=300)
    prior = estimate_prior(forward(positive[1::2], plain)[1], forward(unlabelled[1::2], plain)[1]) if len(positive) > 1 < len(unlabelled) else 0.5
    return Model(mean, scale, train(positive, unlabelled, prior), prior)


def score(docs: DataFrame, model: Model | None, *, text_col: str = "text", out: str = "score") -> DataFrame:
    """Add the chance, from 0 to 1, that the whole text is good. Null counts as empty; without a model all score 0.5."""
    ship_package(docs.sparkSession)
    docs = docs.drop(out)
    schema = ", ".join(f"`{c}` {kind}" for c, kind in docs.dtypes) + f", `{out}` double"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = shape(*utf8(batch.column(text_col)))
            found = model(x) if model else np.full(len(x), 0.5)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, pa.float64())], [*batch.schema.names, out])

    return docs.mapInArrow(run, schema)
