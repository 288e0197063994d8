"""Document quality from plain statistics of the text.

The statistics go through random Fourier features, whose inner products come
close to a Gaussian kernel. Ridge regression on them needs only sums over the
rows, which each partition adds up for itself. An isotonic curve then turns
the raw scores into probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from commentlab.llm.text_arrays import Texts, blocks, span_hashes
from commentlab.llm.training import labelled_texts

#: Labelled documents to learn from, at most (chosen by a hash of their ids).
TRAINING_ROWS = 100_000
#: Partitions that the training rows are put into; each sends one matrix of sums.
TRAINING_PARTS = 16
FEATURES, WIDTH, RIDGE = 384, 3.0, 1e-3

#: Kinds of bytes: 0 other, 1 lower case, 2 upper case, 3 digit, 4 white space, 5 line feed,
#: 6 sentence punctuation, 7 symbols of markup and code, 8 continuation bytes, 9 first bytes outside ASCII.
KIND = np.zeros(256, dtype=np.int64)
KIND[97:123], KIND[65:91], KIND[48:58] = 1, 2, 3
KIND[[9, 11, 12, 13, 32]], KIND[10] = 4, 5
KIND[list(b".,;:!?'\"-")], KIND[list(b"#*$%&|<>")] = 6, 7
KIND[128:192], KIND[192:] = 8, 9
KINDS = 10


def statistics(texts: Texts) -> np.ndarray:
    """One row of numbers per text; all are 0 for an empty one."""
    n, sizes = len(texts), np.diff(texts.bounds)
    of = np.repeat(np.arange(n), sizes)
    kinds = np.bincount(of * KINDS + KIND[texts.data], minlength=n * KINDS).reshape(n, KINDS).astype(float)
    chars = kinds.sum(axis=1) - kinds[:, 8]
    starts, ends = texts.words()
    hashes, word_of = span_hashes(texts.data, starts, ends), texts.text_of(starts)
    words = np.bincount(word_of, minlength=n).astype(float)
    order = np.lexsort((hashes, word_of))
    new = np.ones(len(order), dtype=bool)
    new[1:] = (hashes[order][1:] != hashes[order][:-1]) | (word_of[order][1:] != word_of[order][:-1])
    distinct = np.bincount(word_of[order][new], minlength=n)
    same = np.zeros(len(hashes), dtype=bool)
    same[1:] = (hashes[1:] == hashes[:-1]) & (word_of[1:] == word_of[:-1])
    first = texts.data[starts]
    marks = np.bincount(word_of, weights=KIND[texts.data[ends - 1]] >= 6, minlength=n)
    a_char, a_word = np.maximum(chars, 1), np.maximum(words, 1)
    return np.column_stack([
        np.log1p(chars), np.log1p(words), np.sqrt(chars / a_word), *(np.sqrt(kinds[:, k] / a_char) for k in (1, 2, 3, 4, 6, 7, 9)),
        np.log1p(kinds[:, 5]), distinct / a_word, np.sqrt(np.bincount(word_of, weights=same, minlength=n) / a_word),
        np.bincount(word_of, weights=KIND[first] == 2, minlength=n) / a_word, marks / a_word,
        np.sqrt(np.bincount(word_of, weights=ends - starts == 1, minlength=n) / a_word)])


@dataclass
class QualityModel:
    """Everything that scoring needs; its size does not depend on the data."""

    centre: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    steps: np.ndarray
    levels: np.ndarray

    def features(self, rows: np.ndarray) -> np.ndarray:
        random = np.random.default_rng(11)
        directions = random.normal(size=(rows.shape[1], FEATURES)) / WIDTH
        shifts = random.uniform(0, 2 * np.pi, FEATURES)
        waves = np.cos(np.clip((rows - self.centre) / self.scale, -8, 8) @ directions + shifts)
        return np.column_stack([waves * np.sqrt(2 / FEATURES), np.ones(len(rows))])

    def score(self, rows: np.ndarray) -> np.ndarray:
        return np.interp(self.features(rows) @ self.weights, self.steps, self.levels)


def _column_statistics(column: pa.Array) -> np.ndarray:
    return np.concatenate([statistics(texts) for _, texts in blocks(column)])


def isotonic(scores: np.ndarray, labels: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(scores, levels) of the rising curve closest to the mean labels; pools neighbours that fall."""
    pools: list[list[float]] = []
    for s, total, n in sorted(zip(scores, labels, counts)):
        pools.append([s, s, total, n])
        while len(pools) > 1 and pools[-2][2] * pools[-1][3] >= pools[-1][2] * pools[-2][3]:
            _, last, total, n = pools.pop()
            pools[-1] = [pools[-1][0], last, pools[-1][2] + total, pools[-1][3] + n]
    steps = np.array([x for low, high, _, _ in pools for x in (low, high)])
    # One made-up row of either label keeps the ends off 0 and 1.
    return steps, np.repeat([(total + 1) / (n + 2) for _, _, total, n in pools], 2)


def fit(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Learn from labels of 0 and 1 in ``labels`` (doc_id, quality). Without any, every score is 0.5."""
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                rows = _column_statistics(batch.column(0))
                yield pa.RecordBatch.from_arrays([pa.array(rows.tolist()), *batch.columns[1:]], names=["row", "label", "weight"])

    rows = labelled_texts(docs, labels, "quality", TRAINING_ROWS).mapInArrow(
        measure, "row array<double>, label double, weight double").coalesce(TRAINING_PARTS).persist()
    width = statistics(Texts(np.zeros(0, np.uint8), np.zeros(2, np.int64))).shape[1]
    moments = rows.agg(*(f(F.col("row")[k]) for k in range(width) for f in (F.avg, F.stddev_pop))).first()
    if moments[0] is None:
        return QualityModel(np.zeros(width), np.ones(width), np.zeros(FEATURES + 1), np.zeros(1), np.full(1, 0.5))
    model = QualityModel(np.array(moments[::2]), np.maximum(np.array(moments[1::2]), 1e-3), np.zeros(FEATURES + 1), np.zeros(1), np.zeros(1))
    matrix = lambda batch: np.stack([np.asarray(r) for r in batch.column(0).to_numpy(zero_copy_only=False)])

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((FEATURES + 1, FEATURES + 2))
        for batch in batches:
            if len(batch):
                z = model.features(matrix(batch))
                total += (z * batch.column(2).to_numpy()[:, None]).T @ np.column_stack([z, batch.column(1).to_numpy()])
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], names=["sums"])

    total = sum(np.frombuffer(r["sums"]).reshape(FEATURES + 1, -1) for r in rows.mapInArrow(add_up, "sums binary").collect())
    n = total[-1, -2]
    model.weights = np.linalg.solve(total[:, :-1] + RIDGE * n * np.eye(FEATURES + 1) / FEATURES, total[:, -1])

    def raw(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                yield pa.RecordBatch.from_arrays([pa.array(model.features(matrix(batch)) @ model.weights), *batch.columns[1:]],
                                                 names=["score", "label", "weight"])

    bins = rows.mapInArrow(raw, "score double, label double, weight double").groupBy(F.round("score", 2).alias("score")).agg(
        F.sum(F.col("label") * F.col("weight")), F.sum("weight")).collect()
    model.steps, model.levels = isotonic(*np.array(bins, dtype=float).T)
    rows.unpersist()
    return model


def score(model: QualityModel, text: Column) -> Column:
    """Probability of label 1 for a whole text; NULL counts as empty."""
    shared = model

    @F.arrow_udf("double")
    def run(texts: pa.Array) -> pa.Array:
        return pa.array(shared.score(_column_statistics(texts)) if len(texts) else [], pa.float64())

    return run(text.cast("string"))
