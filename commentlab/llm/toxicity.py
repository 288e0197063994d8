"""Toxic documents by a string kernel that sees through gaps and inserted characters.

Two words are alike when they share many three-letter subsequences, with up to
two other letters in each gap; every skipped letter lowers the weight. A
support vector machine works on the similarities to a set of landmark words
(Nystroem). As the kernel is a sum over subsequences, the trained machine folds
into one weight per subsequence, and scoring a corpus takes one pass over its
letters.

Labels are known for documents, while an insult sits in one sentence. So each
sentence is judged by its worst word, a toxic document by its worst sentence,
and the machine is trained again on the words found that way.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from commentlab.llm.text_arrays import LOWER, Texts, blocks, ranges, span_hashes
from commentlab.llm.training import labelled_texts

#: Labelled documents to learn from, at most (chosen by a hash of their ids).
TRAINING_ROWS = 4_000
LANDMARKS, ROUNDS, WORST = 256, 2, 3
DECAY, REACH = 0.6, 3
#: Letters whose subsequences are in memory at once.
SLICE = 1 << 18

#: Letters a to z are 1 to 26, all characters outside ASCII 27; what is 0 may stand inside a word and is skipped.
LETTER = np.zeros(256, dtype=np.uint8)
LETTER[97:123] = np.arange(1, 27)
LETTER[192:] = 27
BASE = 28
#: White space and the ends of sentences part words.
ENDS = np.zeros(256, dtype=bool)
ENDS[[9, 10, 11, 12, 13, 32]] = True
ENDS_SENTENCE = np.zeros(256, dtype=bool)
ENDS_SENTENCE[list(b".!?\n")] = True


@dataclass
class Words:
    """Letters of all words of some texts, one word after another."""

    letters: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray
    text: np.ndarray
    sentence: np.ndarray

    def subsequences(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(word, code, weight) of every three-letter subsequence within reach."""
        letters, word = self.letters.astype(np.int64), np.repeat(np.arange(len(self.starts)), self.sizes)
        out = []
        for i in range(1, REACH + 1):
            for j in range(i + 1, i + REACH + 1):
                if len(letters) > j:
                    at = np.flatnonzero(word[j:] == word[:-j])
                    code = (letters[at] * BASE + letters[at + i]) * BASE + letters[at + j]
                    out.append((word[at], code, np.full(len(at), DECAY ** (j - 2))))
        return tuple(map(np.concatenate, zip(*out))) if out else (np.zeros(0, int), np.zeros(0, int), np.zeros(0))

    def scores(self, table: np.ndarray) -> np.ndarray:
        """Sum of a table's weights over each word's subsequences, divided by the word's norm."""
        out = [np.zeros(0)]
        for rows in np.array_split(np.arange(len(self.starts)), 1 + len(self.letters) // SLICE):
            word, code, weight = self.some(rows).subsequences()
            total, norm = (np.bincount(word, weights=w, minlength=len(rows)) for w in (weight * table[code], weight ** 2))
            out.append(total / np.sqrt(1 + norm))
        return np.concatenate(out)

    def some(self, rows: np.ndarray) -> Words:
        sizes = self.sizes[rows]
        return Words(self.letters[ranges(self.starts[rows], sizes)], np.cumsum(sizes) - sizes, sizes, self.text[rows],
                     self.sentence[rows])


def words_of(texts: Texts) -> Words:
    """Lower-cased words without the characters inserted in them; single letters in a row make one word."""
    data = LOWER[texts.data]
    starts, ends = texts.spans(~ENDS[data])
    letters = LETTER[data]
    kept = np.concatenate(([0], np.cumsum(letters > 0)))
    sizes = kept[ends] - kept[starts]
    starts, ends, sizes = starts[sizes > 0], ends[sizes > 0], sizes[sizes > 0]
    text = texts.text_of(starts)
    closes = np.concatenate(([0], np.cumsum(ENDS_SENTENCE[data])))
    joined = np.zeros(len(starts), dtype=bool)
    joined[1:] = (sizes[1:] == 1) & (sizes[:-1] == 1) & (text[1:] == text[:-1])
    first = np.flatnonzero(~joined)
    sizes = np.add.reduceat(sizes, first) if len(first) else sizes
    return Words(letters[letters > 0], np.cumsum(sizes) - sizes, sizes, text[first], closes[starts[first]])


@dataclass
class ToxicityModel:
    """One weight per subsequence, and the curve from a text's worst word to a probability."""

    table: np.ndarray
    curve: np.ndarray

    def score(self, texts: Texts) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.evidence(texts) @ self.curve, -30, 30)))

    def evidence(self, texts: Texts) -> np.ndarray:
        """Worst word score, number of words (logarithm) and 1 for each text."""
        words = words_of(texts)
        worst = np.full(len(texts), -3.0)
        np.maximum.at(worst, words.text, words.scores(self.table))
        return np.column_stack([worst, np.log1p(np.bincount(words.text, minlength=len(texts))), np.ones(len(texts))])


def _profiles(words: Words, column: np.ndarray) -> np.ndarray:
    """Each word's normed subsequence weights, one row per word; ``column`` places the codes, -1 leaves one out."""
    word, code, weight = words.subsequences()
    norm = np.sqrt(1 + np.bincount(word, weights=weight ** 2, minlength=len(words.starts)))
    width, used = int(column.max()) + 1, column[code] >= 0
    cell = word[used] * width + column[code[used]]
    return np.bincount(cell, weights=(weight / norm[word])[used], minlength=len(words.starts) * width).reshape(-1, width)


def _svm(x: np.ndarray, y: np.ndarray, weight: np.ndarray, ridge: float = 1.0) -> np.ndarray:
    """Linear support vector machine with squared hinge loss, by Newton steps."""
    w = np.zeros(x.shape[1])
    for _ in range(20):
        inside = y * (x @ w) < 1
        a = x[inside] * weight[inside, None]
        new = np.linalg.solve(a.T @ x[inside] + ridge * np.eye(x.shape[1]), a.T @ y[inside])
        if np.allclose(new, w, atol=1e-6):
            break
        w = new
    return w


def _logistic(x: np.ndarray, y: np.ndarray, weight: np.ndarray) -> np.ndarray:
    w = np.zeros(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        w += np.linalg.solve((x * (weight * p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(x.shape[1]), x.T @ (weight * (y - p)) - 1e-3 * w)
    return w


def words_of_all(column: pa.Array) -> tuple[Words, np.ndarray]:
    """The words of a whole column, and a hash of each."""
    parts, hashes, letters = [], [], 0
    for first, texts in blocks(column):
        w = words_of(texts)
        hashes.append(span_hashes(w.letters, w.starts, w.starts + w.sizes))
        parts.append((w.letters, w.starts + letters, w.sizes, w.text + first, w.sentence))
        letters += len(w.letters)
    return Words(*map(np.concatenate, zip(*parts))), np.concatenate(hashes)


def train(texts: pa.Array, labels: np.ndarray, weights: np.ndarray) -> ToxicityModel:
    """Fit on a sample of texts with labels 0 and 1; without both, every score is the label's share."""
    if len(set(labels.tolist())) < 2:
        share = (labels.sum() + 0.5) / (len(labels) + 1)
        return ToxicityModel(np.zeros(BASE ** 3), np.array([0, 0, np.log(share / (1 - share))]))
    words, names = words_of_all(texts)
    kinds, first, kind = np.unique(names, return_index=True, return_inverse=True)
    pairs = np.unique(kind * len(texts) + words.text)  # each word once per text
    toxic = labels[pairs % len(texts)] == 1
    in_toxic, in_clean = (np.bincount(pairs[m] // len(texts), minlength=len(kinds)) for m in (toxic, ~toxic))
    # How far a word's documents depart from the overall share of toxic ones.
    expected = (in_toxic + in_clean) * labels.mean()
    contrast = (in_toxic - expected) / np.sqrt(expected + 1)
    contrast[words.sizes[first] < 3] = 0
    told = np.argsort(-contrast, kind="stable")[:LANDMARKS // 4]
    random = np.random.default_rng(3).permutation(len(kinds))[:LANDMARKS - len(told)]
    chosen = words.some(first[np.concatenate([told, random])])
    codes = np.unique(chosen.subsequences()[1])
    column = np.full(BASE ** 3, -1)
    column[codes] = np.arange(len(codes))
    landmarks = _profiles(chosen, column)

    def spread(weights: np.ndarray) -> np.ndarray:
        """A table over all subsequences from weights of the landmarks."""
        table = np.zeros(BASE ** 3)
        table[codes] = landmarks.T @ weights
        return table

    values, vectors = np.linalg.eigh(landmarks @ landmarks.T)
    usable = values > 1e-4
    root = vectors[:, usable] / np.sqrt(values[usable])
    table = spread(np.concatenate([np.maximum(contrast[told], 0), np.zeros(len(random))]))
    for _ in range(ROUNDS):
        found = words.scores(table)
        order = np.lexsort((-found, words.sentence, words.text))
        sentence = words.text[order] * (int(words.sentence.max()) + 1) + words.sentence[order]
        order = order[np.diff(sentence, prepend=-1) != 0]  # the worst word of each sentence
        order = order[np.lexsort((-found[order], words.text[order]))]
        begins = np.searchsorted(words.text[order], words.text[order])
        rank = np.arange(len(order)) - begins
        order = order[rank < np.where(labels[words.text[order]] == 1, 1, WORST)]
        y = np.where(labels[words.text[order]] == 1, 1.0, -1.0)
        z = np.concatenate([_profiles(words.some(part), column) @ landmarks.T
                            for part in np.array_split(order, 1 + len(order) // 1000)]) @ root
        w = _svm(np.column_stack([z, np.ones(len(z))]), y, np.where(y > 0, (y < 0).sum() / max(1, (y > 0).sum()) / 2, 1.0))
        table = spread(root @ w[:-1])
    model = ToxicityModel(table, np.zeros(3))
    model.curve = _logistic(np.concatenate([model.evidence(t) for _, t in blocks(texts)]), labels, weights)
    return model


def fit(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Learn from a bounded sample of ``labels`` (doc_id, toxic) and the documents' whole texts."""
    rows = labelled_texts(docs, labels, "toxic", TRAINING_ROWS).toArrow()
    if not len(rows):
        return ToxicityModel(np.zeros(BASE ** 3), np.zeros(3))
    return train(rows["text"].combine_chunks(), rows["label"].to_numpy(), rows["weight"].to_numpy())


def score(model: ToxicityModel, text: Column) -> Column:
    """Probability that a whole text is toxic; NULL counts as empty."""
    shared = model

    @F.arrow_udf("double")
    def run(texts: pa.Array) -> pa.Array:
        return pa.array(np.concatenate([np.zeros(0), *(shared.score(t) for _, t in blocks(texts, 1 << 18))]))

    return run(text.cast("string"))
