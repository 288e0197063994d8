"""Ranked search of many documents for many items at once, through trees of documents.

Documents are reduced to the terms that some item asks for. In each block of
documents these term vectors, ordered by falling document frequency, make a
tree in which equal beginnings share a path. A subtree knows the greatest count
of every term and the least length norm below it, which bound the score of all
its documents. A depth-first search per item skips the subtrees that cannot
reach the best scores found so far. Spark merges the best of all blocks.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from commentlab.llm.text_arrays import LOWER, Texts, blocks, ranges, span_hashes
from commentlab.session import scratch_path

#: Terms of items that are searched together; more items take further passes.
ITEM_TERMS = 50_000
#: Entries of term vectors in one tree, and cells of its table of greatest counts.
BLOCK_ENTRIES, TABLE_CELLS = 4_000_000, 1 << 24
#: Documents in a leaf, unless the table would grow too large or they are equal.
LEAF_DOCS = 32
#: Subtrees that are opened at once.
STEP = 64
#: Weights are in thousandths, saturated counts in parts of SCALE.
WEIGHT, SCALE = 1000, 1_000_000_000

#: Bytes of terms: digits, ASCII letters and everything outside ASCII.
TERM_BYTE = np.zeros(256, dtype=bool)
TERM_BYTE[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = True


def terms_of(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """(text, hash) of every term in order; terms are runs of letters and digits, with A-Z lower-cased."""
    lower = LOWER[texts.data]
    starts, ends = texts.spans(TERM_BYTE[lower])
    return texts.text_of(starts), span_hashes(lower, starts, ends)


def item_terms(items: DataFrame) -> DataFrame:
    """(item_id, hash) of the distinct terms of each item; rows with equal ids make one item."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in blocks(batch.column(1)):
                of, hashes = terms_of(texts)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(first + of)), pa.array(hashes.view(np.int64))], names=["item_id", "hash"])

    return items.select(F.col("item_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        run, "item_id long, hash long").distinct()


def term_vectors(docs: DataFrame, vocabulary: np.ndarray) -> DataFrame:
    """(doc_id, n, terms, counts) of every document: all its terms counted, and those of the sorted vocabulary listed."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in blocks(batch.column(1)):
                of, hashes = terms_of(texts)
                at = np.minimum(np.searchsorted(vocabulary, hashes), len(vocabulary) - 1)
                known = vocabulary[at] == hashes
                cells, counts = np.unique(of[known] * len(vocabulary) + at[known], return_counts=True)
                offsets = np.searchsorted(cells, np.arange(len(texts) + 1) * len(vocabulary)).astype(np.int32)
                lists = [pa.ListArray.from_arrays(offsets, pa.array((x).astype(np.int32)))
                         for x in (cells % len(vocabulary), counts)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, len(texts)), pa.array(np.bincount(of, minlength=len(texts))), *lists],
                    names=["doc_id", "n", "terms", "counts"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        run, "doc_id long, n long, terms array<int>, counts array<int>")


def saturated(counts: np.ndarray, norms: np.ndarray) -> np.ndarray:
    return SCALE * counts // (1000 * counts + 20 * norms)


@dataclass
class Tree:
    """A block of documents in the order of their term vectors, and the subtrees over them.

    Node k covers the documents ``low[k]`` to ``high[k]``; its children, if it
    has any, are ``children[k]``. ``most`` has the greatest count of each term
    below a node, ``norm`` the least length norm.
    """

    ids: np.ndarray
    first: np.ndarray
    terms: np.ndarray
    values: np.ndarray
    low: np.ndarray
    high: np.ndarray
    children: list[np.ndarray]
    most: np.ndarray
    norm: np.ndarray


def build_tree(ids: np.ndarray, norms: np.ndarray, sizes: np.ndarray, terms: np.ndarray, counts: np.ndarray,
               n_terms: int, leaf_docs: int = LEAF_DOCS) -> Tree:
    """``terms`` are numbered by falling document frequency; ``sizes`` says how many each document has."""
    of = np.repeat(np.arange(len(ids)), sizes)
    order = np.lexsort((terms, of))
    terms, counts = terms[order], counts[order]
    first = np.concatenate(([0], np.cumsum(sizes)))
    raw = terms.astype(">u4").tobytes()
    cuts = (4 * first).tolist()
    paths = [raw[a:b] for a, b in zip(cuts, cuts[1:])]
    docs = np.array(sorted(range(len(ids)), key=paths.__getitem__), dtype=np.int64)
    entries = ranges(first[docs], sizes[docs])
    ids, norms, sizes, terms, counts = ids[docs], norms[docs], sizes[docs], terms[entries], counts[entries].astype(np.int64)
    first = np.concatenate(([0], np.cumsum(sizes)))
    leaf_docs = max(leaf_docs, 4 * len(ids) * n_terms // TABLE_CELLS)

    nodes, children, todo = [(0, len(ids))], [np.zeros(0, np.int64)], [(0, 0)]
    while todo:
        node, depth = todo.pop()
        low, high = nodes[node]
        if high - low <= leaf_docs:
            continue
        while True:  # down the path that all documents share
            after = first[low:high] + depth
            ended = sizes[low:high] <= depth
            following = np.where(ended, -1, terms[np.minimum(after, len(terms) - 1)])
            if following[0] != following[-1] or following[-1] < 0:
                break
            depth += 1
        if following[-1] < 0:  # equal vectors
            continue
        edges = [0, *(np.flatnonzero(np.diff(following)) + 1).tolist(), high - low]
        parts, begin = [], 0
        for a, b in zip(edges[1:], [*edges[2:], None]):  # small neighbours share a leaf
            if b is None or b - begin > leaf_docs:
                parts.append((low + begin, low + a))
                begin = a
        children[node] = np.arange(len(nodes), len(nodes) + len(parts))
        todo += [(len(nodes) + k, depth) for k in range(len(parts))]
        nodes += parts
        children += [np.zeros(0, np.int64)] * len(parts)

    low, high = np.array(nodes).T
    most, norm = np.zeros((len(nodes), n_terms), dtype=np.int32), np.full(len(nodes), np.iinfo(np.int64).max)
    leaves = np.array([k for k in range(len(nodes)) if not len(children[k])])
    leaves = leaves[np.argsort(low[leaves])]
    leaf_of = np.repeat(leaves, (high - low)[leaves])
    np.maximum.at(most.reshape(-1), np.repeat(leaf_of, sizes) * n_terms + terms, counts.astype(np.int32))
    np.minimum.at(norm, leaf_of, norms)
    for k in reversed(range(len(nodes))):
        if len(children[k]):
            most[k], norm[k] = most[children[k]].max(axis=0), norm[children[k]].min()
    return Tree(ids, first, terms, saturated(counts, np.repeat(norms, sizes)), low, high, children, most, norm)


@dataclass
class Best:
    """The best documents found for an item, best first; equal scores by ascending id."""

    size: int
    scores: np.ndarray
    ids: np.ndarray

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        good = scores >= max(1, self.least)
        scores, ids = np.concatenate([self.scores, scores[good]]), np.concatenate([self.ids, ids[good]])
        order = np.lexsort((ids, -scores))[:self.size]
        self.scores, self.ids = scores[order], ids[order]

    @property
    def least(self) -> int:
        """What a document has to score to be among the best."""
        return int(self.scores[-1]) if len(self.scores) == self.size else 1


def search(tree: Tree, terms: np.ndarray, weights: np.ndarray, best: Best) -> None:
    """Add the tree's best documents for the terms; ``weights`` has an entry for every term of the tree."""
    wanted = np.zeros(len(weights), dtype=np.int64)
    wanted[terms] = weights[terms]

    def bounds(nodes: np.ndarray) -> np.ndarray:
        most = tree.most[np.ix_(nodes, terms)].astype(np.int64)
        return saturated(most, tree.norm[nodes][:, None]) @ weights[terms]

    stack = [(np.zeros(1, dtype=np.int64), bounds(np.zeros(1, dtype=np.int64)))]
    while stack:
        nodes, bound = stack.pop()
        keep = bound >= best.least
        nodes, bound = nodes[keep], bound[keep]
        if not len(nodes):
            continue
        order = np.argsort(-bound, kind="stable")
        if len(order) > STEP:
            stack.append((nodes[order[STEP:]], bound[order[STEP:]]))
        nodes = nodes[order[:STEP]]
        inner = [tree.children[k] for k in nodes.tolist() if len(tree.children[k])]
        leaves = nodes[[not len(tree.children[k]) for k in nodes.tolist()]]
        if len(leaves):
            docs = ranges(tree.low[leaves], (tree.high - tree.low)[leaves])
            sizes = np.diff(tree.first)[docs]
            entries = ranges(tree.first[docs], sizes)
            # Sums stay far below 2**53, so that doubles hold them exactly.
            scores = np.bincount(np.repeat(np.arange(len(docs)), sizes), minlength=len(docs),
                                 weights=wanted[tree.terms[entries]] * tree.values[entries])
            best.add(scores.astype(np.int64), tree.ids[docs])
        if inner:
            below = np.concatenate(inner)
            stack.append((below, bounds(below)))


def best_documents(vectors: DataFrame, items: dict[int | None, np.ndarray], n_terms: int, top: int) -> DataFrame:
    """(item_id, doc_id, score): the ``top`` documents of every task for every item. Items list term numbers."""
    n, length = vectors.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
    frequency = np.zeros(n_terms, dtype=np.int64)
    # One row per term of the items at most.
    for r in vectors.select(F.explode("terms").alias("term")).groupBy("term").count().toLocalIterator():
        frequency[r["term"]] = r["count"]
    order = np.argsort(-frequency, kind="stable")
    number = np.argsort(order)
    weights = np.array([math.floor(WEIGHT * math.log((2 * n + 2) / (2 * f + 1))) for f in frequency[order].tolist()],
                       dtype=np.int64)
    wanted = {k: np.sort(number[v]) for k, v in items.items()}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = {k: Best(top, np.zeros(0, np.int64), np.zeros(0, np.int64)) for k in wanted}

        def search_all(rows: pa.Table) -> None:
            lists = rows["terms"].combine_chunks()
            sizes = np.diff(lists.offsets.to_numpy()).astype(np.int64)
            norms = 50 + 50 * rows["n"].to_numpy() * n // length
            tree = build_tree(rows["doc_id"].fill_null(NO_ID).to_numpy(), norms, sizes, number[lists.flatten().to_numpy()],
                              rows["counts"].combine_chunks().flatten().to_numpy(), n_terms)
            for k, terms in wanted.items():
                search(tree, terms, weights, best[k])

        pending, entries = [], 0
        for batch in batches:
            for row in range(0, len(batch), 1000):
                part = pa.Table.from_batches([batch.slice(row, 1000)])
                pending.append(part)
                entries += len(part["terms"].combine_chunks().flatten())
                if entries >= BLOCK_ENTRIES:
                    search_all(pa.concat_tables(pending))
                    pending, entries = [], 0
        if pending:
            search_all(pa.concat_tables(pending))
        for k, found in best.items():
            yield pa.RecordBatch.from_arrays(
                [pa.array([k] * len(found.ids), pa.int64()), pa.array(found.ids, mask=found.ids == NO_ID), pa.array(found.scores)],
                names=["item_id", "doc_id", "score"])

    return vectors.filter(F.size("terms") > 0).mapInArrow(run, "item_id long, doc_id long, score long")


#: Stands for a missing doc_id inside a task and sorts behind all others.
NO_ID = np.iinfo(np.int64).max


def ranked(docs: DataFrame, items: DataFrame, top: int = 50) -> DataFrame:
    """(item_id, rank, doc_id, score): the ``top`` best documents for each item, rank 1 first.

    The score sums, over an item's distinct terms, a weight that falls with the
    number of documents that hold the term, times the term's count, saturated
    the sooner the shorter the document. Equal scores rank by ascending doc_id,
    a missing one last. Documents without any of the terms, and NULL or empty
    texts, are not listed; an item without terms has no rows. Repeated rows are
    ranked one by one, and rows with equal item_ids make one item.
    """
    spark, path = docs.sparkSession, scratch_path(docs.sparkSession, "search")
    item_terms(items).write.parquet(f"{path}/items")
    asked = spark.read.parquet(f"{path}/items")
    passes = 1 + asked.count() // ITEM_TERMS
    for k in range(passes):
        rows = asked.filter(F.pmod(F.xxhash64("item_id"), F.lit(passes)) == k).toArrow()
        vocabulary = np.unique(rows["hash"].to_numpy().view(np.uint64))
        wanted: dict[int | None, list[int]] = {}
        for item, term in zip(rows["item_id"].to_pylist(), np.searchsorted(vocabulary, rows["hash"].to_numpy().view(np.uint64))):
            wanted.setdefault(item, []).append(term)
        if not wanted:
            continue
        term_vectors(docs, vocabulary).write.parquet(f"{path}/vectors-{k}")
        found = best_documents(spark.read.parquet(f"{path}/vectors-{k}"),
                               {i: np.array(t) for i, t in wanted.items()}, len(vocabulary), top)
        found.write.mode("append").parquet(f"{path}/found")
    spark.createDataFrame([], "item_id long, doc_id long, score long").write.mode("append").parquet(f"{path}/found")
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    return spark.read.parquet(f"{path}/found").select("item_id", F.row_number().over(order).alias("rank"), "doc_id", "score") \
        .filter(F.col("rank") <= top)
