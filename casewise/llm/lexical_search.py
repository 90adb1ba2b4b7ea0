"""Ranked lexical search by two trees: one over the items, one over the documents.

A document's entry for a term grows with the term's share of its text and an
item's with the term's rarity; the score is the sum of their products.  A node of
either tree holds the highest entry of each term among its members, so the product
of two nodes bounds the score of every pair below them.  A pair of nodes whose
bound is under the weakest k-th score found so far for its items is left out as a
whole, which loses no result.  Members are ordered by their weightiest term, so
that neighbours share terms and bounds are tight.

Texts are counted once: packs of documents keep the items' terms only.  Items go
in batches of bounded size, as their terms travel to every task.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from casewise.session import stored

#: Text of the items that are searched together, in bytes.
BATCH_BYTES = 1 << 18
#: Entries of a block of documents, over all terms of a batch.
BLOCK_CELLS = 4_000_000
PACK_DOCS = 2048
LEAF_DOCS, LEAF_ITEMS, FAN = 16, 8, 8

#: Letters, digits and all characters beyond ASCII, lower-cased from A to Z; other bytes become spaces.
WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32
                   for b in range(256))

PACK = "ids binary, lengths binary, sizes binary, terms binary, times binary, docs long, words long, holders array<long>"
FOUND = "item long, doc_id long, score long"


def words(text: bytes | None) -> list[bytes]:
    return text.translate(WORD_BYTES).split() if text else []


def count_terms(number: dict[bytes, int]):
    """Packs of documents: how often each holds the numbered terms, and totals over all documents."""
    def pack(part: pd.DataFrame) -> dict:
        ids, lengths, sizes, terms, times = [], [], [], [], []
        holders, docs, total = np.zeros(len(number), np.int64), 0, 0
        for doc_id, text in zip(part["doc_id"], part["text"]):
            found = words(text)
            docs, total = docs + bool(found), total + len(found)
            held = Counter(map(number.get, found))
            held.pop(None, None)
            holders[list(held)] += 1
            if held and not pd.isna(doc_id):
                ids.append(int(doc_id))
                lengths.append(len(found))
                sizes.append(len(held))
                terms.extend(held)
                times.extend(held.values())
        arrays = {"ids": ids, "lengths": lengths, "sizes": sizes, "terms": terms, "times": times}
        return {name: np.array(values, np.int64).tobytes() for name, values in arrays.items()} | {
            "docs": docs, "words": total, "holders": holders}

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start in range(0, len(batch), PACK_DOCS):
                yield pd.DataFrame([pack(batch.iloc[start:start + PACK_DOCS])])
    return count


def maxima(rows: np.ndarray, size: int) -> np.ndarray:
    """Highest entries of every ``size`` neighbouring rows."""
    return np.maximum.reduceat(rows, np.arange(0, len(rows), size), axis=0)


def by_weightiest_term(rows: np.ndarray) -> np.ndarray:
    top = rows.argmax(axis=1)
    return np.lexsort((-rows[np.arange(len(rows)), top], top))


def children(nodes: np.ndarray, count: int, fan: int = FAN) -> np.ndarray:
    """Numbers of the nodes or members below ``nodes``, of which there are ``count``."""
    below = (nodes[:, None] * fan + np.arange(fan)).ravel()
    return below[below < count]


class ItemTree:
    """Items in order of their weightiest term, with the best ``k`` documents of each so far."""

    def __init__(self, weights: np.ndarray, k: int):
        self.order = by_weightiest_term(weights)
        self.rows = weights[self.order]
        self.leaves = maxima(self.rows, LEAF_ITEMS)
        self.tops = maxima(self.leaves, FAN)
        self.best = [(np.zeros(0, np.int64), np.zeros(0, np.int64)) for _ in self.rows]
        self.kth = np.ones(len(self.rows), np.int64)  # a score must be above 0
        self.k = k
        self.scored = 0

    def weakest(self, first: int, end: int) -> int:
        return self.kth[first:end].min()

    def keep(self, item: int, scores: np.ndarray, docs: np.ndarray) -> None:
        own = [np.concatenate(pair) for pair in zip(self.best[item], (scores, docs))]
        order = np.lexsort((own[1], -own[0]))[:self.k]
        self.best[item] = own[0][order], own[1][order]
        if len(order) == self.k:
            self.kth[item] = self.best[item][0][-1]

    def search(self, entries: np.ndarray, docs: np.ndarray) -> None:
        """Bring in a block of documents: rows of ``entries`` by term, and their ids."""
        order = by_weightiest_term(entries * self.rows.max(axis=0))
        entries, docs = entries[order], docs[order]
        leaves = maxima(entries, LEAF_DOCS)
        middles = maxima(leaves, FAN)
        for top, bound in enumerate(self.tops @ middles.T):
            items = top * FAN * LEAF_ITEMS
            near = np.flatnonzero(bound >= self.weakest(items, items + FAN * LEAF_ITEMS))
            for leaf in children(np.array([top]), len(self.leaves)) if len(near) else ():
                self._search_leaf(leaf, near, middles, leaves, entries, docs)

    def _search_leaf(self, leaf: int, near: np.ndarray, middles: np.ndarray, leaves: np.ndarray, entries: np.ndarray,
                     docs: np.ndarray) -> None:
        first, end = leaf * LEAF_ITEMS, min((leaf + 1) * LEAF_ITEMS, len(self.rows))
        near = near[middles[near] @ self.leaves[leaf] >= self.weakest(first, end)]
        near = children(near, len(leaves))
        bound = leaves[near] @ self.leaves[leaf]
        order = np.argsort(-bound, kind="stable")
        near, bound = near[order], bound[order]
        size = 1  # the most promising documents first, as they raise the k-th scores
        while len(near) and bound[0] >= self.weakest(first, end):
            part = children(near[:size], len(docs), LEAF_DOCS)
            scores = (self.rows[first:end] @ entries[part].T).astype(np.int64)
            self.scored += scores.size
            for item, row in enumerate(scores, first):
                good = np.flatnonzero(row >= self.kth[item])
                if len(good):
                    self.keep(item, row[good], docs[part[good]])
            near, bound, size = near[size:], bound[size:], size * 4


def entries_of(pack, docs: int, total: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, term and whole-number entry of every term that a pack's documents hold."""
    lengths, sizes, term, times = (np.frombuffer(getattr(pack, c), np.int64) for c in ("lengths", "sizes", "terms", "times"))
    damp = 25 + (75 * lengths * docs) // total
    row = np.repeat(np.arange(len(sizes)), sizes)
    return row, term, (1_000_000_000 * times) // (1000 * times + 8 * damp[row])


def search_packs(weights: np.ndarray, docs: int, total: int, k: int):
    """The best ``k`` documents of every item among the packs of a task."""
    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tree = ItemTree(weights, k)
        step = max(LEAF_DOCS, BLOCK_CELLS // weights.shape[1])
        for batch in batches:
            for pack in batch.itertuples(index=False):
                ids = np.frombuffer(pack.ids, np.int64)
                row, term, entry = entries_of(pack, docs, total)
                for start in range(0, len(ids), step):
                    own = slice(*np.searchsorted(row, [start, start + step]))
                    block = np.zeros((min(step, len(ids) - start), weights.shape[1]), weights.dtype)
                    block[row[own] - start, term[own]] = entry[own]
                    tree.search(block, ids[start:start + step])
        for place, (scores, found) in zip(tree.order, tree.best):
            yield pd.DataFrame({"item": place, "doc_id": found, "score": scores})
    return search


def rank_documents(documents: DataFrame, items: DataFrame, k: int, id_col: str = "doc_id", text_col: str = "text",
                   item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """The ``k`` documents with the highest score above 0 for every item.

    Returns ``item_id``, ``rank`` from 1, ``doc_id`` and ``score``; ties go to the
    smaller id.  A null or empty text has no terms: such an item has no results, and
    such a document counts nowhere.  A document without an id counts towards the
    statistics but is not returned; a repeated document row is ranked each time.  A
    repeated item id is searched once, with its smallest text.  Other columns are
    ignored, and empty tables give no rows.
    """
    texts = documents.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("binary").alias("text"))
    asked = stored(items.groupBy(F.col(item_col).alias("item_id")).agg(F.min(item_text_col).cast("binary").alias("text"))
                   .where("length(text) > 0"), "search-items")
    size = asked.agg(F.sum(F.length("text"))).first()[0] or 0
    batches = max(1, -(-size // BATCH_BYTES))
    found = None
    for number in range(batches):
        part = asked.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(batches)) == number).toPandas()
        ranked = _rank_batch(texts, part, k)
        found = ranked if found is None else found.unionByName(ranked)
    return found


def _rank_batch(texts: DataFrame, items: pd.DataFrame, k: int) -> DataFrame:
    spark = texts.sparkSession
    held = [Counter(words(text)) for text in items["text"]]
    number = {term: n for n, term in enumerate(sorted(set().union(*held)))}
    if number:
        packs = stored(texts.mapInPandas(count_terms(number), PACK), "term-packs")
        docs, total = packs.agg(F.sum("docs"), F.sum("words")).first()
        holders = np.zeros(len(number), np.int64)
        for place, n in packs.select(F.posexplode("holders").alias("term", "n")).groupBy("term").agg(F.sum("n")).collect():
            holders[place] = n
    if not number or not docs:
        return spark.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    rarity = np.array([math.floor(1000 * math.log((2 * docs + 2) / (2 * n + 1))) for n in holders.tolist()])
    weights = np.zeros((len(held), len(number)), np.int64)
    for row, terms in enumerate(held):
        for term, n in terms.items():
            weights[row, number[term]] = n * rarity[number[term]]
    # Doubles multiply faster and are exact up to 2^53; an entry stays below a million.
    if weights.sum(axis=1).max() * 1_000_000 < 2 ** 53:
        weights = weights.astype(np.float64)
    best = packs.drop("docs", "words", "holders").mapInPandas(search_packs(weights, docs, total, k), FOUND)
    order = Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")
    best = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    names = spark.createDataFrame([(n, None if pd.isna(i) else int(i)) for n, i in enumerate(items["item_id"])],
                                  "item long, item_id long")
    return best.join(names, "item").select("item_id", "rank", "doc_id", "score")
