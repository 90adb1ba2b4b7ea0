"""Ranked lexical search against scores worked out pair by pair."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from casewise.llm import lexical_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def by_hand(docs, items, k):
    texts = [(i, terms(t)) for i, t in docs]
    n_docs, total = sum(bool(t) for _, t in texts), sum(len(t) for _, t in texts)
    holders = Counter(t for _, held in texts for t in set(held))
    out = []
    for item, text in items:
        scored = []
        for doc, held in texts:
            score = 0
            for t in terms(text) if held else ():
                weight = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holders[t] + 1)))
                m = 100 - 75 + 75 * len(held) * n_docs // total
                score += weight * (1_000_000_000 * held.count(t) // (1000 * held.count(t) + 8 * m))
            if score > 0 and doc is not None:
                scored.append((-score, doc))
        out += [(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scored)[:k], 1)]
    return sorted(out)


@pytest.fixture(scope="module")
def corpus():
    rng = random.Random(3)
    vocabulary = [f"w{n}" for n in range(60)] + ["Straße", "École", "co-op", "x_y", "日本"]
    docs = [(n, " ".join(rng.choices(vocabulary, range(1, 66), k=rng.randint(1, 40)))) for n in range(300)]
    docs += [(300, None), (301, ""), (302, "..."), (None, "w1 w2 w3"), (5, docs[5][1]), (303, "w1 " * 5000)]
    items = [(n, " ".join(rng.choices(vocabulary, k=rng.randint(1, 12)))) for n in range(90)]
    return docs, items + [(90, None), (91, "absent"), (92, "W1 w1 w1")]


def test_ranks_equal_pairwise_scores(spark, corpus):
    docs, items = corpus
    frame = spark.createDataFrame([(*d, "x") for d in docs], "doc_id long, text string, score string").repartition(3)
    found = lexical_search.rank_documents(frame, spark.createDataFrame(items, "item_id long, text string"), 4)
    assert sorted(map(tuple, found.collect())) == by_hand(docs, items, 4)


def test_bounds_prune_pairs_of_nodes():
    # One group of documents shares no term with the other items, so most pairs are never scored.
    items = np.kron(np.eye(8), np.ones((8, 4))) * 1000.0
    docs = np.kron(np.eye(8), np.ones((128, 4))) * np.arange(1, 1025)[:, None]
    tree = lexical_search.ItemTree(items, 3)
    tree.search(docs, np.arange(1024))
    assert tree.scored < 0.05 * len(items) * len(docs)
    for place, item in enumerate(tree.order):
        expected = sorted(((-s, d) for d, s in enumerate(docs @ items[item])))[:3]
        assert [(-s, d) for s, d in zip(*tree.best[place])] == expected


def test_batches_of_items_and_empty_tables(spark, corpus, monkeypatch):
    docs, items = corpus
    monkeypatch.setattr(lexical_search, "BATCH_BYTES", 1500)
    frame = spark.createDataFrame(docs, "doc_id long, text string")
    asked = spark.createDataFrame(items, "item_id long, text string")
    assert sorted(map(tuple, lexical_search.rank_documents(frame, asked, 2).collect())) == by_hand(docs, items, 2)
    assert lexical_search.rank_documents(frame.limit(0), asked, 2).count() == 0
    assert lexical_search.rank_documents(frame, asked.limit(0), 2).count() == 0
