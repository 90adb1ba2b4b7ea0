"""Overlapping tokens of two tokenizers against a count pair by pair."""

import hashlib
import os
import random
from collections import Counter, defaultdict

import pytest
import sentencepiece
from tokenizers import Tokenizer

from casewise.llm import token_links


@pytest.fixture(scope="module")
def sides():
    folder = os.environ["TOKENIZER_DIR"]
    a = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    return a, b


def tokens_of(text, sides):
    """(id, bytes) of both sides; the first side's bytes come from its own offsets in the text."""
    a, b = sides
    whole = " " + text
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [n for n in range(256) if n not in plain]
    byte = lambda c: ord(c) if ord(c) in plain else others[ord(c) - 256]
    first = a.encode(whole, add_special_tokens=False)
    first = [(i, bytes(map(byte, t))) for i, t in zip(first.ids, first.tokens)]
    second = [(i, bytes.fromhex(p[3:-1]) if b.is_byte(i) else p.replace("▁", " ").encode())
              for i in b.encode(text) for p in [b.id_to_piece(i)]]
    if not text or any(b"".join(t for _, t in side) != whole.encode() for side in (first, second)):
        return [], []
    return first, second


def by_hand(texts, sides):
    spans = []
    for text in texts:
        own = []
        for side in tokens_of(text or "", sides):
            at, placed = 0, []
            for i, t in side:
                placed.append((i, at, at + len(t)))
                at += len(t)
            own.append(placed)
        spans.append(own)
    links = [[(i, j) for i, s, e in a for j, t, f in b if s < f and t < e] for a, b in spans]
    holders = Counter(pair for own in links for pair in set(own))
    highest = defaultdict(int)
    for (i, _), n in holders.items():
        highest[i] = max(highest[i], n)
    out = []
    for (a, b), own in zip(spans, links):
        ends = sorted({e for _, _, e in a} & {e for _, _, e in b})
        groups, start = [], 0
        for end in ends:
            groups.append("|".join(",".join(str(i) for i, s, e in side if start <= s and e <= end) for side in (a, b)))
            start = end
        digest = hashlib.sha256(";".join(groups).encode()).hexdigest() if a else ""
        out.append((len(a), len(b), len(groups), len(own), sum(holders[p] == highest[p[0]] for p in own),
                    sum(holders[p] for p in own), digest))
    return out


@pytest.mark.parametrize("small", [False, True])
def test_links_equal_a_count_pair_by_pair(spark, sides, monkeypatch, small):
    if small:
        monkeypatch.setattr(token_links, "RUN_CHARS", 3000)
        monkeypatch.setattr(token_links, "LINKED_CHARS", 200)
        monkeypatch.setattr(token_links, "PIECE_PAIRS", 3)
        monkeypatch.setattr(token_links, "MERGED_PAIRS", 10)
    rng = random.Random(5)
    words = ["the", "Internationalisation", "naïve", "日本語", "🙂", "<|endoftext|>", "</s>", "  ", "\n", "12345", "▁", "é"]
    texts = [" ".join(rng.choices(words[:10], k=rng.randint(1, 30))) for _ in range(40)]
    texts += [None, "", " ", "▁x", "é", "same text", "same text", "ends in a space ", "two  \n ", "a" * 3000]
    docs = [(n, text, "clash") for n, text in enumerate(texts)]
    frame = spark.createDataFrame(docs, "doc_id long, text string, n_a string").repartition(3)
    found = [tuple(r)[1:] for r in token_links.link_tokens(frame).orderBy("doc_id").collect()]
    assert found == by_hand(texts, sides)


def test_empty_tables_and_texts(spark):
    frame = spark.createDataFrame([(None, None), (None, "")], "doc_id long, text string")
    assert [tuple(r) for r in token_links.link_tokens(frame).collect()] == [(None, 0, 0, 0, 0, 0, 0, "")] * 2
    assert token_links.link_tokens(frame.limit(0)).count() == 0
