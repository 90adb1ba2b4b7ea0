"""Byte-pair encoding and decoding with a public tokenizer's vocabulary file.

A word is held as a row of part ids and, beside it, a row with the merge rank of each
part and the next.  The smallest rank is looked up, the boundary behind it is
deleted, and the two ranks next to it are refreshed, until no pair can merge.
Thousands of short words, which texts are made of, go through these steps at once;
a long word keeps its ranks in a heap instead, which gives the same parts.

Reads tokenizer files with NFC, white space and lower-case normalisation, a split
pattern, byte-level characters and an end-of-word suffix.  Characters that came
to Unicode in recent versions may be normalised or split differently than by other
readers of the same file, whose tables have another version.
"""

from __future__ import annotations

import hashlib
import heapq
import json
import os
import unicodedata
from collections.abc import Iterable, Iterator
from itertools import chain, groupby

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

NONE = np.iinfo(np.int32).max  # rank of a pair that doesn't merge
LONG_WORD = 48  # bytes
CACHED_WORDS = 200_000
GROUP_CHARS = 1 << 20  # texts encoded together
SEPARATORS = "\x1c\x1d\x1e\x1f"
SPACE = regex.compile(r"\s+")


def byte_characters() -> list[str]:
    """The printable character that stands for each byte in the vocabulary.

    Printable Latin-1 characters stand for themselves, the others for the
    characters from U+0100 on, in order.
    """
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b if b in plain else next(others)) for b in range(256)]


class Vocabulary:
    """Encodes texts to token ids, kept as little-endian 32-bit numbers.

    Words are cached by what stands between two white spaces, whose parts the split
    pattern tells; unknown words are merged together as rows of an array.
    """

    def __init__(self, tokenizer_json: str) -> None:
        spec = json.loads(tokenizer_json)
        ids, suffix = spec["model"]["vocab"], spec["model"]["end_of_word_suffix"] or ""
        merges = spec["model"]["merges"]
        pairs = np.array([ids[left] << 32 | ids[right] for left, right in merges])
        self.ranks = np.argsort(pairs, kind="stable")
        self.pairs = pairs[self.ranks]
        self.rank_of_pair = {(ids[left], ids[right]): rank for rank, (left, right) in enumerate(merges)}
        self.merged = np.array([ids[left + right] for left, right in merges])
        characters = byte_characters()
        self.first = np.array([ids[c] for c in characters])  # of a byte within a word, and at its end
        self.last = np.array([ids[c + suffix] for c in characters])
        self.pattern = regex.compile(spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        names = sorted(self.special, key=len, reverse=True)
        self.special_pattern = regex.compile("|".join(map(regex.escape, names)) or "(?!)")
        self.tokens = {i: t for t, i in chain(ids.items(), self.special.items())}
        self.known: dict[str, bytes] = {}

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pair = left.astype(np.int64) << 32 | right
        place = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        return np.where(self.pairs[place] == pair, self.ranks[place], NONE)

    def merge_short(self, words: list[bytes]) -> list[bytes]:
        """Token ids of words of similar length, one word in each row."""
        lengths = np.array(list(map(len, words)))
        column = np.arange(lengths.max() + 1)
        parts = np.full((len(words), len(column)), -1)
        parts[column < lengths[:, None]] = self.first[np.frombuffer(b"".join(words), np.uint8)]
        parts[np.arange(len(words)), lengths - 1] = self.last[[word[-1] for word in words]]
        ranks = self.rank(parts[:, :-1], parts[:, 1:])
        done = np.empty_like(parts)
        at = np.arange(len(words))  # the words that rows still stand for
        while len(at):
            lowest = ranks.argmin(axis=1)
            rows = np.arange(len(at))
            merging = ranks[rows, lowest] < NONE
            if not merging.all():
                done[at[~merging]] = parts[~merging]
                at, parts, ranks, lowest = at[merging], parts[merging], ranks[merging], lowest[merging]
                rows = rows[:len(at)]
            new = self.merged[ranks[rows, lowest]]
            # Delete the boundary behind the lowest rank, then refresh the ranks beside it.
            after = column[:-1] > lowest[:, None]
            parts[:, :-1] = np.where(after, parts[:, 1:], parts[:, :-1])
            parts[rows, lowest] = new
            ranks[:, :-1] = np.where(after[:, :-1], ranks[:, 1:], ranks[:, :-1])
            ranks[rows, lowest] = self.rank(new, parts[rows, lowest + 1])
            left = np.maximum(lowest - 1, 0)
            ranks[rows, left] = np.where(lowest > 0, self.rank(parts[rows, left], new), ranks[rows, left])
        ends = np.cumsum((done >= 0).sum(axis=1)) * 4
        flat = done[done >= 0].astype("<u4").tobytes()
        return [flat[start:end] for start, end in zip([0, *ends[:-1].tolist()], ends.tolist())]

    def merge_long(self, word: bytes) -> bytes:
        """The same merges of one word, lowest rank first and leftmost among equals, with linked parts."""
        parts = [*self.first[np.frombuffer(word[:-1], np.uint8)].tolist(), int(self.last[word[-1]])]
        end = len(parts)
        after, before = list(range(1, end + 1)), list(range(-1, end - 1))
        ranks = self.rank_of_pair
        queue = [(ranks[pair], i, *pair) for i, pair in enumerate(zip(parts, parts[1:])) if pair in ranks]
        heapq.heapify(queue)
        while queue:
            rank, i, left, right = heapq.heappop(queue)
            j = after[i]
            if parts[i] != left or j == end or parts[j] != right:
                continue  # one of the two has merged since
            parts[i], parts[j], after[i] = int(self.merged[rank]), -1, after[j]
            if after[i] < end:
                before[after[i]] = i
            for a, b in ((i, after[i]), (before[i], i)):
                if a >= 0 and b < end and (parts[a], parts[b]) in ranks:
                    heapq.heappush(queue, (ranks[parts[a], parts[b]], a, parts[a], parts[b]))
        return np.array([p for p in parts if p >= 0], "<u4").tobytes()

    def learn(self, words: set[str]) -> None:
        """Encode words that aren't known yet."""
        split = {word: [part.encode() for part in self.pattern.findall(word)] for word in words}
        parts = sorted(set(chain.from_iterable(split.values())), key=len)
        merged = {}
        for size, same in groupby(parts, lambda part: min(len(part), LONG_WORD) // 4):
            same = list(same)
            merged.update(zip(same, map(self.merge_long, same) if size == LONG_WORD // 4 else self.merge_short(same)))
        self.known.update((word, b"".join([merged[part] for part in found])) for word, found in split.items())

    def words_of(self, text: str) -> Iterator[list[str]]:
        """What stands between white spaces in the normalised text, in runs of bounded length."""
        # Lower case is taken character by character: no final form for a capital sigma.
        text = unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()
        if any(c in text for c in SEPARATORS):  # split() takes them for white space, the pattern for symbols
            yield [word for word in SPACE.split(text) if word]
            return
        words = [""]
        while len(text) > GROUP_CHARS and words:
            *words, text = text.split(None, GROUP_CHARS // 8) or [""]
            yield words
        yield text.split()

    def pieces_of(self, text: str | None) -> Iterator[list[str] | str]:
        """Runs of words, and between them the strings of special tokens."""
        text, start = text or "", 0
        for found in self.special_pattern.finditer(text):
            yield from self.words_of(text[start:found.start()])
            yield found[0]
            start = found.end()
        yield from self.words_of(text[start:])

    def encode_all(self, texts: Iterable[str | None]) -> Iterator[np.ndarray]:
        """Token ids of each whole text; the strings of special tokens become those tokens."""
        group: list[str | None] = []
        chars = 0
        for text, last in chain(((t, False) for t in texts), [(None, True)]):
            if not last:
                group.append(text)
                chars += len(text or "")
            if last or chars > GROUP_CHARS:
                if len(self.known) > CACHED_WORDS:
                    self.known.clear()
                words: set[str] = set()
                for piece in chain.from_iterable(map(self.pieces_of, group)):
                    if isinstance(piece, list):
                        words.update(piece)
                self.learn(words.difference(self.known))
                for text in group:
                    ids = [b"".join(map(self.known.__getitem__, piece)) if isinstance(piece, list)
                           else self.special[piece].to_bytes(4, "little") for piece in self.pieces_of(text)]
                    yield np.frombuffer(b"".join(ids), "<u4")
                group, chars = [], 0

    def decode(self, ids: np.ndarray) -> str:
        """Token strings joined by spaces, as the vocabulary writes them; unknown ids are left out."""
        return " ".join(filter(None, map(self.tokens.get, ids.tolist())))


def read_tokenizer(name: str = "word_bpe_49k.json", folder: str | None = None) -> str:
    """Content of a tokenizer file in ``folder``, by default the one ``TOKENIZER_DIR`` names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def small_batches(batches: Iterator[pd.Series], rows: int = 512) -> Iterator[pd.Series]:
    """The same rows in shorter batches, so that less output is held in memory at once."""
    for batch in batches:
        for start in range(0, len(batch), rows):
            yield batch.iloc[start:start + rows]


def encode_texts(docs: DataFrame, tokenizer_json: str, text_col: str = "text", out_col: str = "token_ids") -> DataFrame:
    """Add ``out_col``, the token ids of the whole text (none for a null text)."""
    held = docs.sparkSession.sparkContext.broadcast(tokenizer_json)

    @F.pandas_udf("array<int>")
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        vocabulary = Vocabulary(held.value)
        for batch in small_batches(batches):
            yield pd.Series([ids.astype(np.int32) for ids in vocabulary.encode_all(batch)], dtype=object)

    return docs.withColumn(out_col, encode(F.col(text_col)))


def decode_tokens(docs: DataFrame, tokenizer_json: str, ids_col: str = "token_ids", out_col: str = "decoded") -> DataFrame:
    """Add ``out_col``, the text that the token ids in ``ids_col`` stand for (null: empty)."""
    held = docs.sparkSession.sparkContext.broadcast(tokenizer_json)

    @F.pandas_udf("string")
    def decode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        vocabulary = Vocabulary(held.value)
        for batch in batches:
            yield pd.Series(["" if ids is None else vocabulary.decode(ids) for ids in batch], dtype=object)

    return docs.withColumn(out_col, decode(F.col(ids_col)))


def token_digests(docs: DataFrame, tokenizer_json: str, text_col: str = "text", out_col: str = "tokens") -> DataFrame:
    """Encode and decode whole texts, and keep counts and SHA-256 digests in the struct ``out_col``.

    ``ids_sha256`` covers the token ids as little-endian unsigned 32-bit numbers,
    ``decoded_sha256`` the UTF-8 text they decode to.  A null text has no tokens.
    """
    held = docs.sparkSession.sparkContext.broadcast(tokenizer_json)

    @F.pandas_udf("n_tokens long, ids_sha256 string, decoded_sha256 string")
    def digest(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        vocabulary = Vocabulary(held.value)
        for batch in small_batches(batches):
            rows = []
            for ids in vocabulary.encode_all(batch):
                rows.append((len(ids), hashlib.sha256(ids.tobytes()).hexdigest(),
                             hashlib.sha256(vocabulary.decode(ids).encode()).hexdigest()))
            yield pd.DataFrame(rows, columns=["n_tokens", "ids_sha256", "decoded_sha256"])

    return docs.withColumn(out_col, digest(F.col(text_col)))
