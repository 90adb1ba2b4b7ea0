"""How two tokenizers cut the same texts, and which of their tokens go together.

Both token sequences of a text cover the same bytes.  The ends of both cut those
bytes into spans, and every span belongs to exactly one pair of overlapping tokens,
a link; where both end together, a group of tokens ends.

Counting in how many documents each pair of ids is linked happens outside of
memory.  A task turns some documents into a run: their links in order of pair,
compressed.  The pairs of a run, each with its number of documents, are cut into
parts by the first id and shuffled.  One task merges the parts of all runs with a
heap; as all pairs of a first id come together, its highest count is known when
they end, and the counts go back to the runs, which add them up by document.  A
pair that is in every document costs one entry a run.
"""

from __future__ import annotations

import hashlib
import heapq
import io
import os
import re
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pandas as pd
import sentencepiece
import tiktoken
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from casewise.session import stored

#: Documents and characters of a run; a longer text is a run of its own.
RUN_DOCS, RUN_CHARS = 10_000, 4_000_000
#: Characters whose tokens are linked at once; what belongs to them then fits into a core's cache.
LINKED_CHARS = 300_000
#: A link is one number: first id, second id and document of the run, 20 bits each.
BITS = 20
LOW = (1 << BITS) - 1
#: Pairs that are held together when counts go back.
MERGED_PAIRS = 200_000

#: Pairs in a compressed piece of a run; a merge holds one piece of every run.
PIECE_PAIRS = 1000

#: How byte-level BPE files of this kind split a text into words.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: The character that stands for a space in sentencepiece models, and words with the spaces before them.
SPACE, WORD = "\u2581", re.compile(" +[^ ]*")
KNOWN_WORDS = 300_000

RUN = "docs binary, links binary, parts array<struct<part int, pairs array<binary>, holders array<binary>>>"
DOC = ("doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string")


def pack(values: np.ndarray) -> bytes:
    """Whole numbers as compressed differences, which are small in a sorted run."""
    return zstandard.ZstdCompressor(level=1).compress(np.diff(values, prepend=0).astype(np.int64).tobytes())


def unpack(data: bytes) -> np.ndarray:
    return np.cumsum(np.frombuffer(zstandard.ZstdDecompressor().decompress(data), np.int64))


@dataclass
class Side:
    """A tokenizer as a function from texts to ids, and the bytes of every token."""

    encode: Callable[[Sequence[str]], list[list[int]]]
    pieces: list[bytes]

    def __post_init__(self):
        self.lengths = np.array([len(p) for p in self.pieces])


def byte_level_side(model: bytes) -> Side:
    """A byte-level BPE file of the tokenizers library; texts get a space in front."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # tasks share the cores already
    tokenizer = Tokenizer.from_buffer(model)
    tokenizer.encode_special_tokens = True
    tokenizer.no_truncation()
    tokenizer.no_padding()
    # Printable Latin-1 characters stand for their own byte, those from U+0100 on for the others in order.
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte = {chr(b): b for b in plain} | {chr(256 + n): b for n, b in enumerate(sorted({*range(256)} - {*plain}))}
    names = [tokenizer.id_to_token(n) or "" for n in range(tokenizer.get_vocab_size())]
    pieces = [bytes(byte[c] for c in name) if all(c in byte for c in name) else name.encode() for name in names]
    special = {t.content for t in tokenizer.get_added_tokens_decoder().values()}
    # The same vocabulary in the order of its merges, which this reader encodes several times faster.
    fast = tiktoken.Encoding("byte-level", pat_str=SPLIT, special_tokens={}, mergeable_ranks={
        piece: n for n, (name, piece) in enumerate(zip(names, pieces)) if name not in special})

    def encode(texts: Sequence[str]) -> list[list[int]]:
        try:
            return [fast.encode_ordinary(" " + t) for t in texts]
        except BaseException as exc:
            # The fast reader gives up on endless runs of white space.
            if not isinstance(exc, ValueError) and type(exc).__name__ != "PanicException":
                raise
            return [e.ids for e in tokenizer.encode_batch_fast([" " + t for t in texts], add_special_tokens=False)]

    return Side(encode, pieces)


def piece_side(model: bytes) -> Side:
    """A sentencepiece model that puts a space in front itself.

    No piece has a space behind another character, so a text's words, each with the
    spaces before it, are cut independently, and a word is encoded once for many texts.
    """
    reader = sentencepiece.SentencePieceProcessor(model_proto=model)
    names = [reader.id_to_piece(n) for n in range(reader.get_piece_size())]
    pieces = [bytes([int(name[1:-1], 16)]) if reader.is_byte(n) else name.replace(SPACE, " ").encode()
              for n, name in enumerate(names)]
    apart = not any(SPACE in name.lstrip(SPACE) for name in names)
    known: dict[str, list[int]] = {}

    def encode(texts: Sequence[str]) -> list[list[int]]:
        if not apart or any(SPACE in text for text in texts):
            return reader.encode(list(texts), num_threads=1)
        words = [WORD.findall(" " + text) for text in texts]
        if len(known) > KNOWN_WORDS:
            known.clear()
        known[" "] = [reader.piece_to_id(SPACE)]  # alone, this space would be an empty text
        new = list(set(chain.from_iterable(words)).difference(known))
        known.update(zip(new, reader.encode([word[1:] for word in new], num_threads=1)))
        return [list(chain.from_iterable(map(known.__getitem__, own))) for own in words]

    return Side(encode, pieces)


def encode_alike(texts: Sequence[str], sides: Sequence[Side]) -> list[list[list[int]]]:
    """Ids of both sides for every text; none where a side's bytes are not those of space and text."""
    encoded = [side.encode(texts) for side in sides]
    for n, text in enumerate(texts):
        whole = b" " + text.encode()
        if not text or any(b"".join(map(side.pieces.__getitem__, ids[n])) != whole for ids, side in zip(encoded, sides)):
            encoded[0][n] = encoded[1][n] = []
    return encoded


def join_groups(ids: Sequence[np.ndarray], groups: Sequence[np.ndarray], docs: np.ndarray) -> list[str]:
    """Digest of each text's groups, written like ``1,2|3;4|5``; ``docs`` has the tokens of each text."""
    before = [np.searchsorted(groups[1], groups[0]), np.searchsorted(groups[0], groups[1], side="right")]
    text = np.empty(len(ids[0]) + len(ids[1]), object)
    for own, group, others, stop in zip(ids, groups, before, "|;"):
        last = np.append(group[1:] != group[:-1], True) if len(group) else np.zeros(0, bool)
        names = np.array([f"{i}{mark}" for mark in ("," + stop) for i in range(int(own.max(initial=0)) + 1)], object)
        text[np.arange(len(own)) + others] = names[own + last * (len(names) // 2)]
    ends = np.cumsum(docs)
    return [hashlib.sha256("".join(text[a:b])[:-1].encode()).hexdigest() if b > a else ""
            for a, b in zip(ends - docs, ends)]


def link_texts(texts: Sequence[str], sides: Sequence[Side]) -> tuple[pd.DataFrame, np.ndarray]:
    """Counts of each text, and all links as numbers; texts are numbered from 0."""
    encoded = encode_alike(texts, sides)
    sizes = [np.fromiter(map(len, own), np.int64, len(texts)) for own in encoded]
    ids = [np.fromiter(chain.from_iterable(own), np.int64, int(size.sum())) for own, size in zip(encoded, sizes)]
    # All texts stand in one row of bytes, which marks where tokens of either side end.
    ends = [np.cumsum(side.lengths[own]) for side, own in zip(sides, ids)]
    marks = np.zeros((2, int(ends[0][-1]) + 1 if len(ends[0]) else 1), bool)
    for mark, end in zip(marks, ends):
        mark[end] = True
    spans = np.flatnonzero(marks[0] | marks[1])
    place = [np.searchsorted(end, spans) for end in ends]
    both = marks[0] & marks[1]
    group_ends = np.flatnonzero(both)
    doc = [np.repeat(np.arange(len(texts)), size) for size in sizes]
    link_doc = doc[0][place[0]]
    per_text = lambda docs: np.bincount(docs, minlength=len(texts))
    counts = pd.DataFrame({
        "n_a": sizes[0], "n_b": sizes[1], "n_groups": per_text(doc[1][both[ends[1]]]), "n_links": per_text(link_doc),
        "groups_sha256": join_groups(ids, [np.searchsorted(group_ends, end) for end in ends], sizes[0] + sizes[1])})
    return counts, (ids[0][place[0]] << 2 * BITS) | (ids[1][place[1]] << BITS) | link_doc


def distinct(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Values of a sorted array, and how often each occurs."""
    first = np.flatnonzero(np.diff(values, prepend=-1))
    return values[first], np.diff(first, append=len(values))


def in_groups(texts: Sequence[str]) -> Iterator[slice]:
    """Neighbouring texts of ``LINKED_CHARS`` together; a longer text stands alone."""
    start = size = 0
    for end, text in enumerate(texts):
        if end > start and size + len(text) > LINKED_CHARS:
            yield slice(start, end)
            start, size = end, 0
        size += len(text)
    yield slice(start, len(texts))


def in_pieces(values: np.ndarray) -> list[bytes]:
    return [pack(values[n:n + PIECE_PAIRS]) for n in range(0, len(values), PIECE_PAIRS)]


def make_runs(models: tuple[bytes, bytes], parts: int):
    """Runs of documents: their own counts, their links by pair, and the pairs of every part."""
    def make(texts: pd.DataFrame, sides: Sequence[Side]) -> pd.DataFrame:
        whole = texts["text"].fillna("").tolist()
        counts, links = [], []
        for own in in_groups(whole):
            count, link = link_texts(whole[own], sides)
            counts.append(count)
            links.append(link + own.start)
        counts, links = pd.concat(counts, ignore_index=True), np.sort(np.concatenate(links))
        counts.insert(0, "doc_id", texts["doc_id"].astype("Int64").array)
        pairs, holders = distinct(distinct(links)[0] >> BITS)
        part = (pairs >> BITS) % parts
        cut = [{"part": int(p), "pairs": in_pieces(pairs[part == p]), "holders": in_pieces(holders[part == p])}
               for p in np.unique(part)]
        return pd.DataFrame({"docs": [counts.to_parquet()], "links": [pack(links)], "parts": [cut]})

    def runs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sides = byte_level_side(models[0]), piece_side(models[1])
        for batch in batches:
            chars = batch["text"].str.len().fillna(0).astype(int).cumsum().to_numpy()
            for _, texts in batch.groupby(np.arange(len(batch)) // RUN_DOCS + chars // RUN_CHARS):
                yield make(texts, sides)
    return runs


def merge_parts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Count every pair of a part over all runs, and give each run the counts of its own pairs.

    A count is doubled, and one more where it is the highest of its first id.
    """
    runs = pd.concat(list(batches), ignore_index=True)
    if runs.empty:
        return
    part = int(runs["part"].iloc[0])
    pairs, own = [], [[] for _ in range(len(runs))]

    def entries(number: int, run) -> Iterator[tuple[int, int, int]]:
        for piece, holders in zip(run.pairs, run.holders):
            for pair, count in zip(unpack(piece).tolist(), unpack(holders).tolist()):
                yield pair, count, number

    def settle() -> None:
        """Counts of the pairs merged so far, which end with a first id."""
        pair, count, run = np.array(pairs, np.int64).T
        first = np.flatnonzero(np.diff(pair, prepend=-1))
        total = np.add.reduceat(count, first)
        owner = pair[first] >> BITS
        start = np.flatnonzero(np.diff(owner, prepend=-1))
        highest = np.repeat(np.maximum.reduceat(total, start), np.diff(start, append=len(owner)))
        said = np.repeat(total * 2 + (total == highest), np.diff(first, append=len(pair)))
        order = np.argsort(run, kind="stable")
        edges = np.searchsorted(run[order], np.arange(len(runs) + 1))
        for number in np.unique(run):
            own[number].append(said[order[edges[number]:edges[number + 1]]])
        pairs.clear()

    streams = (entries(n, run) for n, run in enumerate(runs.itertuples(index=False)))
    for entry in heapq.merge(*streams):
        if len(pairs) >= MERGED_PAIRS and entry[0] >> BITS != pairs[-1][0] >> BITS:
            settle()
        pairs.append(entry)
    settle()
    for run, counts in zip(runs["run"], own):
        yield pd.DataFrame({"run": [run], "part": part, "counts": [pack(np.concatenate(counts))]})


def add_counts(parts: int):
    """Give every document the counts of its links."""
    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for run in batch.itertuples(index=False):
                docs = pd.read_parquet(io.BytesIO(run.docs))
                links = unpack(run.links)
                pair = links >> BITS
                known, times = distinct(pair)
                said = np.zeros(len(known), np.int64)
                for piece in run.said if run.said is not None else ():
                    said[(known >> BITS) % parts == piece["part"]] = unpack(piece["counts"])
                of_link = np.repeat(said, times)
                for name, values in (("n_best", of_link & 1), ("count_sum", of_link >> 1)):
                    # Sums stay exact where doubles would not.
                    total = np.zeros(len(docs), np.int64)
                    np.add.at(total, links & LOW, values)
                    docs[name] = total
                yield docs
    return add


def link_tokens(documents: DataFrame, byte_level: str | None = None, piece: str | None = None, id_col: str = "doc_id",
                text_col: str = "text") -> DataFrame:
    """How the tokens of two tokenizers overlap in every document, and how common their links are.

    ``byte_level`` is a byte-level BPE file and ``piece`` a sentencepiece model; by
    default both come from the folder in ``TOKENIZER_DIR``.  Special tokens in a text
    are plain text.  Returns one row per row of ``documents``: tokens of both sides,
    groups, links, ``n_best`` (links whose pair is in as many documents as any of the
    first token's pairs), ``count_sum`` (documents that hold the pair, summed over the
    links) and a digest of the groups.  A null or empty text, and one that a tokenizer
    changes, has no tokens: zeros and an empty digest.  A repeated row counts as a
    document each time; null ids stay null.  Other columns are ignored.
    """
    folder = os.environ.get("TOKENIZER_DIR", "")
    models = []
    for path in (byte_level or os.path.join(folder, "byte_bpe_50k.json"), piece or os.path.join(folder, "piece_bpe_32k.model")):
        with open(path, "rb") as file:
            models.append(file.read())
    parts = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    texts = documents.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    runs = stored(texts.mapInPandas(make_runs(tuple(models), parts), RUN).withColumn(
        "run", F.monotonically_increasing_id()), "token-runs")
    merged = runs.select("run", F.inline("parts")).groupBy("part").applyInPandas(
        merge_parts, "run long, part int, counts binary")
    said = merged.groupBy("run").agg(F.collect_list(F.struct("part", "counts")).alias("said"))
    return runs.select("run", "docs", "links").join(said, "run", "left").mapInPandas(add_counts(parts), DOC)
