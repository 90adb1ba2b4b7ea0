"""Near-duplicate documents by SimHash fingerprints and Golay-code fuzzy keys.

A 64-bit fingerprint is cut into segments of 23, 23 and 18 bits.  When two
fingerprints differ in at most three bits, at least two of their segments differ
in at most one bit.  The perfect (23, 12) Golay code assigns every 23-bit segment
to one of 4,096 codewords, and two segments one bit apart always share one of the
codewords nearest to them: one codeword for most segments that lie close to it,
six for the others.  Each fingerprint is stored under the pairs of codewords of
two segments; fingerprints that share such a key are compared bit by bit.

A key with very many fingerprints is split once more: two of them that differ in
at most three bits agree on at least one of four blocks of 16 bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain, combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casewise.llm.components import connected_components
from casewise.session import cut_lineage, stored

SEGMENTS = ((0, 23), (23, 23), (46, 18))  # first bit, bits
MAX_BITS = 3  # the key scheme finds every pair up to this distance
GENERATOR = 0b101011100011  # of the (23, 12) Golay code
SMALL_RUN = 8


def fingerprint_text(text: str | None, shingle_words: int, seed: int) -> int:
    """SimHash of the word shingles, repeats included; bit i is set where over half the hashes have it."""
    words = (text or "").encode().lower().split()  # bytes: only A-Z changes, only ASCII white space splits
    if not words:
        return 0
    shingles = zip(*(words[i:] for i in range(min(shingle_words, len(words)))))
    hashes = np.array([xxhash.xxh64_intdigest(b" ".join(s), seed) for s in shingles], dtype=">u8")
    votes = np.zeros(64, np.int64)
    for start in range(0, len(hashes), 1 << 16):
        part = hashes[start:start + (1 << 16)].view(np.uint8).reshape(-1, 8)
        votes += np.unpackbits(part, axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(votes * 2 > len(hashes)).tobytes(), "big", signed=True)


def fingerprint(text: Column, shingle_words: int = 3, seed: int = 42) -> Column:
    """64-bit SimHash of a text column as a long; zero for a text without words."""

    @F.pandas_udf("long")
    def simhash(batch: pd.Series) -> pd.Series:
        return pd.Series([fingerprint_text(t, shingle_words, seed) for t in batch], dtype="int64")

    return simhash(text)


def nearest_codeword() -> np.ndarray:
    """Index of the only codeword within three bits of each 23-bit word."""
    codewords = np.zeros(1 << 12, np.int64)
    for bit in range(12):
        codewords ^= np.where(np.arange(1 << 12) >> bit & 1, GENERATOR << bit, 0)
    errors = np.array([sum(1 << b for b in bits) for n in range(4) for bits in combinations(range(23), n)])
    table = np.empty(1 << 23, np.int16)
    for error in errors:
        table[codewords ^ error] = np.arange(1 << 12)
    return table


def near_codewords(segment: np.ndarray, bits: int, table: np.ndarray) -> np.ndarray:
    """Distinct codewords of each segment and of its one-bit neighbours, -1 where there are under six."""
    flips = np.array([0, *(1 << b for b in range(bits))])
    found = np.sort(table[segment[:, None] ^ flips], axis=1).astype(np.int64)
    found[:, 1:][np.diff(found, axis=1) == 0] = -1
    return -np.sort(-found, axis=1)[:, :6]


def fuzzy_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(key, fingerprint) for every pair of segments and every pair of their codewords."""
    table = nearest_codeword()
    for whole in batches:
        for start in range(0, len(whole), 4096):
            prints = whole.slice(start, 4096).column(0).to_numpy()
            near = [near_codewords(prints >> first & (1 << bits) - 1, bits, table) for first, bits in SEGMENTS]
            for pair, (i, j) in enumerate(combinations(range(3), 2)):
                keys = (pair << 24) + (near[i][:, :, None] << 12) + near[j][:, None, :]
                held = (near[i][:, :, None] >= 0) & (near[j][:, None, :] >= 0)
                row = np.nonzero(held)[0]
                yield pa.RecordBatch.from_arrays([pa.array(keys[held]), pa.array(prints[row])], ["key", "fp"])


def differing_bits(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.bitwise_count((a ^ b).view(np.uint64))


def spanning_links(prints: np.ndarray, max_bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links that connect whatever is connected among ``prints``, fewer than there are prints."""
    rest = prints
    while len(rest):
        reached, rest = [rest[0]], rest[1:]
        while reached and len(rest):
            at = reached.pop()
            near = differing_bits(rest, at) <= max_bits
            if near.any():
                yield np.full(near.sum(), at), rest[near]
                reached.extend(rest[near])
                rest = rest[~near]


def run_starts(key: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and length of each run of equal keys."""
    starts = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]]))
    return starts, np.diff(np.append(starts, len(key)))


def key_runs(batches: Iterator[pa.RecordBatch], most: float = np.inf) -> Iterator[tuple[np.ndarray, np.ndarray, bool]]:
    """Pieces (keys, fingerprints, large) of rows sorted by key.

    Keys with up to ``most`` rows come whole.  Those with more are ``large`` and come
    in pieces of any length, so that none is held in full.
    """
    key, prints, large = np.zeros(0, np.int64), np.zeros(0, np.int64), -1
    for batch in chain(batches, [None]):
        if batch is not None:
            key = np.concatenate([key, batch.column(0).to_numpy()])
            prints = np.concatenate([prints, batch.column(1).to_numpy()])
        if not len(key):
            continue
        whole = len(key) if batch is None else int(np.searchsorted(key, key[-1]))  # the last run may go on
        if len(key) - whole > most or key[-1] == large:
            whole, large = len(key), key[-1]
        now, held = key[:whole], prints[:whole]
        key, prints = key[whole:], prints[whole:]
        if len(now):
            starts, sizes = run_starts(now)
            long = np.repeat((sizes > most) | (now[starts] == large), sizes)
            yield now[~long], held[~long], False
            if long.any():
                yield now[long], held[long], True


def links_within(key: np.ndarray, prints: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links between fingerprints that share a key, from whole runs of keys.

    Short runs of a key are compared in one sweep over all runs.  A long run is
    searched from fingerprint to fingerprint, which never lists its pairs.
    """
    starts, sizes = run_starts(key)
    links = [(prints[:0], prints[:0])]
    for start, size in zip(starts[sizes > SMALL_RUN], sizes[sizes > SMALL_RUN]):
        links += spanning_links(prints[start:start + size], max_bits)
    short = np.repeat(sizes <= SMALL_RUN, sizes)
    for step in range(1, min(SMALL_RUN, len(key))):
        same = (key[step:] == key[:-step]) & short[step:]
        a, b = prints[step:][same], prints[:-step][same]
        near = differing_bits(a, b) <= max_bits
        links.append((a[near], b[near]))
    return tuple(np.concatenate(x) for x in zip(*links))


def verified_links(batches: Iterator[pa.RecordBatch], max_bits: int) -> Iterator[pa.RecordBatch]:
    """Links (a, b) between fingerprints that share a key, read from rows sorted by key."""
    for key, prints, _ in key_runs(batches):
        if len(key) > 1:
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in links_within(key, prints, max_bits)], ["a", "b"])


def finer_keys(key: np.ndarray, prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each fingerprint under four keys, made of its key and one of its blocks of 16 bits."""
    blocks = [key << 18 | i << 16 | (prints >> 16 * i & 0xFFFF) for i in range(4)]
    return np.concatenate(blocks), np.tile(prints, 4)


def links_or_finer_keys(batches: Iterator[pa.RecordBatch], max_bits: int, most: int) -> Iterator[pa.RecordBatch]:
    """Links (-1, a, b) within keys of up to ``most`` rows, and (finer key, fingerprint, 0) for those of larger keys."""
    for key, prints, large in key_runs(batches, most):
        if large:
            finer, a = finer_keys(key, prints)
            b = np.zeros(len(a), np.int64)
        elif len(key) > 1:
            a, b = links_within(key, prints, max_bits)
            finer = np.full(len(a), -1)
        else:
            continue
        yield pa.RecordBatch.from_arrays([pa.array(finer), pa.array(a), pa.array(b)], ["key", "a", "b"])


def linked_prints(prints: DataFrame, max_bits: int, large_key: int) -> DataFrame:
    """Links (a, b) that connect the fingerprints in column ``fp`` as all pairs within ``max_bits`` do."""
    by_key = lambda rows: rows.repartition("key").sortWithinPartitions("key")
    compared = stored(by_key(prints.select("fp").mapInArrow(fuzzy_keys, "key long, fp long")).mapInArrow(
        lambda batches: links_or_finer_keys(batches, max_bits, large_key), "key long, a long, b long"), "fuzzy-keys")
    split = by_key(compared.where("key >= 0").select("key", F.col("a").alias("fp")))
    return compared.where("key < 0").select("a", "b").union(
        split.mapInArrow(lambda batches: verified_links(batches, max_bits), "a long, b long"))


def near_duplicates(docs: DataFrame, shingle_words: int = 3, seed: int = 42, max_bits: int = MAX_BITS,
                    large_key: int = 20_000, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(``id_col``, fingerprint, component_id) for every row of ``docs``.

    Fingerprints link at ``max_bits`` (3 at most) or fewer differing bits, and
    ``component_id`` is the smallest id that links lead to.  Words are split at
    ASCII white space, with A-Z in lower case; a text with fewer words than a
    shingle is one shingle, and one without words (or null) has fingerprint zero,
    which links like any other.  Repeated rows each keep their row.  Keys with more
    than ``large_key`` different fingerprints are split, which changes no result.
    """
    if max_bits > MAX_BITS:
        raise ValueError(f"the keys find pairs of up to {MAX_BITS} differing bits")
    printed = cut_lineage(docs.select(F.col(id_col).alias("id"), fingerprint(F.col(text_col), shingle_words, seed).alias("fp")))
    prints = printed.groupBy("fp").agg(F.min("id").alias("first_id"))
    linked = connected_components(linked_prints(prints, max_bits, large_key))
    grouped = prints.join(linked, prints["fp"] == linked["node"], "left").select(
        "fp", "first_id", F.coalesce("component", "fp").alias("component"))
    smallest = grouped.groupBy("component").agg(F.min("first_id").alias("component_id"))
    labels = grouped.join(smallest, "component").select("fp", "component_id")
    return printed.join(labels, "fp").select(
        F.col("id").alias(id_col), F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")
