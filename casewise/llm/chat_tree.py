"""Conversations formatted as a prefix tree.

Conversations that begin with the same turns share those turns: each distinct
turn after the same history is one segment, written once.  Segments are laid out
depth-first in one long stream.  A segment records the positions of its
characters within a conversation and the intervals of the stream it may attend
to, which are its ancestors; so a model trained on the stream sees every
conversation as if it stood alone.

The tree is found by sorting.  Each conversation gets a path, one digest for each
turn and the turns before it; in the order of the paths a conversation adds just
the turns it doesn't share with the one before.  Slices of that order are laid
out by separate tasks, and a small table tells each slice where it starts and
which open turns it takes over.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casewise.session import cut_lineage

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
# Control strings of this and other chat templates: <|...|>, <s>, </s>, [INST], [/INST], <<SYS>>.
CONTROL = re.compile(r"(<|\[)(\\*)(\|[^|<\[\\]*\|>|/?s>|/?INST\]|/?SYS>>)")
ESCAPED = re.compile(CONTROL.pattern.replace(r"(\\*)", r"\\(\\*)"))
FORMATTED = re.compile(re.escape(TURN) + "(.*?)" + re.escape(TEXT) + "(.*?)" + re.escape(END), re.S)
DIGEST = 16  # bytes of a path for each turn
ROWS_OUT = 256
SPAN = "struct<start:long,end:long>"
SEGMENT = f"start long, end long, position long, text string, loss_start long, loss_end long, attends array<{SPAN}>"


def escape(text: str) -> str:
    """Put a backslash into every control string, so that none remains; ``unescape`` takes it out."""
    return CONTROL.sub(r"\1\\\2\3", text)


def unescape(text: str) -> str:
    return ESCAPED.sub(r"\1\2\3", text)


def format_turn(role: str | None, text: str | None, trained: str) -> tuple[str, int, int]:
    """The formatted turn and the range of its text that is trained on (empty if none is)."""
    head = f"{TURN}{escape(role or '')}{TEXT}"
    body = escape(text or "")
    return head + body + END, len(head), len(head) + (len(body) if role == trained else 0)


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """Roles and texts of a formatted conversation."""
    return [(unescape(role), unescape(text)) for role, text in FORMATTED.findall(formatted)]


@dataclass
class ChatTree:
    """``segments``: one row for each distinct turn after the same history, with its place
    ``start`` to ``end`` in the stream, the ``position`` of its first character within its
    conversations, its ``text``, the trained range ``loss_start`` to ``loss_end`` within the
    text, and the intervals of earlier segments it ``attends`` to.
    ``chats``: one row for each conversation with its ``spans`` of the stream, in order."""

    segments: DataFrame
    chats: DataFrame


def shared(a: bytes, b: bytes) -> int:
    """Number of turns that two paths share."""
    depth = 0
    while depth < min(len(a), len(b)) and a[depth:depth + DIGEST] == b[depth:depth + DIGEST]:
        depth += DIGEST
    return depth // DIGEST


def lay_out(batches: Iterator[pd.DataFrame]) -> Iterator[tuple]:
    """Rows in order of their paths, with the shared depth and the start of every turn in the slice."""
    path, starts, end = b"", [], 0
    for batch in batches:
        for row in batch.itertuples(index=False):
            depth = shared(path, row.path)
            path, starts = row.path, starts[:depth]
            for turn in row.turns[depth:]:
                starts.append(end)
                end += len(turn["text"])
            yield row, depth, starts, end


def build_chat_tree(conversations: DataFrame, trained_role: str = "assistant", id_col: str = "conv_id",
                    turn_col: str = "turn", role_col: str = "role", text_col: str = "text") -> ChatTree:
    """Format conversations, given as one row for each turn, as a prefix tree.

    Lengths and positions count characters.  Turns are ordered by ``turn_col``
    (null first); rows that repeat a turn number all count, ordered by role and
    text.  A null role or text is empty.  Other columns are ignored.  One
    conversation has to fit in the memory of a task; their number, and the number
    that share turns, may be of any size.
    """

    def render(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            paths, chats = [], []
            for chat in batch["turns"]:
                digest, path, turns = b"", [], []
                for turn in chat:
                    text, start, end = format_turn(turn["role"], turn["text"], trained_role)
                    digest = hashlib.sha256(digest + text.encode()).digest()[:DIGEST]
                    path.append(digest)
                    turns.append({"text": text, "loss_start": start, "loss_end": end})
                paths.append(b"".join(path))
                chats.append(turns)
            yield pd.DataFrame({"chat": batch["chat"], "path": paths, "turns": chats})

    turns = "array<struct<text:string,loss_start:long,loss_end:long>>"
    key_type = dict(conversations.dtypes)[id_col]
    formatted = (conversations.groupBy(F.col(id_col).alias("chat"))
                 .agg(F.sort_array(F.collect_list(F.struct(
                     F.col(turn_col).alias("turn"), F.col(role_col).alias("role"), F.col(text_col).alias("text")))).alias("turns"))
                 .mapInPandas(render, f"chat {key_type}, path binary, turns {turns}"))
    ordered = cut_lineage(formatted.repartitionByRange("path", "chat").sortWithinPartitions("path", "chat")
                          .withColumn("slice", F.spark_partition_id()))

    def summarise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        first = last = None
        for row, _, starts, end in lay_out(batches):
            first = first or (row.slice, row.path, [len(t["text"]) for t in row.turns])
            last = row.path, list(starts), end
        if first:
            yield pd.DataFrame([(*first, *last)], columns=["slice", "first", "lengths", "last", "starts", "end"])

    slices = ordered.mapInPandas(
        summarise, "slice int, first binary, lengths array<long>, last binary, starts array<long>, end long").toPandas()
    takes_over: dict[int, tuple[int, list[int]]] = {}  # slice: what to add to its own starts, starts of open turns
    path, open_starts, end = b"", [], 0
    for row in slices.sort_values("slice").itertuples():
        depth = shared(path, row.first)
        repeated = int(sum(row.lengths[:depth]))
        shift = end - repeated
        takes_over[row.slice] = shift, open_starts[:depth]
        open_starts = [open_starts[i] if s < repeated else int(s) + shift for i, s in enumerate(row.starts)]
        path, end = bytes(row.last), int(row.end) + shift

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        before: list[int] = []
        placed: list[tuple] = []
        first = True
        for row, depth, starts, _ in lay_out(batches):
            if first:
                shift, before = takes_over[row.slice]
                repeated = sum(len(t["text"]) for t in row.turns[:len(before)])
                depth, first = len(before), False
            spans = [(before[i] if s < repeated else s + shift) for i, s in enumerate(starts)]
            spans = [{"start": s, "end": s + len(t["text"])} for s, t in zip(spans, row.turns)]
            segments, attends, position = [], [], 0
            for i, (span, turn) in enumerate(zip(spans, row.turns)):
                if i >= depth:
                    segments.append({**span, "position": position, **turn, "attends": [dict(a) for a in attends]})
                position += len(turn["text"])
                if attends and attends[-1]["end"] == span["start"]:
                    attends[-1]["end"] = span["end"]
                else:
                    attends.append(dict(span))
            placed.append((row.chat, spans, segments))
            if len(placed) == ROWS_OUT:
                yield pd.DataFrame(placed, columns=["chat", "spans", "segments"])
                placed = []
        yield pd.DataFrame(placed, columns=["chat", "spans", "segments"])

    fields = SEGMENT.replace("start long, end long, ", "start:long,end:long,", 1).replace(", ", ",")
    fields = re.sub(r"(\w+) (long|string|array)", r"\1:\2", fields)
    placed = ordered.mapInPandas(place, f"chat {key_type}, spans array<{SPAN}>, segments array<struct<{fields}>>")
    return ChatTree(placed.select(F.inline("segments")), placed.select(F.col("chat").alias(id_col), "spans"))


def read_chats(tree: ChatTree) -> DataFrame:
    """Read conversations back from the stream: the id column of ``chats``, ``turns`` (role, text),
    ``loss_texts`` (the trained texts, in order) and ``formatted_chars``."""
    id_col = tree.chats.columns[0]
    parts = (tree.chats.select(id_col, F.posexplode("spans").alias("place", "span"))
             .select(id_col, "place", F.col("span.start").alias("start"))
             .join(tree.segments.select("start", "text", "loss_start", "loss_end"), "start")
             .groupBy(id_col).agg(F.sort_array(F.collect_list(
                 F.struct("place", "text", "loss_start", "loss_end"))).alias("parts")))

    @F.pandas_udf("turns array<struct<role:string,text:string>>, loss_texts array<string>, formatted_chars long")
    def read(chats: pd.Series) -> pd.DataFrame:
        rows = []
        for chat in chats:
            formatted = "".join(part["text"] for part in chat)
            losses = [unescape(part["text"][part["loss_start"]:part["loss_end"]])
                      for part in chat if part["loss_end"] > part["loss_start"]]
            turns = [{"role": role, "text": text} for role, text in read_turns(formatted)]
            rows.append((turns, losses, len(formatted)))
        return pd.DataFrame(rows, columns=["turns", "loss_texts", "formatted_chars"])

    return parts.select(id_col, read("parts").alias("read")).select(id_col, "read.*")


def chat_digests(tree: ChatTree) -> DataFrame:
    """Counts and SHA-256 digests of every conversation as read back from the stream.

    ``turns_sha256`` covers role, line feed, text, line feed for each turn;
    ``loss_sha256`` covers the trained texts with nothing between them.
    """
    chats = read_chats(tree)
    whole = F.concat_ws("", F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))))
    loss = F.concat_ws("", "loss_texts")
    return chats.select(chats.columns[0], F.size("turns").cast("long").alias("n_turns"),
                        F.sha2(whole, 256).alias("turns_sha256"), F.length(loss).cast("long").alias("loss_chars"),
                        F.sha2(loss, 256).alias("loss_sha256"), "formatted_chars")
