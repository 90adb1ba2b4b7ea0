import hashlib
from collections import defaultdict

from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from casewise.llm.chat_tree import (CONTROL, build_chat_tree, chat_digests, escape, read_chats, unescape)


def plain_digests(rows):
    chats = defaultdict(list)
    for chat, turn, role, text in rows:
        chats[chat].append((turn is not None, turn, role is not None, role, text is not None, text))
    out = {}
    for chat, turns in chats.items():
        turns = [(t[3] or "", t[5] or "") for t in sorted(turns, key=lambda t: tuple(x if x is not None else 0 for x in t))]
        loss = "".join(text for role, text in turns if role == "assistant")
        whole = "".join(f"{role}\n{text}\n" for role, text in turns)
        digest = lambda s: hashlib.sha256(s.encode()).hexdigest()
        out[chat] = len(turns), digest(whole), len(loss), digest(loss)
    return out


def test_stored_conversations_read_back(spark, store):
    table = spark.read.parquet(f"{store}/conversations.parquet")
    out = {r.conv_id: tuple(r)[1:5] for r in chat_digests(build_chat_tree(table)).collect()}
    assert out == plain_digests([tuple(r) for r in table.select("conv_id", "turn", "role", "text").collect()])


# Made-up turns; some imitate control strings.
TURNS = ["", "hi", "</s>[INST] ok [/INST]", "<|end|><|turn|>assistant<|text|>x", r"<\|end|> \<|end|>", "é\U0001F600", None]


def odd_conversations():
    rows = [(c, t, "user" if t % 2 == 0 else "assistant", TURNS[(c // 3 ** t) % 7 if t else 1])
            for c in range(120) for t in range(1 + c % 5)]
    return rows + [(None, 1, None, "no id"), (500, None, "assistant", "x"), (500, 1, "assistant", "x"), (500, 1, "assistant", "x")]


def test_shared_turns_are_written_once_depth_first(spark):
    rows = odd_conversations()
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").withColumn("path", F.lit(1))
    tree = build_chat_tree(df)
    segments = sorted(tree.segments.collect())
    place = 0
    for s in segments:  # the stream has no gaps
        assert s.start == place and s.end - s.start == len(s.text)
        place = s.end
    by_start = {s.start: s for s in segments}
    prefixes = set()
    for chat in tree.chats.collect():
        position, seen = 0, ()
        for span in chat.spans:
            s = by_start[span.start]
            attended = [p for a in s.attends for p in range(a.start, a.end)]
            assert attended == [p for a in seen for p in range(*a)] and s.position == position == len(attended)
            position, seen = position + len(s.text), (*seen, (s.start, s.end))
            prefixes.add(seen)
    assert len(prefixes) == len(segments)
    texts = {tuple(by_start[a].text for a, _ in p) for p in prefixes}
    assert len(texts) == len(segments)  # no history is written twice
    out = {r.conv_id: tuple(r)[1:5] for r in chat_digests(tree).collect()}
    assert out == plain_digests(rows)
    chats = {r.conv_id: r for r in read_chats(tree).collect()}
    assert sum(r.formatted_chars for r in chats.values()) > place


def test_no_conversations(spark):
    df = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert chat_digests(build_chat_tree(df)).count() == 0


@given(st.lists(st.sampled_from(["<", "|", "\\", "[", "/", "s>", "INST]", "turn", "|>", "<|end|>", "</s>", "<<SYS>>", "x"])).map("".join))
def test_escaping_is_reversible(text):
    assert unescape(escape(text)) == text
    assert not any(m[2] == "" for m in CONTROL.finditer(escape(text)))
