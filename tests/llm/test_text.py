import hashlib
import os
import re
import unicodedata
import zlib
from collections import defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from casewise.llm import bpe, histogram_shards, language, license_scan, mixing, page_text, queries, simhash
from casewise.llm.components import connected_components


def documents(spark, store):
    return [tuple(r) for r in spark.read.parquet(f"{store}/documents.parquet").select("doc_id", "text", "source", "lang").collect()]


# --- shards ---------------------------------------------------------------

def test_shards_have_equal_bytes(spark, store):
    rows = queries.document_shards(spark, store).collect()
    texts = {d: t or "" for d, t, *_ in documents(spark, store)}
    assert sorted(r.doc_id for r in rows) == sorted(texts)
    shards = defaultdict(list)
    for r in rows:
        data = texts[r.doc_id].encode()
        assert (r.size, r.text_crc32) == (len(data) + 16, zlib.crc32(data))
        shards[r.shard].append(r)
    assert all(sorted(r.slot for r in s) == list(range(len(s))) for s in shards.values())
    total, largest = sum(r.size for r in rows), max(r.size for r in rows)
    assert set(shards) <= set(range(40))
    for shard in range(40):
        assert abs(sum(r.size for r in shards[shard]) - total / 40) <= largest + 0.005 * total / 40


def test_equal_texts_share_a_shard(spark, store):
    rows = queries.document_shards(spark, store).collect()
    texts = {d: t or "" for d, t, *_ in documents(spark, store)}
    homes, sizes = defaultdict(set), defaultdict(int)
    for r in rows:
        homes[texts[r.doc_id]].add(r.shard)
        sizes[texts[r.doc_id]] += r.size
    room = sum(sizes.values()) / 40
    assert len(homes) < len(rows)
    assert not [t[:50] for t, shards in homes.items() if len(shards) > 1 and sizes[t] <= room]


def test_copies_on_a_boundary_move_together(spark):
    # Pairs far smaller than a shard, and one text that no shard has room for.
    rows = [(i, f"{i // 2} " * 20) for i in range(6000)] + [(i, "same" * 20) for i in range(6000, 10000)]
    df = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 as key", "2 as slice", "3 as `a.b`")
    out = histogram_shards.shard_by_bytes(df, 7, slice_bytes=30_000)
    assert out.columns == ["doc_id", "text", "key", "slice", "a.b", "size", "shard", "slot"]
    homes, sizes = defaultdict(set), defaultdict(int)
    for r in out.collect():
        homes[r.text].add(r.shard)
        sizes[r.shard] += r.size
    assert [t[:8] for t, shards in homes.items() if len(shards) > 1] == ["samesame"]
    assert max(sizes.values()) - min(sizes.values()) < 0.02 * sum(sizes.values()) / 7


def test_slices_keep_slots_gapless_and_split_copies(spark):
    # A third of the rows have one text.
    rows = [(i, "same" * 50 if i % 3 == 0 else f"{i} " * 40) for i in range(3000)] + [(None, None), (3001, "")]
    df = spark.createDataFrame(rows, "doc_id long, text string").withColumn("size", F.lit("clash"))
    out = histogram_shards.shard_by_bytes(df, 4, slice_bytes=20_000).collect()
    assert len(out) == len(rows)
    sizes = defaultdict(int)
    slots = defaultdict(list)
    for r in out:
        sizes[r.shard] += r.size
        slots[r.shard].append(r.slot)
    assert max(sizes.values()) - min(sizes.values()) < 1500
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert histogram_shards.shard_by_bytes(df.where("doc_id < 0"), 4).count() == 0


# --- licences -------------------------------------------------------------

def plain_places(text, phrases):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    found = [(i, label) for phrase, label in phrases.items() for i in range(len(words))
             if words[i:i + len(phrase.split())] == phrase.split()]
    return len(words), found


def test_named_licenses_equal_brute_force(spark, store):
    rows = {r.doc_id: r for r in queries.document_licenses(spark, store).collect()}
    for doc_id, text, *_ in documents(spark, store):
        words, found = plain_places(text, license_scan.NAMED)
        r = rows[doc_id]
        places = [i for i, _ in found]
        assert (r.n_words, r.n_base, r.first_word, r.last_word) == (
            words, len(found), min(places, default=None), max(places, default=None))
        assert r.base_labels == ",".join(sorted({x for _, x in found}))
        assert set(filter(None, r.base_labels.split(","))) <= set(r.labels.split(",")) and 0 <= r.score <= 1


def test_license_scan_of_odd_texts(spark):
    texts = [None, "", "MIT license MIT license, CC BY-NC 4.0", "xmit license mit licenses", "\x00Apache\x01License é",
             "# SPDX-License-Identifier: (MIT OR GPL-2.0-only) AND Apache-2.0", "mit license " * 5000]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "id int, text string").withColumn("license", F.lit(1))
    out = [r.license for r in license_scan.scan_licenses(df).orderBy("id").collect()]
    assert [o.n_named for o in out] == [0, 0, 3, 0, 1, 0, 5000]
    assert out[2].labels == ["cc-by", "cc-by-nc", "mit"] and (out[2].first_word, out[2].last_word) == (0, 4)
    assert out[5].labels == ["apache-2.0", "gpl-2.0-only", "mit", "permissive"]
    assert out[6].last_word == 9998


@pytest.mark.parametrize("text, expected", [
    ("MIT", (["mit"], True)),
    ("GPL-2.0-only WITH Classpath-exception-2.0 OR MIT", (["gpl-2.0-only", "mit"], True)),
    ("GPL-2.0-only AND MIT OR AGPL-3.0-only", (["agpl-3.0-only", "gpl-2.0-only", "mit"], False)),
    ("MIT OR (GPL-2.0-only AND AGPL-3.0-only) */", (["agpl-3.0-only", "gpl-2.0-only", "mit"], True)),
    ("MIT AND", None), ("(MIT", None), ("", None), ("AND MIT", None), ("(MIT OR ) ISC", None)])
def test_license_expressions(text, expected):
    assert license_scan.read_expression(text) == expected


# --- pages ----------------------------------------------------------------

def test_articles_of_stored_pages(spark, store):
    import html
    pages = {r.page_id: r.html for r in spark.read.parquet(f"{store}/pages.parquet").collect()}
    for r in queries.page_articles(spark, store).collect():
        article = re.search("<article>(.*?)</article>", pages[r.page_id] or "", re.S)
        lines = [" ".join(html.unescape(re.sub("<[^>]*>", "", x)).split())
                 for x in re.split("</?(?:p|h1)>", article[1] if article else "")]
        assert r.text == "\n".join(x for x in lines if x)
        assert r.n_chars == len(r.text)


# Made-up pages.
BODY = "<p>" + "Plain words of the story go on. " * 8 + "</p>"
STORY = " ".join(("Plain words of the story go on. " * 8).split())


@pytest.mark.parametrize("page, text", [
    (None, ""), ("", ""), ("<", "<"), ("<html><head><title>x</title></head></html>", ""),
    ("just text &amp; more", "just text & more"),
    (f"<nav><a href=/>Home</a></nav><div id=main>{BODY}{BODY}</div><div class='user-comments'>{BODY}</div>", f"{STORY}\n{STORY}"),
    (f"<div><ul><li><a href=/>One</a><li><a href=/>Two</a></ul></div><div>{BODY}{BODY}</div>", f"{STORY}\n{STORY}"),
    (f"<article><header><h1>Head\n line</h1></header>{BODY}<aside>{BODY}</aside></article>", f"Head line\n{STORY}"),
    ("<div>" * 5000 + "deep" + "</div>" * 5000, "deep"),
    (f"<form>{BODY}</form><p>a<b>b</b>c<br>d<p>e", "abc d\ne"),
])
def test_main_text(page, text):
    assert page_text.main_text(page) == text


LINKS = "<ul><li><a href=/>Another story</a><li><a href=/>One more story</a></ul>"


@pytest.mark.parametrize("page, text", [
    (f"<article><h1>Headline</h1><div class=entry>{BODY * 3}</div>The end.</article><p>Imprint</p>", f"Headline\n{STORY}\n{STORY}\n{STORY}\nThe end."),
    (f"<main><h1>Headline</h1><section>{BODY * 3}</section><section><p>Short.</p></section></main>", f"Headline\n{STORY}\n{STORY}\n{STORY}\nShort."),
    (f"{LINKS}<div><h1>Headline</h1>By a writer<div>{BODY * 3}</div></div>", f"Headline\nBy a writer\n{STORY}\n{STORY}\n{STORY}"),
    (f"{LINKS}{STORY}<div>{BODY * 3}</div>", f"{STORY}\n{STORY}\n{STORY}\n{STORY}"),
])
def test_short_parts_of_an_article_stay(page, text):
    assert page_text.main_text(page) == text


@pytest.mark.parametrize("start, end", [
    ("<div class='layout has-sidebar'>", "</div>"), ("<div class='no-comments'>", "</div>"), ("<div class='with-ads'>", "</div>"),
    ("<div class='sidebar-right'>", "</div>"), ("<form action=/>", "</form>"), ("<div id=comments-layout>", "</div>")])
@pytest.mark.parametrize("tag", ["article", "div"])
def test_layout_around_an_article_stays(start, end, tag):
    page = (f"{start}<{tag}><h1>Headline</h1>{BODY}</{tag}><div class=sidebar>Beside</div>"
            f"<div class=comments><article class=comment>{BODY}</article></div>{end}<footer>Imprint</footer>")
    assert page_text.main_text(page) == f"Headline\n{STORY}"


@pytest.mark.parametrize("part", [
    "<div class='header'>Site name</div>", "<div id='topbar'>Call us</div>", "<div class=siteHeader><h1>Site name</h1></div>",
    "<div class=copyright>All rights reserved</div>", f"<ol class='commentlist'><li>{BODY}</ol>", f"<div id=commentArea>{BODY}</div>"])
@pytest.mark.parametrize("tag", ["article", "div"])
def test_parts_beside_an_article_go(part, tag):
    for page in (f"{part}<{tag}><h1>Headline</h1>{BODY * 2}</{tag}>", f"<{tag}><h1>Headline</h1>{BODY * 2}</{tag}>{part}"):
        assert page_text.main_text(page) == f"Headline\n{STORY}\n{STORY}"


@pytest.mark.parametrize("tag", ["article", "main", "div"])
def test_paragraphs_stay_whatever_their_class(tag):
    page = (f"<{tag}><div class=post-header><h1>Headline</h1></div></{tag}>" if tag != "div" else "<div><h1>Headline</h1></div>")
    page = page.replace(f"</{tag}>", "") + (
        f"{BODY}<p class='share-price'>The price fell.</p><p class=notice>Take <i class=menu>note</i>.</p>{BODY}"
        f"<p class=share><a href=/>Share this</a></p><p class=ad>Buy now</p></{tag}>")
    assert page_text.main_text(page) == f"Headline\n{STORY}\nThe price fell.\nTake note.\n{STORY}"


def test_long_comments_go():
    page = f"<article>{BODY * 2}</article><div class=comments><article>{BODY}</article><article>{BODY}</article>{BODY * 4}</div>"
    assert page_text.main_text(page) == f"{STORY}\n{STORY}"


# --- fingerprints ---------------------------------------------------------

def plain_fingerprint(text):
    words = [w for w in re.split(r"[\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) if w]
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(links, nodes):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in links:
        a, b = sorted((find(a), find(b)))
        parent[b] = a
    return {n: find(n) for n in nodes}


def test_duplicate_components_equal_brute_force(spark, store):
    prints = {d: plain_fingerprint(t) for d, t, *_ in documents(spark, store)}
    ids = sorted(prints)
    links = [(a, b) for i, a in enumerate(ids) for b in ids[i + 1:] if (prints[a] ^ prints[b]).bit_count() <= 3]
    component = plain_components(links, ids)
    out = queries.duplicate_components(spark, store).collect()
    assert len(out) == len(ids)
    assert {r.doc_id: (r.fingerprint, r.component_id) for r in out} == {i: (f"{prints[i]:016x}", component[i]) for i in ids}


def test_keys_find_every_pair_up_to_three_bits():
    import pyarrow as pa
    rng = np.random.default_rng(5)
    base = rng.integers(-2**63, 2**63, 400)
    near = [int(b) ^ int(sum(1 << int(i) for i in rng.choice(64, 3, replace=False)) - (0)) for b in base.astype(object)]
    near = np.array([(n + 2**63) % 2**64 - 2**63 for n in near], np.int64)
    keys = defaultdict(set)
    for batch in simhash.fuzzy_keys(iter([pa.RecordBatch.from_arrays([pa.array(np.concatenate([base, near]))], ["fp"])])):
        for key, fp in zip(*(c.to_pylist() for c in batch.columns)):
            keys[fp].add(key)
    assert all(keys[int(a)] & keys[int(b)] for a, b in zip(base, near))


def test_long_runs_of_a_key_stay_connected():
    import pyarrow as pa
    chain = np.array([(1 << i) - 1 for i in range(40)], np.int64)  # each one bit from the next
    rows = pa.RecordBatch.from_arrays([pa.array(np.zeros(40, np.int64)), pa.array(chain)], ["key", "fp"])
    links = [l for b in simhash.verified_links(iter([rows.slice(0, 13), rows.slice(13)]), 3) for l in zip(*(c.to_pylist() for c in b.columns))]
    assert len(links) == 39 and set(plain_components(links, chain.tolist()).values()) == {0}


def test_large_keys_are_split(spark):
    import pyarrow as pa
    # 300 fingerprints a few bits around one, so that most share their keys.
    rng = np.random.default_rng(3)
    base = 0x0123456789ABCDEF
    prints = sorted({base ^ sum(1 << int(b) for b in rng.choice(64, rng.integers(0, 6), replace=False)) for _ in range(300)})
    prints = [p - 2**64 if p >= 2**63 else p for p in prints]
    links = [(a, b) for i, a in enumerate(prints) for b in prints[i + 1:] if ((a ^ b) & 2**64 - 1).bit_count() <= 3]
    expected = plain_components(links, prints)
    df = spark.createDataFrame([(p,) for p in prints], "fp long")
    for large in (1, 10, 10_000):
        found = [tuple(r) for r in simhash.linked_prints(df, 3, large).collect()]
        assert plain_components(found, prints) == expected

    rows = pa.RecordBatch.from_arrays([pa.array([1] * 3 + [2] * 50 + [3]), pa.array((prints * 2)[:54])], ["key", "fp"])
    out = [r for b in simhash.links_or_finer_keys(iter([rows.slice(i, 9) for i in range(0, 54, 9)]), 3, 20) for r in b.to_pylist()]
    split = defaultdict(int)
    for r in out:
        if r["key"] >= 0:
            split[r["key"]] += 1
    assert sum(split.values()) == 4 * 50 and {key >> 18 for key in split} == {2} and len(split) > 8


def test_odd_duplicates(spark):
    rows = [(1, None), (2, "  \n"), (3, "One"), (4, "one"), (5, "one two"), (4, "one"), (6, "É" * 100_000)]
    df = spark.createDataFrame(rows, "doc_id long, text string").withColumn("fp", F.lit("x"))
    out = sorted((r.doc_id, r.component_id) for r in simhash.near_duplicates(df).collect())
    assert out == [(1, 1), (2, 1), (3, 3), (4, 3), (4, 3), (5, 5), (6, 6)]
    assert simhash.near_duplicates(df.where("doc_id < 0")).count() == 0


def test_components(spark):
    links = [(i, i + 1) for i in range(200)] + [(1000, i) for i in range(1001, 1300)] + [(7, 7), (-5, 1299)]
    df = spark.createDataFrame(links, "a long, b long")
    out = {r.node: r.component for r in connected_components(df).collect()}
    assert out == plain_components(links, {x for link in links for x in link})


# --- languages ------------------------------------------------------------

def test_languages_on_held_out_documents(spark, store):
    truth = {d: (t, lang) for d, t, _, lang in documents(spark, store)}
    rows = queries.document_languages(spark, store).collect()
    held = [r for r in rows if r.held_out]
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 4 == 2) and 0 <= r.score <= 1 for r in rows)
    assert np.mean([r.lang_pred == truth[r.doc_id][1] for r in held]) > 0.97


def test_language_of_odd_texts(spark):
    rows = [(i, ("the cat and the dog %d" if i % 2 else "der hund und die katze %d") % i, "en" if i % 2 else "de") for i in range(400)]
    network = language.fit_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    texts = [None, "", "123 €!", "THE CAT", "und der Hund" * 9000, "é"]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "id int, text string").withColumn("lang_pred", F.lit(0))
    out = [r.lang_pred for r in language.identify_languages(df, network).orderBy("id").collect()]
    assert out[:5] == ["und", "und", "und", "en", "de"] and out[5] in ("en", "de")
    empty = spark.createDataFrame([], "doc_id long, text string, lang string")
    assert language.fit_languages(empty) is None
    assert {r.lang_pred for r in language.identify_languages(df, None).collect()} == {"und"}


def test_languages_are_learned_from_texts_without_ids(spark):
    rows = [(None, f"the cat and the dog {i}", "en") for i in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert language.fit_languages(docs, per_language=100) is not None


# --- tokens ---------------------------------------------------------------

@pytest.fixture(scope="module")
def reference():
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def test_tokens_of_stored_documents(spark, store, reference):
    texts = {d: t or "" for d, t, *_ in documents(spark, store)}
    for r in queries.document_tokens(spark, store).collect():
        ids = reference.encode(texts[r.doc_id], add_special_tokens=False).ids
        decoded = reference.decode(ids, skip_special_tokens=False)
        assert (r.n_tokens, r.ids_sha256) == (len(ids), hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest())
        assert r.decoded_sha256 == hashlib.sha256(decoded.encode()).hexdigest()


# Libraries order combining marks by different versions of Unicode.
ASSIGNED = [c for c in range(32, 0x3000) if unicodedata.category(chr(c)) not in ("Cn", "Mn")]


def test_tokens_of_odd_texts(reference):
    vocabulary = bpe.Vocabulary(bpe.read_tokenizer())
    rng = np.random.default_rng(6)
    texts = ["", " \n", "<|endoftext|> a<|startoftext|>b <|endoftext", "ΟΔΟΣ İstanbul ǅ ß ﬁ", "é ẛ̣ ̈́",
             "a" * 5000, "ab" * 3000 + "é" * 300, "it's we'll I'D", "1234 x²½", "日本語 🤷🏽‍♀️ ​\x85\x1c　x",
             *("".join(map(chr, rng.choice(ASSIGNED, 60))) for _ in range(300)),
             *("".join(rng.choice(list("abcdeinrst"), 200)) for _ in range(50))]
    texts.append("word " * 250_000 + "x" * 20_000)
    for text, found in zip(texts, vocabulary.encode_all(texts), strict=True):
        ids = reference.encode(text, add_special_tokens=False).ids
        assert found.tolist() == ids, ascii(text[:80])
        assert vocabulary.decode(np.array(ids, "<u4")) == reference.decode(ids, skip_special_tokens=False)


# --- mix ------------------------------------------------------------------

def check_mix(rows, docs, weights=(1, 2, 3)):
    sizes = {d: len(re.findall(r"[^\x20\x09-\x0D]+", t or "")) for d, t, *_ in docs}
    source_of = {d: s for d, _, s, *_ in docs}
    totals = defaultdict(int)
    for d, size in sizes.items():
        totals[source_of[d]] += size
    names = sorted(totals, key=lambda s: (s is None, s))
    weight = {s: weights[i % 3] for i, s in enumerate(names)}
    level = 0.0  # raise the water until the capped targets hold all words
    low, high = 0.0, 10.0 * sum(totals.values()) + 1
    for _ in range(200):
        level = (low + high) / 2
        if sum(min(weight[s] * level, 3 * totals[s]) for s in names) < sum(totals.values()):
            low = level
        else:
            high = level
    taken = defaultdict(int)
    for r in rows:
        source = source_of[r.doc_id]
        assert (r.size, r.source_size) == (sizes[r.doc_id], totals[source]) and 0 <= r.taken <= 3 * r.size
        assert r.target == pytest.approx(min(weight[source] * level, 3 * totals[source]), rel=1e-6, abs=1e-6)
        taken[source] += r.taken
    for r in rows:
        assert abs(taken[source_of[r.doc_id]] - r.target) <= 0.5001


def test_mix_meets_every_budget(spark, store):
    rows = queries.source_mix(spark, store).collect()
    docs = documents(spark, store)
    assert sorted(r.doc_id for r in rows) == sorted(d for d, *_ in docs)
    check_mix(rows, docs)
    assert sorted(rows) == sorted(queries.source_mix(spark, store).collect())


def test_mix_of_odd_sources(spark):
    docs = [(i, "w " * (i % 7), ("big" if i % 3 else None) if i < 290 else "tiny") for i in range(300)]
    docs += [(1000, "", "empty"), (1001, None, "empty"), (1002, "one two", "")]
    df = spark.createDataFrame(docs, "doc_id long, text string, source string").withColumn("size", F.lit("x"))
    mix = mixing.mix_sources(df)
    check_mix(mix.collect(), docs)
    mixed = mixing.mixed_documents(df, mix)
    assert mixed.columns == df.columns and mixed.where("source = 'tiny'").count() >= 3 * 8
    assert mixing.mix_sources(df.where("doc_id < 0")).count() == 0


# --- pipeline -------------------------------------------------------------

TWINS = [(None, "a text without an id", "web"), (7, "copies of one row", "web"), (7, "copies of one row", "web"),
         (7, "another text under that id", "books"), (3, "the smallest id stays", "web"), (5, "the smallest id stays", "web"),
         (None, "the smallest id stays", "web"), (None, "two rows and no id", "web"), (None, "two rows and no id", "web")]


def test_near_duplicates_without_unique_ids_leave_one_row(spark):
    docs = spark.createDataFrame(TWINS, "doc_id long, text string, source string")
    kept = [(r.doc_id, r.text) for r in corpus_pipeline.keep_one_of_near_duplicates(spark, docs, "").collect()]
    assert sorted(kept, key=str) == sorted({(i, t) for i, t, _ in TWINS if (i, t) not in [
        (5, "the smallest id stays"), (None, "the smallest id stays")]}, key=str)


def test_mix_without_unique_ids_meets_its_budget(spark):
    rows = [(None if i % 3 else 1, "one two three four", "web" if i % 2 else "books") for i in range(60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mixed = corpus_pipeline.mix_by_source(spark, docs, "").groupBy("source").count().collect()
    assert {r.source: r["count"] for r in mixed} == {"books": 20, "web": 40}
