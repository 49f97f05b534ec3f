"""Corpus operators against brute-force versions, exact round trips and held-out labels.

All texts, numbers, names, chat turns and credentials here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import os
import random
import re
import time

import numpy as np
import pandas as pd
import pytest
import tiktoken
import xxhash
from pyspark.sql import functions as F

from tidemark.llm import (
    byte_pairs,
    chats,
    components,
    exact_dedup,
    language,
    main_text,
    neighbours,
    packing,
    passages,
    pseudonyms,
    simhash,
)
from tidemark.llm.ranks import SPLIT_PATTERN, read_ranks

WORDS = "the of and river stone light paper cloud seven green under motion signal harbour winter copper".split()


def prose(rng: random.Random, n: int) -> str:
    return " ".join(rng.choice(WORDS) + rng.choice(["", "s", "ed", ","]) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    """Copies, near copies, shared passages, nulls, empty and long texts, a repeated row and clashing columns."""
    rng = random.Random(5)
    base = [prose(rng, n) for n in (40, 60, 200, 5000)]
    texts = [*base, base[0].upper(), base[0], base[2] + " end", None, "", "  \t", "é 漢字 😀", prose(rng, 30) + base[1][:200],
             base[3].replace("river", "lake", 1), "a" * 300, "a" * 200, base[1][:120] + prose(rng, 20)]
    rows = [(i, t, "xx", f"k{i}") for i, t in enumerate(texts)] + [(5, base[0], "xx", "k5")]
    return spark.createDataFrame(rows, "doc_id long, text string, digest string, component string").repartition(3)


def by_id(df, *cols):
    return {r.doc_id: tuple(r[c] for c in cols) if len(cols) > 1 else r[cols[0]] for r in df.collect()}


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def test_exact_copies(spark, docs):
    want = {}
    for r in docs.collect():
        want.setdefault(lower(r.text), []).append(r.doc_id)
    got = by_id(exact_dedup.exact_duplicates(spark, docs), "keep_id", "group_size", "kept", "text_sha256")
    for text, ids in want.items():
        for i in ids:
            assert got[i] == (max(ids), len(ids), i == max(ids), hashlib.sha256(text.encode()).hexdigest())
    kept = exact_dedup.drop_exact_copies(spark, docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(max(ids) for ids in want.values())


def test_components_of_chains_and_stars(spark):
    links = [(i + 1, i) for i in range(30)] + [(100, 100 + i) for i in range(1, 20)] + [(200, 200), (None, 1)]
    got = {r.node: r.component for r in components.components(
        spark, spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**{i: 0 for i in range(31)}, **{i: 100 for i in range(100, 120)}}


def slow_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", lower(text))
    grams = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(g.encode(), 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_copies(spark, docs):
    texts = by_id(docs, "text")
    prints = {i: slow_fingerprint(t) for i, t in texts.items()}
    group = {i: i for i in prints}
    for _ in prints:
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= 3:
                    group[a] = group[b] = min(group[a], group[b])
    got = by_id(simhash.near_duplicates(spark, docs), "fingerprint", "component_id")
    assert got == {i: (f"{prints[i]:016x}", group[i]) for i in prints}
    kept = simhash.drop_near_copies(spark, docs)
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(group.values())) and kept.columns == docs.columns


@pytest.mark.parametrize("block", [2048, 7])
def test_near_links_lose_no_connection(spark, monkeypatch, block):
    monkeypatch.setattr(simhash, "BLOCK", block)
    rng = np.random.default_rng(2)
    seeds = rng.integers(0, 2**63, 6)
    values = {int(s) ^ sum(1 << int(b) for b in rng.integers(0, 63, rng.integers(0, 5))) for s in seeds for _ in range(25)}
    groups = {v: {v} for v in values}
    for a in values:
        for b in values:
            if (a ^ b).bit_count() <= 3 and groups[a] is not groups[b]:
                groups[a] |= groups[b]
                for x in groups[b]:
                    groups[x] = groups[a]
    links = simhash.near_links(spark, spark.createDataFrame([(v,) for v in values], "fingerprint long"))
    got = {r.node: r.component for r in components.components(spark, links).collect()}
    assert {v: got.get(v, v) for v in values} == {v: min(groups[v]) for v in values}


def test_repeated_passages(spark, docs):
    unique = docs.dropDuplicates(["doc_id"])
    texts = {i: t or "" for i, t in by_id(unique, "text").items()}
    got = by_id(passages.remove_repeats(spark, unique), "kept")
    assert {i: bytes(k) for i, k in got.items()} == passages.removed_by_definition(texts)


def test_passages_repeated_within_and_across_documents(spark):
    rng = random.Random(8)
    shared = prose(rng, 40) + " "
    texts = {i: shared * (1 + i % 3) + prose(rng, 12) for i in range(60)} | {i: shared for i in range(60, 90)}
    df = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    got = by_id(passages.remove_repeats(spark, df), "kept")
    assert {i: bytes(k) for i, k in got.items()} == passages.removed_by_definition(texts)


def test_copies_in_one_batch_are_sent_on_once():
    text = prose(random.Random(9), 200)
    at, _ = passages.anchors(np.frombuffer(text.encode(), np.uint8))
    points = np.zeros(len(at), passages._POINT)
    points["at"] = at
    batch = pd.DataFrame({"id": range(50), "text": text, "found": points.tobytes()})
    sent = {False: [], True: []}
    for frame in passages._surroundings(4)(iter([batch])):
        for data, settled in zip(frame["data"], frame.get("settled", [False] * len(frame))):
            sent[settled].extend(passages._unpack(data, passages._SPAN if settled else passages._PLACE).tolist())
    assert sorted(row[:2] for row in sent[False]) == [(0, a) for a in at]
    assert sorted(sent[True]) == [(i, 0, len(text)) for i in range(1, 50)]


def test_neighbours_against_all_pairs(spark):
    rng = np.random.default_rng(4)
    data = rng.standard_normal((400, 24))
    data[7] = data[50]
    rows = [(i, v.tolist()) for i, v in enumerate(data)] + [
        (1000, None), (1050, [0.0] * 24), (1100, [float("nan")] * 24), (1150, [None] + [1.0] * 23), (1200, [1.0, 2.0])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    unit = data / np.linalg.norm(data, axis=1, keepdims=True)
    got = neighbours.nearest(spark, df, "vec_id % 50 = 0").collect()
    assert {r.query_id for r in got} == set(range(0, 400, 50))
    hits = 0
    for q in range(0, 400, 50):
        score = unit @ unit[q]
        score[q] = -2
        hits += len(set(np.argsort(-score)[:5]) & {r.vec_id for r in got if r.query_id == q})
        ranked = sorted((r for r in got if r.query_id == q), key=lambda r: r["rank"])
        assert [r["rank"] for r in ranked] == [1, 2, 3, 4, 5]
        assert np.allclose([r.score for r in ranked], [score[r.vec_id] for r in ranked], atol=1e-12)
    assert hits >= 0.9 * 40
    few = neighbours.nearest(spark, df.where("vec_id < 3"), "vec_id = 0")
    assert sorted(r.vec_id for r in few.collect()) == [1, 2]


def test_few_comparisons_among_many_clustered_vectors(spark):
    rng = np.random.default_rng(1)
    unit = lambda v: v / np.linalg.norm(v, axis=1, keepdims=True)
    data = unit(unit(rng.standard_normal((2000, 64)))[rng.integers(0, 2000, 100_000)] + 0.1 * rng.standard_normal((100_000, 64)))
    asks = np.arange(0, len(data), 500)
    df = spark.createDataFrame(pd.DataFrame({"vec_id": np.arange(len(data)), "embedding": list(data)})).repartition(8)
    rows = df.select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector"), F.expr("vec_id % 500 = 0").alias("asks"))
    buckets, probes = neighbours.fit_probes(rows, 5, 12, 0.95)
    compared = 0
    for table in range(12):
        sizes = np.bincount(neighbours.nearest_buckets(data, table, buckets, 1)[:, 0], minlength=buckets)
        compared += sizes[neighbours.nearest_buckets(data[asks], table, buckets, probes)].sum()
    assert compared < 0.1 * len(asks) * len(data)
    found = {}
    for r in neighbours.nearest(spark, df, "vec_id % 500 = 0").collect():
        found.setdefault(r.query_id, set()).add(r.vec_id)
    scores = data[asks] @ data.T
    scores[np.arange(len(asks)), asks] = -2
    true = np.argpartition(-scores, 5, axis=1)[:, :5]
    assert np.mean([len(found[q] & set(near)) / 5 for q, near in zip(asks, true)]) >= 0.9


def test_recall_on_evenly_spread_embeddings(spark, sf001):
    table = spark.read.parquet(f"{sf001}/embeddings.parquet").toPandas()
    unit = np.stack(table["embedding"].to_numpy()).astype(float)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    ids, hits, n = table["vec_id"].to_numpy(), 0, 0
    got = neighbours.embedding_neighbours(spark, sf001).toPandas().groupby("query_id")["vec_id"].agg(set)
    for i in np.flatnonzero(ids % 50 == 0):
        scores = np.where(ids == ids[i], -2, unit @ unit[i])
        hits, n = hits + len(got[ids[i]] & set(ids[np.argsort(-scores)[:5]])), n + 5
    assert hits >= 0.9 * n


def test_repeated_vectors_take_one_place(spark):
    rows = [(i, [1.0, i / 10]) for i in range(8)] + [(1, [1.0, 0.1])] * 6 + [(7, [1.0, 0.15])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = neighbours.nearest(spark, df, "vec_id = 0", k=4).sort("rank").collect()
    assert [(r["rank"], r.vec_id) for r in got] == [(1, 1), (2, 7), (3, 2), (4, 3)]
    assert np.isclose(got[1].score, 1 / np.hypot(1, 0.15))


@pytest.fixture(scope="module")
def folder():
    return os.environ["TOKENIZER_DIR"]


def test_byte_pairs_round_trip(spark, docs, folder):
    path = os.path.join(folder, "byte_bpe_multi_50k.tiktoken")
    other = tiktoken.Encoding("test", pat_str=SPLIT_PATTERN, mergeable_ranks=read_ranks(path), special_tokens={})
    coder, rng = byte_pairs.byte_pairs(path), random.Random(1)
    parts = ["a", "aa", "é", "日本", "  ", " ", "\n", "\t", "12", "x'll", "'s", "the", "ing", "😀", "!", "..."]
    for text in ["", "a" * 3000, "ab" * 999, *("".join(rng.choices(parts, k=rng.randint(1, 14))) for _ in range(3000))]:
        ids = coder.encode(text)
        assert ids == other.encode_ordinary(text) and coder.decode(ids) == text.encode()
    got = by_id(byte_pairs.round_trips(docs, path), "n_tokens", "ids_sha256", "decoded_sha256")
    for i, text in by_id(docs, "text").items():
        ids = other.encode_ordinary(text or "")
        digest = lambda b: hashlib.sha256(b).hexdigest()
        assert got[i] == (len(ids), digest(",".join(map(str, ids)).encode()), digest((text or "").encode()))


def test_packing_holds_every_id_once(spark, docs, folder):
    from tokenizers import Tokenizer
    from zlib import crc32

    tokenizer = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    unique = docs.dropDuplicates(["doc_id"])
    got = packing.pack(spark, unique, os.path.join(folder, "byte_bpe_50k.tiktoken"), length=64).collect()
    for i, text in by_id(unique, "text").items():
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        pieces = sorted((r for r in got if r.doc_id == i), key=lambda r: r.start)
        assert [r.start for r in pieces] == [0, *np.cumsum([r.length for r in pieces])[:-1]]
        assert sum(r.length for r in pieces) == len(ids) == pieces[0].doc_tokens
        assert all(r.ids_crc32 == crc32(ids[r.start:r.start + r.length].tobytes()) for r in pieces)
    for s in {r.sequence_id for r in got}:
        row = sorted((r.offset, r.length) for r in got if r.sequence_id == s)
        assert [o for o, _ in row] == [0, *np.cumsum([n for _, n in row])[:-1]] and sum(n for _, n in row) <= 64


def test_hilbert_neighbours_touch():
    cells = np.stack(np.meshgrid(*[np.arange(8)] * 3), -1).reshape(-1, 3)
    keys = packing.hilbert_key(cells, 3)
    path = cells[np.argsort(keys)]
    assert sorted(keys) == list(range(512)) and (np.abs(np.diff(path, axis=0)).sum(axis=1) == 1).all()


def test_language_on_held_out_rows(spark, sf001):
    table = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "lang")
    got = language.document_languages(spark, sf001).join(table, "doc_id").where("held_out")
    assert got.select(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97


def test_language_of_odd_texts(spark):
    rows = [(1, "the river and the stone", "en"), (2, "der fluss und der stein", "de"), (3, "the stone", "en"),
            (4, "der stein und", "de"), (5, None, "en"), (6, "12 !", None), (7, "the rivers", None)]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    got = by_id(language.identify(df, language.fit(df)), "lang_pred", "score")
    assert got[7][0] == "en" and 0 < got[7][1] <= 1 and got[5] == got[6] == ("und", 0.0)
    assert by_id(language.keep_languages(df), "lang") == {1: "en", 2: "de", 3: "en", 4: "de", 7: "en"}
    assert by_id(language.keep_languages(df, ["de"]), "lang") == {2: "de", 4: "de"}
    unlabelled = df.withColumn("lang", F.lit(None).cast("string"))
    assert by_id(language.keep_languages(unlabelled), "lang") == dict.fromkeys([1, 2, 3, 4, 7])
    numerals = spark.createDataFrame([(1, "10\u00b2"), (2, "\u00bd \u2460 \u2167")], "doc_id long, text string")
    assert by_id(language.identify(numerals, language.fit(df)), "lang_pred") == {1: "und", 2: "und"}


def test_pseudonyms_keep_format_and_links(spark):
    rows = ["card 4465758382889437", "card 4465-7583-8288-9437", "ring +1 (743) 555-0124 or (743) 555-0124",
            "mail ann.lee7@example.com!", "host 10.20.30.40, not 300.1.1.1", "born 1984-02-29 or 31/12/1999, not 1984-13-40",
            'token = "f00dfacef00dfacef00dface"', "4465758382889438 has a wrong check digit", "clean text 2.0", "", None,
            'TOKEN = "F00DFACEF00DFACEF00DFACE"', "API_KEY=F00DFACEF00DFACEF00DFACE Password: f00dfacef00dfacef00dface"]
    got = [r.p for r in spark.createDataFrame([(i, t) for i, t in enumerate(rows)], "i int, text string").repartition(1).sort(
        "i").select(pseudonyms.pseudonymise(F.col("text"), "secret").alias("p")).collect()]
    assert [p.replaced for p in got] == [1, 1, 2, 1, 1, 2, 1, 0, 0, 0, 0, 1, 2]
    shape = lambda t: re.sub("[A-Z]", "A", re.sub("[a-z]", "a", re.sub("[0-9]", "9", t or "")))
    for old, new in zip(rows, got):
        assert new.text == old if not new.replaced else new.text != old
        assert "host" in (old or "") or shape(new.text) == shape(old)
    digits = re.sub(r"\D", "", got[0].text)
    assert digits == re.sub(r"\D", "", got[1].text)
    assert sum(int(c) if i % 2 == 0 else sum(divmod(2 * int(c), 10)) for i, c in enumerate(reversed(digits))) % 10 == 0
    assert got[2].text.count(got[2].text[-14:]) == 2


def test_long_runs_of_signs_take_seconds(spark):
    texts = ["-" * 1_000_000 + " ann.lee7@example.com", "a.b@" + "x." * 50_000, "+._%-" * 100_000 + "1", "@-" * 200_000]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, text string")
    start = time.monotonic()
    got = df.select("i", pseudonyms.pseudonymise(F.col("text"), "secret").alias("p")).sort("i").collect()
    assert time.monotonic() - start < 30 and [r.p.replaced for r in got] == [1, 0, 0, 0]


def test_permutation_is_one_to_one(spark):
    moved = pseudonyms.permute(F.floor(F.col("id") / 487), F.col("id") % 487, F.lit(21), F.lit(487), "k", "date")
    assert spark.range(10227).select(moved.alias("m")).distinct().count() == 10227


PAGE = """<html><head><title>T</title><script>var a = "<p>no</p>";</script></head><body><header><h1>Site</h1></header>
<nav><ul><li><a href=/a>The first</a></li></ul></nav><div class="cookie-notice">We use cookies for the best of the site.</div>
<article><h1>Of &amp; on</h1><p>It   was<br>the <b>best</b> of times.<p>Short</article>
<div id=comments><p>This is the comment of a reader who was there and has to say it to all of us.</p></div>
<form><input><label>The name</label></form><footer>All of the rights</footer></body></html>"""


def test_main_text():
    assert main_text.main_text(PAGE) == "Of & on\n\nIt was the best of times.\n\nShort"
    bare = re.sub("</?article>", "", PAGE).replace("of times", "of times and it was the worst of times for all of them there")
    assert main_text.main_text(bare) == (
        "Of & on\n\nIt was the best of times and it was the worst of times for all of them there.\n\nShort")
    assert [main_text.main_text(x) for x in (None, "", "plain", "<p>a < b")] == ["", "", "plain", "a < b"]


def test_options_without_end_tags_hide_no_text():
    choice = "<select><option>The one<option>The other</select><article>"
    assert main_text.main_text(PAGE.replace("<article>", choice)) == main_text.main_text(PAGE)


@pytest.mark.parametrize("name", ["layout has-sidebar", "with-sidebar", "no-sidebar wide", "content-with-sidebar"])
def test_wrappers_named_after_what_they_have_are_no_furniture(name):
    wrapped = PAGE.replace("<article>", f'<div class="{name}"><article>').replace("</article>", "</article></div>")
    assert main_text.main_text(wrapped) == main_text.main_text(PAGE)
    beside = PAGE.replace("<article>", f'<div class="{name} sidebar">The latest of the news</div><article>')
    assert main_text.main_text(beside) == main_text.main_text(PAGE)


def article_between(before, after=""):
    """The page's article with other markup around it."""
    return PAGE.replace("<article>", before + "<article>").replace("</article>", "</article>" + after)


@pytest.mark.parametrize("page", [
    PAGE.replace("</head>", ""), PAGE.replace("</head><body>", ""),
    article_between("<p class=share>Share the text with a friend of the house<div>", "</div>"),
    article_between('<div class="notice-board">', "</div>"),
    article_between("", '<article class="comment"><p>It is the comment of a reader who has to say this to all of us.</p></article>')])
def test_valid_pages_lose_no_text(page):
    assert main_text.main_text(page) == main_text.main_text(PAGE)


def test_chats_with_other_columns_and_reference_like_keys(spark):
    turns = spark.createDataFrame([(1, 0, "user", "hi", "x")], "conv_id long, turn int, role string, text string, call_id string")
    calls = spark.createDataFrame([(1, 0, f"c{i}", "t", text, "x") for i, text in enumerate([
        '{"@type": "a"}', '{"@c9" : "say \\"@c8\\" twice"}', '{"a": "@c0", "b": ["@c1"]}', '{"a": "@c2"}'])],
        "conv_id long, turn int, call_id string, name string, arguments string, level string")
    results = spark.createDataFrame([(1, f"c{i}", "ok", 7) for i in range(4)], "conv_id long, call_id string, content string, turn int")
    tools = spark.createDataFrame([], "name string, parameters array<struct<name string, type string, required boolean>>")
    rows = chats.format_chats(spark, turns, calls, results, tools).collect()
    assert {r.call_id: r.step for r in rows if '"name"' in r.message} == {"c0": 1, "c1": 1, "c2": 3, "c3": 5}
    empty = [t.where("false") for t in (turns, calls, results, tools)]
    assert chats.format_chats(spark, *empty).count() == 0


def test_chats_link_order_and_validate(spark):
    turns = spark.createDataFrame([(1, 0, "user", "hi"), (1, 1, "assistant", None), (2, 0, "user", "")],
                                  "conv_id long, turn int, role string, text string")
    calls = spark.createDataFrame([
        (1, 1, "c", "add", '{"b": "@b", "a": 1}'), (1, 1, "b", "add", '{"b":"@a","a":2}'), (1, 1, "a", "add", '{"a": "x"}'),
        (1, 1, "loop", "add", '{"a":1,"b":"@loop"}'), (1, 1, "d", "none", "[1]")],
        "conv_id long, turn int, call_id string, name string, arguments string")
    results = spark.createDataFrame([(1, c, "ok") for c in ("a", "b", "loop", "d", "lost")],
                                    "conv_id long, call_id string, content string")
    tools = spark.createDataFrame([("add", [("a", "integer", True), ("b", "string", False)])],
                                  "name string, parameters array<struct<name string, type string, required boolean>>")
    rows = chats.format_chats(spark, turns, calls, results, tools).collect()
    assert len(rows) == 3 + 5 + 5
    asked = {r.call_id: r for r in rows if '"name"' in r.message}
    assert [asked[c].step for c in ("a", "b", "c", "loop")] == [1, 3, 5, None]
    assert asked["c"].message == '{"arguments":{"a":1,"b":"@b"},"id":"c","name":"add","role":"assistant"}'
    assert {c: r.problems for c, r in asked.items()} == {
        "a": ["wrong type of a"], "b": [], "c": ["no result"], "loop": ["unresolved reference"],
        "d": ["unknown tool", "arguments are not an object"]}
    assert [r.problems for r in rows if r.call_id == "lost"] == [["no call"]]


def test_empty_tables(spark, docs, folder):
    none = docs.where("false")
    ranks = os.path.join(folder, "byte_bpe_50k.tiktoken")
    for result in (exact_dedup.exact_duplicates(spark, none), exact_dedup.drop_exact_copies(spark, none),
                   simhash.near_duplicates(spark, none), simhash.drop_near_copies(spark, none),
                   passages.remove_repeats(spark, none), packing.pack(spark, none, ranks), byte_pairs.round_trips(none, ranks),
                   language.keep_languages(none.withColumn("lang", F.lit("en"))), pseudonyms.pseudonymise_texts(none, "k"),
                   neighbours.nearest(spark, spark.createDataFrame([], "vec_id long, embedding array<float>"), "true"),
                   main_text.extract(spark.createDataFrame([], "html string"))):
        assert result.count() == 0
