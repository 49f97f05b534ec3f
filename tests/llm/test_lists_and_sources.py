"""Rearranged texts, address lists and source differences against plain versions of the same rules.

All texts and addresses here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.helpers import rows, spark_rows
from tidemark.llm import divergence, fill_middle, url_lists

ODD_TEXTS = ["one two  three\n four", None, "", "  \t", "é 漢字 😀 ends with space ", "\n\nstarts", "word", "a<P>b c d",
             "a < P > <", "x" * 5000 + " " * 3000 + "y", "\x1c \x85 \u2003 wide", *("w%d x" % i * (i % 9) for i in range(60))]


def by_definition(doc_id, text):
    """The rearranged text, cut on strings by the pattern of a unit."""
    text = text or ""
    units = re.findall(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+", text)
    digest = hashlib.sha256(f"42:{doc_id}".encode()).hexdigest()
    h = [int(digest[8 * i:8 * i + 8], 16) for i in range(4)]
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 50:
        return len(units), "plain", None, None, text
    a, b = sorted((h[0] % (len(units) + 1), h[1] % (len(units) + 1)))
    prefix, middle, suffix = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    if h[3] % 100 < 80:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_rearranged_texts_and_the_way_back(spark):
    table = [(i, t, "kept") for i, t in enumerate(ODD_TEXTS * 4)]
    df = spark.createDataFrame(table + table[:1], "doc_id long, text string, _text string")
    done = fill_middle.fill_in_middle(df)
    assert done.columns == ["doc_id", "text", "_text", "fim"]
    back = done.select("*", fill_middle.original_text(F.col("fim.output"), F.col("fim.form")).alias("back")).collect()
    assert len(back) == len(table) + 1 and {r.fim.form for r in back} == {"plain", "psm", "spm"}
    for r in back:
        f = r.fim
        assert (f.units, f.form, f.prefix_chars, f.middle_chars, f.output) == by_definition(r.doc_id, r.text)
        assert r.back == (r.text or "") and r._text == "kept"
    assert fill_middle.fill_in_middle(df.where("false")).count() == 0


def test_every_cut_is_undone():
    settings = fill_middle.Settings()
    for text in (b"", b"a", b"ab<", "né ".encode()):
        for a in range(len(text) + 1):
            for b in range(a, len(text) + 1):
                for form in (fill_middle.PSM, fill_middle.SPM):
                    made = fill_middle.rearrange(text, a, b, form, settings)
                    assert fill_middle.restore(bytes(made), form, settings) == text


@pytest.mark.parametrize("marks", [("", "<S>", "<M>"), ("<P>", "<P>", "<M>"), ("<P", "<P>", "<M>"), ("a<", "<S>", "<M>")])
def test_ambiguous_sentinels_are_refused(marks):
    with pytest.raises(ValueError):
        fill_middle.Settings(prefix=marks[0], suffix=marks[1], middle=marks[2])


def test_document_blocks_digest_the_texts(spark, sf0001):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{sf0001}/documents.parquet").collect()}
    sha = lambda t: hashlib.sha256((t or "").encode()).hexdigest()
    got = fill_middle.document_blocks(spark, sf0001).collect()
    assert len(got) == len(texts)
    for r in got:
        n, form, prefix, middle, output = by_definition(r.doc_id, texts[r.doc_id])
        assert tuple(r)[1:] == (n, form, prefix, middle, sha(output), sha(texts[r.doc_id]))


def test_a_cascade_is_exact_over_its_universe(spark):
    rng = random.Random(3)
    universe = [f"host{rng.randrange(10**9)}.test/" for _ in range(20000)]
    listed = universe[:3000] + ["never.seen.test/"] * 2
    keys = lambda values: spark.createDataFrame([(v,) for v in values], "key string")
    cascade = url_lists.build_cascade(spark, keys([*listed, None]), keys([*universe, *universe[:5000], None]))
    assert len(cascade.filters) > 2
    both = [*universe, "never.seen.test/"]
    assert (cascade.has(both) == np.isin(both, listed)).all()
    assert not url_lists.build_cascade(spark, keys([]), keys(universe)).has(universe).any()
    assert url_lists.build_cascade(spark, keys(listed), keys([])).has(listed).all()


def test_the_longest_rule_decides(spark):
    urls = {"http://a.b.test/x/y": ("b.test/x/", "block"), "http://b.test/x/y?q#f": ("b.test/x/", "block"),
            "HTTP://A.B.TEST/x": ("test", "allow"), "http://c.a.b.test/x/ok/1": ("a.b.test/x/ok", "allow"),
            "http://xb.test/x/": ("test", "allow"), "http://b.test?x=/x/": ("test", "allow"), "http://other.org/x/": (None, "allow"),
            "b.test/x/": (None, "allow"), "": (None, "allow"), None: (None, "allow"), "http:///x/": (None, "allow"),
            "x://both.org/": ("both.org/", "block"), "http://" + "a." * 3000 + "test/": ("test", "allow")}
    rules = spark.createDataFrame([("B.test", "/x/", "block"), ("test", None, "allow"), ("a.b.test", "/x/ok", "allow"), (None, "/", "block"),
                                   ("both.org", "/", "allow"), ("both.org", "/", "block")], "host string, path string, action string")
    pages = spark.createDataFrame([(u, "kept") for u in [*urls, None]], "url string, rule string")
    got = url_lists.judge_urls(spark, pages, rules)
    assert got.columns == ["url", "rule", "judged"] and got.count() == len(urls) + 1
    assert {r.url: (r.judged.rule, r.judged.verdict) for r in got.collect()} == urls
    assert url_lists.judge_urls(spark, pages.where("false"), rules).count() == 0
    open_list = url_lists.judge_urls(spark, pages, rules.where("false"), default="block")
    assert {r.judged.verdict for r in open_list.collect()} == {"block"}


def compare_with_sql(query, spark, folder, table, sql):
    con = duckdb.connect()
    con.execute(f"create view {table} as select * from '{folder}/{table}.parquet'")
    got = query(spark, folder)
    want = con.execute(f"select {', '.join(got.columns)} from ({sql})").fetchall()
    assert spark_rows(got) == rows(want)
    return want


@pytest.mark.parametrize("size", ["sf0.01", "odd"])
def test_page_verdicts_equal_sql(spark, sf001, size):
    folder = os.path.join(os.path.dirname(sf001), size)
    assert compare_with_sql(url_lists.page_verdicts, spark, folder, "pages", url_lists.PAGE_VERDICTS_SQL)


def test_document_divergence_equals_sql(spark, sf001):
    want = compare_with_sql(divergence.document_divergence, spark, sf001, "documents", divergence.DOCUMENT_DIVERGENCE_SQL)
    assert {r[2] for r in want} == {"pair", "term"}


def divergence_by_definition(docs, least, smooth, top):
    words = lambda t: [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", t)]
    out = []
    for lang in {d[0] or "" for d in docs}:
        mine = [(s or "", words(t or "")) for d, s, t in docs if (d or "") == lang]
        seen = Counter(w for _, ws in mine for w in set(ws))
        kept = sorted(w for w, n in seen.items() if n >= least)
        count = {s: Counter(w for x, ws in mine if x == s for w in ws if w in kept) for s, _ in mine}
        count[None] = Counter(w for _, ws in mine for w in ws if w in kept)
        share = {s: {w: 1 + 10**9 * (c[w] + smooth) // (sum(c.values()) + smooth * len(kept)) for w in kept} for s, c in count.items()}
        for s in count.keys() - {None}:
            pairs = [(-sum(abs(share[s][w] - share[o][w]) for w in kept), o) for o in count if o not in (s, None)]
            terms = [(share[None][w] - share[s][w], w) for w in kept if count[s][w] and share[s][w] > share[None][w]]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
                out += [(lang, s, part, item, -value, i) for i, (value, item) in enumerate(found, 1)]
    return sorted(out)


@pytest.mark.parametrize("block", [4096, 5])
def test_divergence_by_definition(spark, monkeypatch, block):
    monkeypatch.setattr(divergence, "BLOCK", block)
    rng = random.Random(4)
    vocabulary = ["alpha", "Beta", "gamma9delta", "é", "漢字", "x_y", "[odd]", "naïve", *(f"w{c}" for c in "abcdefghijklmnop")]
    docs = [(rng.choice(["en", "de", None]), rng.choice(["a", "b", "c", None]), " ".join(rng.choices(vocabulary, k=rng.randrange(12))))
            for _ in range(300)] + [("en", "a", None), ("en", "silent", ""), ("fr", "only", "few words"), ("fr", "two", None), ("en", "a", "alpha" * 3000)]
    df = spark.createDataFrame([(*d, "x") for d in docs + docs[:1]], "lang string, source string, text string, term string")
    got = divergence.source_divergence(spark, df, least_documents=8, top=4).collect()
    assert sorted(tuple(r) for r in got) == divergence_by_definition(docs + docs[:1], 8, 5, 4)
    assert divergence.source_divergence(spark, df.where("false")).count() == 0
