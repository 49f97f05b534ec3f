"""Allow and block lists of hosts and paths, looked up in cascades of Bloom filters.

A rule fits a host, all its subdomains and every path that starts with the rule's; the longest
fitting rule decides. Each address therefore has a few possible rules, one for each pair of label
count and path length that the lists hold.

A cascade tells listed keys from all others without a join. Its first filter holds the listed
keys. The second holds those keys of the corpus that pass the first by chance, the third the listed
keys that pass the second by chance, and so on, until nothing passes by chance. The first filter
that a key fails then settles it: exactly, for every key the cascade was built over. Only the first
level sees the corpus; the later ones hold fewer keys than the list.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.session import store

ALLOW, BLOCK = "allow", "block"
#: The largest list, since its filters (about five bytes a key) are sent to every executor.
MOST_KEYS = 20_000_000


class BloomFilter:
    """A set of strings that never misses a member and takes others for one at a known rate."""

    def __init__(self, bits: np.ndarray, hashes: int, level: int):
        self.bits, self.hashes, self.level = bits, hashes, level

    @staticmethod
    def shape(keys: int, rate: float) -> tuple[int, int]:
        """Bytes and hash functions for ``keys`` members at the false-positive ``rate``."""
        bits = max(64.0, -keys * np.log(rate) / np.log(2) ** 2)
        return int(np.ceil(bits / 8)), max(1, round(-np.log2(rate)))

    @staticmethod
    def places(keys: list[str], size: int, hashes: int, level: int) -> np.ndarray:
        """Bit numbers of each key, one row per key."""
        both = np.array([divmod(xxhash.xxh3_128_intdigest(k, level), 1 << 64) for k in keys], np.uint64).reshape(-1, 2)
        steps = np.arange(hashes, dtype=np.uint64)
        return (both[:, :1] + (both[:, 1:] | np.uint64(1)) * steps) % np.uint64(size * 8)

    def has(self, keys: list[str]) -> np.ndarray:
        at = self.places(keys, len(self.bits), self.hashes, self.level)
        return ((self.bits[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8)) & 1).all(axis=1)


class Cascade:
    """Filters that hold, in turn, listed keys and others that passed so far."""

    def __init__(self, filters: list[BloomFilter]):
        self.filters = filters

    def has(self, keys: list[str]) -> np.ndarray:
        """Which keys are listed: exact for the listed keys and for all keys the cascade was built over."""
        listed = np.full(len(keys), len(self.filters) % 2 == 1)
        left = np.arange(len(keys))
        for level, held in enumerate(self.filters):
            passed = held.has([keys[i] for i in left])
            listed[left[~passed]] = level % 2 == 1
            left = left[passed]
        return listed


def _bloom(keys: DataFrame, count: int, rate: float, level: int) -> BloomFilter:
    """A filter of the column ``key``; the bits of each part of the table are joined by OR."""
    size, hashes = BloomFilter.shape(count, rate)

    def mark(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            at = np.unique(BloomFilter.places(list(b["key"]), size, hashes, level))
            word, bit = (at >> np.uint64(5)).astype(np.int64), np.left_shift(1, (at & np.uint64(31)).astype(np.int64))
            yield pd.DataFrame({"word": word, "bits": bit}).groupby("word", as_index=False).sum()

    words = keys.mapInPandas(mark, "word long, bits long").groupBy("word").agg(F.bit_or("bits").alias("bits")).toPandas()
    bits = np.zeros(-(-size // 4), "<u4")
    bits[words["word"].to_numpy(np.int64)] = words["bits"].to_numpy(np.int64)
    return BloomFilter(bits.view(np.uint8)[:size].copy(), hashes, level)


def _passing(keys: DataFrame, held: BloomFilter) -> DataFrame:
    """The distinct keys that pass a filter; repeats in a batch are dropped before the shuffle."""
    sent = keys.sparkSession.sparkContext.broadcast(held)

    def judge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            distinct = list(b["key"].unique())
            yield pd.DataFrame({"key": np.array(distinct, object)[sent.value.has(distinct)]})

    return keys.mapInPandas(judge, "key string").distinct()


def build_cascade(spark: SparkSession, listed: DataFrame, universe: DataFrame) -> Cascade:
    """A cascade that holds the column ``key`` of ``listed`` exactly among all keys of ``universe``.

    Both may repeat keys; null keys are left out. The first filter lets through about as many other
    keys as are listed, each later one half of what reaches it.
    """
    members = store(spark, listed.select("key").where("key is not null").distinct(), "listed-keys")
    count = members.count()
    if count > MOST_KEYS:
        raise ValueError(f"{count} keys are listed; {MOST_KEYS} is the most")
    if not count:
        return Cascade([])
    others = universe.select("key").where("key is not null")
    rate = min(0.5, count / max(1, others.agg(F.approx_count_distinct("key")).first()[0]))
    filters = [_bloom(members, count, rate, 0)]
    inside = members
    outside = store(spark, _passing(others, filters[0]).join(members, "key", "left_anti"), "passing-keys")
    while count := outside.count():
        filters.append(_bloom(outside, count, 0.5, len(filters)))
        inside, outside = outside, store(spark, _passing(inside, filters[-1]), "passing-keys")
    return Cascade(filters)


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host in lower case (A-Z only) and path of an address; both empty for null or without ``://``."""
    rest = F.when(F.contains(url, F.lit("://")), F.substring(url, F.locate("://", url) + 3, F.length(url)))
    rest = F.coalesce(rest, F.lit(""))
    host = F.regexp_extract(rest, "^[^/?#]*", 0)
    path = F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), path


def _possible_rules(host: Column, path: Column, shapes: list[tuple[int, int]]) -> Column:
    """The keys of all rules that could fit an address, longest first; ``shapes`` are label counts and path lengths."""
    known = F.array(*(F.struct(F.lit(labels).alias("labels"), F.lit(chars).alias("chars")) for labels, chars in shapes))
    fitting = F.filter(known, lambda s: (host != "") & (s["labels"] <= F.size(F.split(host, "[.]"))) & (
        s["chars"] <= F.length(path)))
    key = lambda s: F.concat(F.call_function("substring_index", host, F.lit("."), -s["labels"]),
                             F.substring(path, F.lit(1), s["chars"]))
    ranked = F.transform(fitting, lambda s: F.struct(F.length(key(s)).alias("n"), s["labels"].alias("labels"), key(s).alias("key")))
    return F.transform(F.reverse(F.array_sort(ranked)), lambda r: r["key"])


def judge_urls(spark: SparkSession, pages: DataFrame, rules: DataFrame, url_col: str = "url", result: str = "judged",
               default: str = ALLOW) -> DataFrame:
    """``pages`` with a column ``result``: ``host``, ``path``, ``rule`` and ``verdict`` of each address.

    ``rules`` has ``host``, ``path`` and ``action`` (``allow`` or ``block``). ``rule`` is the longest
    that fits, written as host and path (of equally long ones that with the longer host), or null; an
    address that no rule fits gets ``default``. Null addresses and those without ``://`` have an empty host,
    which no rule fits. A rule given as both allow and block blocks; a null path fits every path. An
    existing column called ``result`` is replaced, all others stay; an empty list leaves all to ``default``.
    """
    host = F.translate("host", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    path = F.coalesce("path", F.lit(""))
    listed = rules.where("host != ''").select(
        F.concat(host, path).alias("key"), "action", F.size(F.split(host, "[.]")).alias("labels"), F.length(path).alias("chars"))
    shapes = [tuple(r) for r in listed.select("labels", "chars").distinct().sort("labels", "chars").collect()]
    found_host, found_path = host_and_path(F.col(url_col).cast("string"))
    if not shapes:
        nothing = F.lit(None).cast("string")
        return pages.withColumn(result, F.struct(found_host.alias("host"), found_path.alias("path"), nothing.alias("rule"),
                                                 F.lit(default).alias("verdict")))
    split = pages.withColumn(result, F.struct(found_host.alias("host"), found_path.alias("path")))
    possible = _possible_rules(F.col(f"{result}.host"), F.col(f"{result}.path"), shapes)
    on_list = build_cascade(spark, listed, split.select(F.explode(possible).alias("key")))
    blocking = build_cascade(spark, listed.where(F.col("action") == BLOCK), listed)
    sent = spark.sparkContext.broadcast((on_list, blocking))

    @F.pandas_udf("rule string, blocks boolean")
    def decide(keys: pd.Series) -> pd.DataFrame:
        on_list, blocking = sent.value
        distinct = list({k for row in keys for k in row})
        blocks = dict(zip(distinct, zip(on_list.has(distinct), blocking.has(distinct))))
        rules = [next((k for k in row if blocks[k][0]), None) for row in keys]
        return pd.DataFrame({"rule": rules, "blocks": [None if r is None else bool(blocks[r][1]) for r in rules]}, dtype=object)

    found = f"{result}.found"
    judged = split.withColumn(result, F.col(result).withField("found", decide(possible)))
    verdict = F.when(F.col(f"{found}.blocks"), BLOCK).when(~F.col(f"{found}.blocks"), ALLOW).otherwise(default)
    return judged.withColumn(result, F.struct(f"{result}.host", f"{result}.path", f"{found}.rule", verdict.alias("verdict")))


#: The rules for ``page_verdicts``: host, path and action.
PAGE_RULES = [("com", "/", ALLOW), ("example.com", "/en/", BLOCK), ("www.example.com", "/en/", ALLOW),
              ("net", "/es/", BLOCK), ("net", "/fr/", BLOCK)]


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each of all ``pages`` may be used, by ``PAGE_RULES``."""
    pages = spark.read.parquet(f"{folder}/pages.parquet").select("page_id", "url")
    rules = spark.createDataFrame(PAGE_RULES, "host string, path string, action string")
    return judge_urls(spark, pages, rules).select("page_id", "judged.*")

#: The result of ``page_verdicts`` in plain SQL over a view ``pages``.
PAGE_VERDICTS_SQL = """
with rules(rule_host, rule_path, action) as (values ('com', '/', 'allow'), ('example.com', '/en/', 'block'),
  ('www.example.com', '/en/', 'allow'), ('net', '/es/', 'block'), ('net', '/fr/', 'block')),
rest as (select page_id, case when contains(url, '://') then substr(url, strpos(url, '://') + 3) else '' end as rest from pages),
split as (select page_id, translate(regexp_extract(rest, '^[^/?#]*'), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') as host,
  regexp_extract(rest, '^[^/?#]*([^?#]*)', 1) as path from rest)
select page_id, host, path, max_by(rule_host || rule_path, length(rule_host || rule_path)) as rule,
  coalesce(max_by(action, length(rule_host || rule_path)), 'allow') as verdict
from split left join rules on ends_with('.' || host, '.' || rule_host) and starts_with(path, rule_path)
group by page_id, host, path
"""
