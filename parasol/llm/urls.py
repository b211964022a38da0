"""URL filters: lists of hosts and paths, matched without joining pages to them.

A list is encoded as a cascade of Bloom filters. The first level holds the
listed keys. Keys of the corpus that it takes for listed by mistake go into
the second level, listed keys that the second takes for mistakes go into the
third, and so on until a level makes no mistake. As every key of the corpus
was tried, the cascade answers exactly for all of them, and it is small
enough to be part of the query: about log2(keys of the corpus / listed keys)
+ 4 bits for each listed key.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parasol.llm.common import fresh
from parasol.session import saved

ALLOW, BLOCK = "allow", "block"
# (host and path, what becomes of the pages below it)
RULES = [("net/", BLOCK), ("example.net/en/", ALLOW), ("example.com/de/", BLOCK), ("org/fr/", ALLOW)]
LATER_RATE = 0.5  # share of mistakes of all levels but the first
MASK = (1 << 56) - 1


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty if it is NULL or has no ``://``."""
    start = F.instr(url, "://")
    rest = F.when(start > 0, F.substring(url, start + 3, F.length(url))).otherwise("")
    host = F.translate(F.regexp_extract(rest, "^[^/?#]*", 0), ascii_uppercase, ascii_lowercase)
    return host, F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1)


def _bits(key: Column, level: int, size: int, hashes: int) -> list[Column]:
    """Places of a key in a filter of ``size`` bits."""
    one = F.xxhash64(F.lit(level), key).bitwiseAND(F.lit(MASK))
    two = F.xxhash64(key, F.lit(level)).bitwiseAND(F.lit(MASK))
    return [(one + two * i) % size for i in range(hashes)]


def _filter(keys: DataFrame, count: int, rate: float, level: int) -> Callable[[Column], Column]:
    """A Bloom filter of the ``count`` rows of column ``key``; returns its test."""
    hashes = max(1, round(-math.log2(rate)))
    size = max(64, math.ceil(count * hashes / math.log(2)))
    words = keys.select(F.explode(F.array(*_bits(F.col("key"), level, size, hashes))).alias("bit")).groupBy(
        F.shiftright("bit", 6).alias("word")).agg(F.bit_or(F.expr("shiftleft(1L, CAST(bit % 64 AS INT))")).alias("bits"))
    held = [0] * (size // 64 + 1)
    for row in words.collect():  # as many words as the filter has, which goes by the length of the list
        held[row.word] = row.bits
    array = F.split(F.lit(",".join(map(str, held))), ",").cast("array<bigint>")  # computed once, when the query is planned

    def test(key: Column) -> Column:
        out = None
        for bit in _bits(key, level, size, hashes):
            hit = F.getbit(F.get(array, F.shiftright(bit, 6).cast("int")), (bit % 64).cast("int")) == 1
            out = hit if out is None else out & hit
        return out

    return test


def cascade(listed: DataFrame, universe: DataFrame, keys: int) -> Callable[[Column], Column]:
    """Exact test for the keys of ``listed`` among those of ``universe``.

    Both have a column ``key``, ``listed`` each key once; ``keys`` is about
    how many ``universe`` has, and only bears on the size. Keys of ``listed``
    that ``universe`` lacks do no harm.
    """
    n = listed.count()
    if not n:
        return lambda key: F.lit(False)
    tests = [_filter(listed, n, min(LATER_RATE, n / (math.sqrt(2) * max(keys, n))), 0)]
    here = listed
    # Mistakes of the first level; from here on only small sets are tried.
    there = saved(universe.where(tests[0]("key")).select("key").distinct().join(listed, "key", "left_anti"), "mistakes")
    while (wrong := there.count()) > 0:
        tests.append(_filter(there, wrong, LATER_RATE, len(tests)))
        here, there = there, saved(here.where(tests[-1]("key")), "mistakes")

    def member(key: Column) -> Column:
        out = F.lit(len(tests) % 2 == 1)
        for level in reversed(range(len(tests))):  # a key that a level lacks is what the level before took it for
            out = F.when(tests[level](key), out).otherwise(level % 2 == 1)
        return out

    return member


def judge(pages: DataFrame, rules: list[tuple[str, str]], url: str = "url", default: str = ALLOW) -> DataFrame:
    """``pages`` with host, path, rule and verdict of each URL.

    A rule, written as host and path, fits its host and all hosts below it, if
    the path starts with the rule's; the longest that fits decides, and
    ``default`` where none does. Of a rule given twice the last one counts.
    A NULL URL, or one without ``://``, has an empty host and path. Columns
    get an underscore before their name where the table has that name
    already. An empty table gives no rows.
    """
    spark = pages.sparkSession
    host, path, rule, verdict, keys = fresh(pages, "host", "path", "rule", "verdict", "keys")
    h, p = host_and_path(F.col(url))
    known = {r: v for r, v in rules}
    # Rules differ in the number of host labels and the length of the path; a URL has one key for each such pair.
    shapes = sorted({(r.partition("/")[0].count(".") + 1, len(r) - len(r.partition("/")[0])) for r in known})
    every = F.array(*[F.struct(F.lit(a).alias("labels"), F.lit(b).alias("chars")) for a, b in shapes])
    labels = F.length(F.regexp_replace(F.col(host), "[^.]", "")) + 1
    fits = F.filter(every, lambda s: (s["labels"] <= labels) & (s["chars"] <= F.length(path)))
    split = F.split(F.col(host), r"\.")
    key_of = lambda s: F.concat(F.array_join(F.slice(split, -s["labels"], s["labels"]), "."), F.substring(F.col(path), F.lit(1), s["chars"]))
    found = pages.withColumns({host: h, path: p}).withColumn(keys, F.transform(fits, key_of) if shapes else F.array().cast("array<string>"))
    listed = spark.range(1).select(F.inline(F.array(*[
        F.struct(F.lit(r).alias("key"), F.lit(v).alias("verdict")) for r, v in known.items()]))) if known else \
        spark.range(0).select(F.lit("").alias("key"), F.lit("").alias("verdict"))
    corpus = found.select(F.explode(keys).alias("key"))
    is_rule = cascade(listed.select("key"), corpus, pages.count() * len(shapes))
    is_blocked = cascade(listed.where(F.col("verdict") == BLOCK).select("key"), listed.select("key"), len(known))
    longest = F.array_max(F.transform(F.filter(keys, is_rule), lambda k: F.struct(F.length(k).alias("n"), k.alias("key"))))["key"]
    return found.withColumn(rule, longest).withColumn(
        verdict, F.when(F.col(rule).isNull(), default).when(is_blocked(F.col(rule)), BLOCK).otherwise(ALLOW)).drop(keys)


def judged_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Whether each URL of ``pages`` may be used."""
    pages = spark.read.parquet(f"{sf_dir}/pages.parquet").select("page_id", "url")
    return judge(pages, RULES).select("page_id", "host", "path", "rule", "verdict")
