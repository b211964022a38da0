"""SimHash near duplicates against a comparison of all fingerprints."""

import random

import numpy as np
from xxhash import xxh64_intdigest

from parasol.session import saved
from parasol.operators.components import connected_components
from parasol.llm.simhash import close_links, drop_near_duplicates, fingerprint, simhash_duplicates

DOCS = "doc_id long, text string, lang string, source string, n_chars long, value string"


def roots_of(nodes, links):
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in links:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return {n: find(n) for n in nodes}


def plain_fingerprint(text):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").encode().split()
    if not words:
        return 0
    shingles = [b" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))]
    hashes = [xxh64_intdigest(s, seed=42) for s in shingles]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


def texts():
    rnd = random.Random(5)
    base = [" ".join(rnd.choice("ab cd ef gh Éa ij kl mn".split()) + str(rnd.randrange(99)) for _ in range(n))
            for n in (1, 3, 4, 5, 60, 200, 3000)]
    edited = [t + " end" for t in base[4:]] + [t.replace("cd1", "x") for t in base[4:]]
    return [*base, *edited, base[5], base[5].upper(), "", None, " \t\n", "   one word"]


def test_fingerprint_matches_the_definition():
    for t in texts():
        assert fingerprint(t) % (1 << 64) == plain_fingerprint(t)


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 100 + i) for i in range(1, 30)] + [(7, 7), (205, 201), (205, 203)]
    got = connected_components(spark.createDataFrame(links, "a long, b long"))
    nodes = {n for a, b in links if a != b for n in (a, b)}
    assert {r.node: r.root for r in got.collect()} == roots_of(nodes, links)
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_links_connect_all_close_pairs(spark):
    rnd = random.Random(3)
    values = {rnd.getrandbits(64) for _ in range(300)}
    for v in list(values)[:60]:
        for _ in range(rnd.choice([1, 2, 40])):
            values.add(v ^ sum(1 << b for b in rnd.sample(range(64), rnd.choice([1, 2, 3, 4, 5]))))
    values = np.array(sorted(values), np.uint64).view(np.int64).tolist()
    close = [(a, b) for a in values for b in values if a < b and (a ^ b) % (1 << 64) and ((a ^ b) % (1 << 64)).bit_count() <= 4]
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "50")
    try:
        frame = spark.createDataFrame([(v,) for v in values], "value long")
        links = [tuple(r) for r in saved(close_links(frame), "links").collect()]
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert all(((a ^ b) % (1 << 64)).bit_count() <= 4 for a, b in links)
    assert roots_of(values, links) == roots_of(values, close)


def test_duplicates_and_dropped_rows(spark):
    rows = [(i, t, "en", None, None, "clash") for i, t in enumerate(texts())]
    rows += [rows[4], (None, "only one without an id", None, None, 3, None)]
    docs = spark.createDataFrame(rows, DOCS)
    prints = {r[0]: plain_fingerprint(r[1]) for r in rows}
    close = [(a, b) for a in prints for b in prints
             if None not in (a, b) and (prints[a] ^ prints[b]).bit_count() <= 4]
    want = roots_of([i for i in prints if i is not None], close) | {None: None}
    got = simhash_duplicates(docs).collect()
    assert len(got) == len(rows)
    assert {r.doc_id: (int(r.fingerprint, 16), r.component_id) for r in got} == {i: (prints[i], want[i]) for i in prints}
    kept = drop_near_duplicates(docs)
    assert kept.schema == docs.schema
    assert sorted(r.doc_id for r in kept.collect() if r.doc_id is not None) == sorted(set(want.values()) - {None})
    assert drop_near_duplicates(docs.limit(0)).count() == 0 and simhash_duplicates(docs.limit(0)).count() == 0
