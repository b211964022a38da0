"""Whole jobs on small written tables, column by column, against plain versions of what they return."""

import random
import struct
from itertools import combinations
from zlib import crc32

import numpy as np
import pytest
from test_simhash import plain_fingerprint, roots_of, texts
from test_suffixes import plain as plain_repeats
from tokenizers import Tokenizer

from parasol.llm.mixing import source_mix
from parasol.llm.neighbours import embedding_near_duplicates
from parasol.llm.packing import default_tokenizer, packed_sequences
from parasol.llm.simhash import simhash_near_duplicates
from parasol.llm.suffixes import document_repeats


@pytest.fixture(scope="module")
def written(spark, tmp_path_factory):
    rnd = random.Random(8)
    root = str(tmp_path_factory.mktemp("tables"))
    docs = [(i, t, "en", rnd.choice(["a", "b", None])) for i, t in enumerate(texts())]
    spark.createDataFrame(docs, "doc_id long, text string, lang string, source string").write.parquet(f"{root}/documents.parquet")
    rng = np.random.default_rng(8)
    base = rng.normal(size=(30, 8))
    x = np.float32(np.concatenate([base, base[:10] + rng.normal(size=(10, 8)) * 0.2, base[:5]]))
    vectors = [(i, v.tolist(), i % 5 // 3) for i, v in enumerate(x)] + [(90, None, 1), (91, x[0].tolist(), None)]
    spark.createDataFrame(vectors, "vec_id long, embedding array<float>, label int").write.parquet(f"{root}/embeddings.parquet")
    return root, docs, vectors


def test_document_repeats(spark, written):
    root, docs, _ = written
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in document_repeats(spark, root).collect()}
    assert got == plain_repeats([d[:2] for d in docs])


def test_simhash_near_duplicates(spark, written):
    root, docs, _ = written
    marks = {i: plain_fingerprint(t) for i, t, *_ in docs}
    roots = roots_of(marks, [(a, b) for a, b in combinations(marks, 2) if (marks[a] ^ marks[b]).bit_count() <= 4])
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash_near_duplicates(spark, root).collect()}
    assert got == {i: (f"{m:016x}", roots[i]) for i, m in marks.items()}


def test_embedding_near_duplicates(spark, written):
    root, _, vectors = written
    good = {i: (np.array(v, float) / np.linalg.norm(v), label) for i, v, label in vectors if v is not None and label is not None}
    links = [(a, b) for a, b in combinations(good, 2) if good[a][1] == good[b][1] and good[a][0] @ good[b][0] >= 0.93]
    roots = roots_of([v[0] for v in vectors], links)
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in embedding_near_duplicates(spark, root).collect()}
    assert links and got == {i: (sum(i in pair for pair in links), r, i == r) for i, r in roots.items()}


def test_packed_sequences(spark, written):
    root, docs, _ = written
    encode = Tokenizer.from_file(default_tokenizer()).encode
    ids = {i: [*encode(t or "", add_special_tokens=False).ids, 2] for i, t, *_ in docs}
    pieces = packed_sequences(spark, root).collect()
    for r in pieces:
        part = ids[r.doc_id][r.start:r.start + r.length]
        assert r.doc_tokens == len(ids[r.doc_id]) and r.ids_crc32 == crc32(struct.pack(f"<{len(part)}I", *part))
    for key, start in ((lambda r: r.doc_id, lambda r: r.start), (lambda r: r.sequence_id, lambda r: r.offset)):
        ends = {}
        for r in sorted(pieces, key=lambda r: (key(r), start(r))):
            assert start(r) == ends.get(key(r), 0)
            ends[key(r)] = start(r) + r.length
        assert max(ends.values()) <= 4096 or ends == {i: len(t) for i, t in ids.items()}


def test_source_mix(spark, written):
    root, docs, _ = written
    sizes = {i: len((t or "").encode().split()) for i, t, *_ in docs}
    source = {i: s for i, *_, s in docs}
    total = {s: sum(n for i, n in sizes.items() if source[i] == s) for s in set(source.values())}
    got = source_mix(spark, root).collect()
    assert {r.doc_id: (r["size"], r.source_size) for r in got} == {i: (n, total[source[i]]) for i, n in sizes.items()}
    assert all(0 <= r.taken <= 3 * r["size"] and r.target <= 3 * r.source_size for r in got)
    for s in total:
        mine = [r for r in got if source[r.doc_id] == s]
        assert abs(sum(r.taken for r in mine) - mine[0].target) <= 1
