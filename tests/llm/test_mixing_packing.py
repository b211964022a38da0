"""Source mixing against a plain fill-up, packing against an exact round trip."""

from collections import Counter, defaultdict

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from parasol.llm.mixing import first_words, mix_documents, mixed, source_targets
from parasol.llm.packing import default_tokenizer, pack

DOCS = "doc_id long, text string, lang string, source string, n_chars long, mix string"


def plain_targets(sizes, repeat=3):
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: i % 3 + 1 for i, s in enumerate(names)}
    left, target, free = float(sum(sizes.values())), {}, set(names)
    while free:
        level = left / sum(weight[s] for s in free)
        full = {s for s in free if level * weight[s] > repeat * sizes[s]}
        if not full:
            return target | {s: level * weight[s] for s in free}
        for s in full:
            target[s] = repeat * sizes[s]
            left -= target[s]
        free -= full
    return target


def docs(spark):
    rows = [(i, " ".join(["w"] * (i % 37)), "en", "big", None, "x") for i in range(900)]
    rows += [(1000 + i, f" a{i}\t b\nc ", "en", s, None, None) for i, s in enumerate(["s", "t", "é", None, "s", "Z"] * 5)]
    rows += [rows[5], (None, "no id here", None, "s", None, None), (7, None, None, "void", None, None)]
    return spark.createDataFrame(rows, DOCS)


def test_targets_fill_up(spark):
    for sizes in ({"a": 100, "b": 5, "c": 1, None: 3, "d": 0}, {"a": 0}, {"x": 7}, {"a": 1, "b": 1000, "c": 10, "é": 400}):
        got = source_targets(spark.createDataFrame(list(sizes.items()), "source string, size long"))
        want = plain_targets(sizes)
        assert all(abs(r.target - want[r.source]) < 1e-6 for r in got.collect()) and got.count() == len(want)


def test_taken_words_meet_the_budgets(spark):
    table = docs(spark).withColumn("size", F.coalesce(F.size(F.expr(r"filter(split(text, '\\s+'), w -> w <> '')")), F.lit(0)).cast("long"))
    got = mixed(table, bits=3).select("doc_id", "source", "size", "mix.*").collect()
    assert len(got) == table.count()
    taken = defaultdict(int)
    for r in got:
        taken[r.source] += r.taken
        assert 0 <= r.taken <= 3 * r.size and r.taken == r.copies * r.size + r.cut
    assert all(abs(taken[r.source] - r.target) <= 0.5 for r in got)
    assert sorted(map(str, got)) == sorted(map(str, mixed(table.repartition(5), bits=3).select(
        "doc_id", "source", "size", "mix.*").collect()))
    out = mix_documents(docs(spark))
    assert out.columns == docs(spark).columns
    words = Counter()
    for r in out.collect():
        words[r.source] += len((r.text or "").split())
    assert words == Counter({s: n for s, n in taken.items() if n})
    assert mix_documents(docs(spark).limit(0)).count() == 0


def test_first_words(spark):
    frame = spark.createDataFrame([(" a b\n\nc  d", 2), ("a b c", 1), ("a b", 2)], "text string, n long")
    assert [r[0] for r in frame.select(first_words(F.col("text"), F.col("n"))).collect()] == [" a b\n\n", "a ", "a b"]


def test_pieces_restore_every_document(spark):
    long = " ".join(f"Wörd{i} it's 12.5!" for i in range(3000))
    texts = ["", None, " \n", "Hello  world\tagain", "é ́x a b\x1cc <|endoftext|>x", long, long, "x" * 5000]
    texts += [f"short {i}" for i in range(300)]
    table = spark.createDataFrame([(i % 305, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, start int")
    rows = pack(table.repartition(7), default_tokenizer(), length=256).collect()
    tokenizer = Tokenizer.from_file(default_tokenizer())
    want = Counter((i % 305, tuple(tokenizer.encode(t or "", add_special_tokens=False).ids) + (2,)) for i, t in enumerate(texts))
    place = sorted(rows, key=lambda r: (r.sequence_id, r.offset))
    at, restored, ids = 0, Counter(), ()
    for r in place:
        assert r.sequence_id * 256 + r.offset == at and r.offset + r.length <= 256
        at += r.length
        assert r.start == len(ids)
        ids += tuple(np.frombuffer(r.ids, "<u4").tolist())
        if len(ids) == r.doc_tokens:
            restored[r.doc_id, ids] += 1
            ids = ()
    assert restored == want
    assert pack(table.limit(0), default_tokenizer()).count() == 0


def test_mixing_shuffles_no_texts_outside_the_cuts(spark):
    docs = spark.createDataFrame([(i, "a b c", "en", "xyz"[i % 3], 5, None) for i in range(50)], DOCS)
    plan = mix_documents(docs)._jdf.queryExecution().sparkPlan().toString()
    assert "SortMergeJoin" not in plan and "ShuffledHashJoin" not in plan and "BroadcastHashJoin" in plan
