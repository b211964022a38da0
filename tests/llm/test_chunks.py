"""Content-defined chunks: planted passages are found whatever stands before them."""

import random

from parasol.llm.chunks import cuts, repeated_passages


def words(rnd, n):
    return " ".join("".join(rnd.choices("abcdefghij", k=rnd.randrange(2, 9))) for _ in range(n))


def test_cuts_cover_the_text_and_survive_insertions():
    rnd = random.Random(1)
    text = words(rnd, 4000).encode()
    for data in (b"", b"x", b"a" * 1000, text):
        ends = cuts(data)
        sizes = [b - a for a, b in zip([0, *ends], ends)]
        assert sum(sizes) == len(data) and all(8 <= s <= 256 for s in sizes[:-1])
    moved = {e - 7 for e in cuts(b"1234567" + text)}
    assert len(moved & set(cuts(text))) > 0.98 * len(moved)


def test_planted_passages(spark):
    rnd = random.Random(2)
    passages = [words(rnd, 55) for _ in range(40)]
    rows = [(i, words(rnd, rnd.randrange(200)) + " " + passages[i % 40] + " " + words(rnd, 80), "x") for i in range(120)]
    rows += [(1000 + i, words(rnd, 150), "x") for i in range(50)] + [(2000, None, "x"), (2001, "", "x")]
    copy = words(rnd, 100)
    rows += [(3000, copy, "x"), (3001, copy, "x"), (3001, copy, "x"), (None, copy, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, start string")
    got = repeated_passages(docs).collect()
    assert {r.doc_id for r in got} == {*range(40, 120), 3001, None}
    text = {r[0]: r[1] for r in rows}
    for r in got:
        assert text[r.doc_id].encode()[r.start:r.stop] in text[r.first_doc_id].encode()
    assert sum(r.doc_id == 3001 for r in got) == 2
    assert repeated_passages(docs.limit(0)).count() == 0


def test_short_copies_of_whole_documents(spark):
    rnd = random.Random(3)
    line = "all rights reserved."
    rows = [(1, line), (2, line), (3, "a"), (4, "a"), (5, "b"), (6, f"{line} {words(rnd, 50)}"), (7, f"{line} {words(rnd, 50)}")]
    got = repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r.doc_id, r.start, r.stop, r.first_doc_id) for r in got} == {(2, 0, 20, 1), (4, 0, 1, 3)}
