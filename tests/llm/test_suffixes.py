"""Repeated substrings against a set of all strings seen so far."""

import random
from hashlib import sha256

from parasol.llm.suffixes import SIZE, equal_strings, repeated_substrings


def plain(rows):
    seen, out = set(), {}
    for doc_id, text in sorted(rows, key=lambda r: r[0]):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for i in range(len(data) - SIZE + 1):
            if data[i:i + SIZE] in seen:
                gone[i:i + SIZE] = b"\1" * SIZE
            seen.add(data[i:i + SIZE])
        runs = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        out[doc_id] = (len(data), sum(gone), runs, sha256(bytes(b for b, g in zip(data, gone) if not g)).hexdigest())
    return out


def test_equal_strings():
    rnd = random.Random(1)
    parts = [bytes(rnd.choices(b"ab", k=150)) for _ in range(4)]
    texts = [parts[i] + parts[j] for i in range(4) for j in range(3)] + [b"", b"a" * 400]
    number, starts = equal_strings(texts)
    seen = {}
    for text, start in zip(texts, starts):
        for i in range(len(text) - SIZE + 1):
            assert seen.setdefault(text[i:i + SIZE], number[start + i]) == number[start + i]
    assert len(set(seen.values())) == len(seen)


def test_removed_bytes_match_all_strings(spark):
    rnd = random.Random(5)
    say = lambda n: "".join(rnd.choices("abcdé fgh", k=n))
    parts, line = [say(rnd.choice([60, 99, 100, 130, 400])) for _ in range(30)], say(70)
    rows = [(i, "".join(rnd.choice([rnd.choice(parts), say(40), say(150), line]) for _ in range(rnd.randrange(9)))) for i in range(250)]
    rows += [(300, "x" * 350), (301, "ab" * 200), (302, None), (303, ""), (304, "x" * 100), (305, rows[7][1]), (306, say(3000) * 2)]
    docs = spark.createDataFrame([(*r, "clash") for r in rows], "doc_id long, text string, anchor string")
    got = {r.doc_id: (r.n_bytes, r.n_removed, len(r.removed), r.kept_sha256) for r in repeated_substrings(docs).collect()}
    assert got == plain(rows)
    assert repeated_substrings(docs.limit(0)).count() == 0


def test_short_common_pieces_are_no_repeats(spark):
    rnd = random.Random(2)
    piece = "a piece of forty bytes in all the texts."
    rows = [(i, "".join(rnd.choices("abcdefgh", k=300)) + piece + "".join(rnd.choices("abcdefgh", k=300))) for i in range(40)]
    got = repeated_substrings(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert len(got) == 40 and all(r.n_removed == 0 and r.n_bytes == 640 for r in got)


def test_anchors_of_a_long_text_do_not_depend_on_the_steps(monkeypatch):
    from parasol.llm import suffixes

    data = bytes(random.Random(4).choices(b"abcdefgh", k=5000)) + b"x" * 500
    whole = [x.tolist() for x in suffixes._anchors(data)]
    assert whole[2] == [0, *(z + 1 for z in whole[3][:-1])] and whole[3][-1] == len(data) - SIZE
    monkeypatch.setattr(suffixes, "_STEP", 700)
    assert [x.tolist() for x in suffixes._anchors(data)] == whole
    assert all(len(x) == 0 for x in suffixes._anchors(data[:SIZE - 1]))


def test_texts_full_of_repeats_take_no_quadratic_time(spark):
    say = random.Random(8)
    parts = ["".join(say.choices("abcdefgh", k=100)) for _ in range(300)]
    rows = [(1, " ".join(parts)), (2, "-".join(parts)), (2, "-".join(parts))]  # made up for the test
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: (r.n_removed, len(r.removed)) for r in repeated_substrings(docs).collect()}
    assert got == {1: (0, 0), 2: (30_000, 300)}
    assert "array_distinct" not in repeated_substrings(docs)._jdf.queryExecution().toString()
