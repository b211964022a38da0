"""Personal data spans against Python's regular expressions, and learned spans on planted secrets."""

import random
import re
from hashlib import sha256

from pyspark.sql import functions as F

from parasol.llm.pii import BASE, _joined, fit, found_spans, private_spans, redact

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def plain_spans(text):
    out = []
    for kind in BASE:
        for m in re.finditer(PLAIN[kind], text):
            digits = re.sub(r"\D", "", m[0], flags=re.A)
            if (kind == "email" or kind == "ip" and all(int(p) <= 255 for p in m[0].split("."))
                    or kind == "card" and 16 <= len(digits) <= 19 and luhn(digits)
                    or kind == "phone" and 8 <= len(digits) <= 15):
                out.append(f"{kind}:{m.start()}:{m.end()}")
    return ",".join(out)


def odd_texts():
    """Made-up fragments of addresses and numbers, glued together at random."""
    rnd = random.Random(2)
    bits = ["a.b@c.de", "%x@y", "@", ".com", "1.2.3.4", ".256.1.1", "4111111111111111", "4111 1111-1111 1111", " ", "-",
            "+49 (30) 123-456", "+1", "0000", "é𝄞", "x_y", "\n", "5.6", "7", "79927398713", "..", "+"]
    return ["".join(rnd.choices(bits, k=rnd.randrange(1, 14))) for _ in range(600)] + ["", "a" * 5_000, "1." * 5_000]


def test_base_spans_match_the_patterns(spark):
    texts = odd_texts()
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r for r in found_spans(rows, "doc_id").select(
        "doc_id", _joined(F.col("base")).alias("s"), F.sha2(_joined(F.col("base")), 256).alias("h")).collect()}
    for i, t in enumerate(texts):
        assert got[i].s == plain_spans(t), repr(t[:200])
        assert got[i].h == sha256(got[i].s.encode()).hexdigest()


def test_learned_spans_and_redaction(spark):
    rnd = random.Random(8)
    # The tokens and numbers below are invented.
    secret = lambda: "".join(rnd.choices("0123456789abcdef", k=40))
    long_word = lambda: "".join(rnd.choices("abcdefghijklmno", k=28))
    texts = [f'é token = "{secret()}" and {long_word()} x' for _ in range(40)] + [f"{long_word()} plain" for _ in range(80)]
    texts += [f"number {rnd.randrange(10**15, 10**16)} end a@b.de" for _ in range(30)] + ["", None, "nothing"]
    rows = spark.createDataFrame([(i, t, "clash", [1]) for i, t in enumerate(texts)],
                                 "doc_id long, text string, spans string, base array<int>")
    found = found_spans(rows, "doc_id")
    got = {r.doc_id: r.s for r in found.select("doc_id", _joined(private_spans(fit(found))).alias("s")).collect()}
    assert {got[i] for i in range(40)} == {"secret:11:51"}
    assert {got[i] for i in range(40, 120)} == {""}
    assert all(re.fullmatch(r"email:28:34,(number|card):7:23", got[i]) for i in range(120, 150))
    clean = redact(rows)
    assert clean.columns == rows.columns
    out = {r.doc_id: r.text for r in clean.collect()}
    assert out[0].startswith('é token = "<secret>" and ') and out[0].endswith(" x")
    assert re.fullmatch("number <(number|card)> end <email>", out[125])
    assert out[150] == "" and out[151] is None and out[152] == "nothing" and out[60] == texts[60]
    assert redact(rows.limit(0)).count() == 0


def test_redaction_searches_the_texts_once(spark):
    docs = spark.createDataFrame([(1, "write to a.b@c.de"), (2, None)], "doc_id long, text string")
    out = redact(docs)
    assert "regexp_extract_all" not in out._jdf.queryExecution().optimizedPlan().toString()
    assert {r.doc_id: r.text for r in out.collect()} == {1: "write to <email>", 2: None}
