"""Repairs against a search over all lists of edits. All turns are made up for the tests."""

import random
import re
from itertools import product

from parasol.llm import conversations
from parasol.llm.conversations import MODULUS, Repair

SCHEMA = "conv_id long, turn long, role string, text string, cost string"


def cheapest(rows):
    """(cost, audit) by trying every edit of every turn, with up to two inserted turns between them."""
    def walk(i, roles, inserted):
        if not re.fullmatch("(s?(ua)*u?)?", roles):
            return []
        out = [(0, "")] if i == len(rows) and re.fullmatch("(s?(ua)+)?", roles) else []
        if inserted < 2:
            out += [(5 + c, "I" + a) for r in "ua" for c, a in walk(i, roles + r, inserted + 1)]
        if i < len(rows):
            initial, faulty, cut = rows[i]
            out += [(2 + c, "D" + a) for c, a in walk(i + 1, roles, 0)]
            if not faulty:
                out += [(5 * cut + c, "K" + a) for c, a in walk(i + 1, roles + initial, 0)]
                out += [(1 + 5 * cut + c, "R" + a) for r in "ua" for c, a in walk(i + 1, roles + r, 0)]
        return [min(out)] if out else []

    return walk(0, "", 0)[0]


def audit_of(rows, modulus=MODULUS):
    repair = Repair(modulus)
    out = []
    for initial, faulty, cut in rows:
        out += repair.add({"s": "system", "u": "user", "a": "assistant"}.get(initial, initial), "x", faulty, cut)
    cost, rest = repair.finish()
    return cost, "".join(e[0] for e in out + rest)


def test_cheapest_and_first_edits():
    kinds = [("u", 0, 0), ("a", 0, 0), ("s", 0, 0), ("x", 0, 0), ("u", 1, 0), ("a", 0, 1)]
    for n in range(3):
        for rows in product(kinds, repeat=n):
            assert audit_of(rows) == cheapest(rows), rows
    rng = random.Random(1)
    for _ in range(8):
        rows = [rng.choice(kinds) for _ in range(rng.randint(5, 6))]
        assert audit_of(rows) == cheapest(rows), rows


def test_colliding_hashes_and_settled_beginnings_change_nothing(monkeypatch):
    rng = random.Random(2)
    rows = [(rng.choice("uasux"), rng.random() < 0.1, rng.random() < 0.1) for _ in range(3000)]
    want = audit_of(rows)
    assert audit_of(rows, modulus=1) == want and audit_of(rows, modulus=7) == want
    monkeypatch.setattr(conversations, "SETTLE_EVERY", 10)
    assert audit_of(rows) == want
    monkeypatch.setattr(conversations, "SETTLE_EVERY", 10 ** 9)
    assert audit_of(rows) == want


def test_faults_and_repaired_turns(spark):
    rows = [(1, 0, "user", "Hi?", "x"), (1, 1, "assistant", "Yes.", "x"), (1, 1, "assistant", "Yes.", "x"),
            (1, 4, "user", " \n", "x"), (1, 5, "user", "And now", "x"), (1, 6, "user", "Go on. ", "x"),
            (2, None, None, None, None), (None, 3, "user", "Alone!", None), (3, 0, "system", "Be kind.", None),
            (3, 1, "user", "Ok.", None)]
    df = spark.createDataFrame(rows, SCHEMA)
    got = {r.conv_id: r for r in conversations.audits(df).collect()}
    one = got[1]
    assert (one.gaps, one.blank, one.duplicate, one.truncated, one.illegal) == (2, 1, 1, 1, 3)
    assert (one.cost, one.audit) == (8, "KKDDDD")
    assert (got[2].audit, got[2].blank, got[2].gaps) == ("D", 1, 0)
    assert (got[None].audit, got[None].cost) == ("D", 2)
    turns = [(r.conv_id, r.turn, r.role, r.text) for r in conversations.repaired(df).orderBy("conv_id", "turn").collect()]
    assert turns == [(1, 0, "user", "Hi?"), (1, 1, "assistant", "Yes."), (3, 0, "user", "Be kind."), (3, 1, "assistant", "Ok.")]
    assert conversations.audits(df.limit(0)).count() == 0
