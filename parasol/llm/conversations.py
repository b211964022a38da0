"""Repair of conversations whose turns break the order system?, (user, assistant)+.

Each conversation is read once, in the order of its turns. For every state
that the repaired roles can be in, the cheapest list of edits so far is kept
as a linked node, so lists share their beginnings. Of two equally cheap lists
the one first in the alphabet counts: rolling hashes and ancestors at
distances of powers of two find where they part, and the letters before that
point are compared as well, so a hash collision can't decide. What all lists
begin with is settled: its turns are given out and forgotten, so a
conversation of any length needs little memory.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from parasol.llm.common import WORD

SPACE = " \t\n\x0b\x0c\r"
REROLE, DELETE, INSERT, LEFT_TRUNCATED = 1, 2, 5, 5  # keeping a turn costs nothing
# Role states: nothing yet, after system, after user, after assistant.
START, SYSTEM, USER, ASSISTANT = range(4)
FOLLOWS = {START: (USER, "user"), SYSTEM: (USER, "user"), ASSISTANT: (USER, "user"), USER: (ASSISTANT, "assistant")}
INITIAL = {USER: "u", ASSISTANT: "a"}
# From any state the rest of another one's edits can be copied at this extra cost or less: two inserted turns and a deleted one.
HOPELESS = 2 * INSERT + DELETE
SETTLE_EVERY = 256
MODULUS = (1 << 61) - 1


class Edits:
    """A list of edits: its last letter, and the lists 1, 2, 4, ... letters shorter."""

    __slots__ = ("letter", "length", "digest", "shorter")

    def __init__(self, letter: str = "", before: Edits | None = None, modulus: int = MODULUS):
        self.letter = letter
        if before is None:
            self.length, self.digest, self.shorter = 0, 0, []
            return
        self.length = before.length + 1
        self.digest = (before.digest * 1_000_003 + ord(letter)) % modulus
        self.shorter = [before]
        while len(self.shorter) <= len(self.shorter[-1].shorter):
            self.shorter.append(self.shorter[-1].shorter[len(self.shorter) - 1])

    def cut(self, length: int) -> Edits:
        """The first ``length`` letters."""
        at = self
        while at.length > length:
            at = next(s for s in reversed(at.shorter) if s.length >= length)
        return at


def comes_first(a: Edits, b: Edits) -> bool:
    """Whether ``a`` comes before ``b`` in the alphabet."""
    length = min(a.length, b.length)
    x, y = a.cut(length), b.cut(length)
    if x.digest != y.digest:
        for j in reversed(range(max(len(x.shorter), len(y.shorter)))):
            if j < min(len(x.shorter), len(y.shorter)) and x.shorter[j].digest != y.shorter[j].digest:
                x, y = x.shorter[j], y.shorter[j]
    # Here the lists part, if equal digests mean equal letters. Going back to where they share a node makes sure.
    parts = None
    while x is not y:
        if x.letter != y.letter:
            parts = x.letter < y.letter
        x, y = x.shorter[0], y.shorter[0]
    return a.length < b.length if parts is None else parts


class Repair:
    """The cheapest repair of one conversation, fed turn by turn."""

    def __init__(self, modulus: int = MODULUS):
        self.modulus = modulus
        self.best: dict[int, tuple[int, Edits]] = {START: (0, Edits())}
        self.pending: list[tuple] = []
        self.state, self.given = START, 0
        self._insert()

    def _offer(self, into: dict, state: int, cost: int, letter: str, before: Edits) -> bool:
        held = into.get(state)
        if held is not None and held[0] < cost:
            return False
        edits = Edits(letter, before, self.modulus)
        if held is None or cost < held[0] or comes_first(edits, held[1]):
            into[state] = cost, edits
            return True
        return False

    def _insert(self) -> None:
        """Offer each state an inserted turn until none gains; then leave out states too dear to matter."""
        todo = list(self.best)
        while todo:
            state = todo.pop()
            cost, edits = self.best[state]
            after = FOLLOWS[state][0]
            if self._offer(self.best, after, cost + INSERT, "I", edits):
                todo.append(after)
        least = min(cost for cost, _ in self.best.values())
        self.best = {s: v for s, v in self.best.items() if v[0] <= least + HOPELESS}

    def add(self, role: str | None, text: str | None, faulty: bool, truncated: bool) -> list[tuple]:
        """Take the next turn; returns the turns of the repaired conversation that are settled by now, with their edits."""
        new: dict[int, tuple[int, Edits]] = {}
        initial = (role or "")[:1]
        left = LEFT_TRUNCATED if truncated else 0
        for state, (cost, edits) in self.best.items():
            self._offer(new, state, cost + DELETE, "D", edits)
            if faulty:
                continue
            after = FOLLOWS[state][0]
            self._offer(new, after, cost + REROLE + left, "R", edits)
            if initial == INITIAL[after]:
                self._offer(new, after, cost + left, "K", edits)
            elif initial == "s" and state == START:
                self._offer(new, SYSTEM, cost + left, "K", edits)
        self.best = new
        self._insert()
        self.pending.append((role, text))
        return self._settle() if len(self.pending) >= SETTLE_EVERY + self.given else []

    def _settle(self, upto: Edits | None = None) -> list[tuple]:
        """Give out the turns of the edits that all lists begin with, or of ``upto``."""
        if upto is None:
            lists = [edits for _, edits in self.best.values()]
            upto = lists[0]
            for other in lists[1:]:
                length = min(upto.length, other.length)
                upto, other = upto.cut(length), other.cut(length)
                while upto is not other:
                    j = next((j for j in reversed(range(min(len(upto.shorter), len(other.shorter))))
                              if upto.shorter[j] is not other.shorter[j]), 0)
                    upto, other = upto.shorter[j], other.shorter[j]
        letters, at = [], upto
        while at.shorter:
            letters.append(at.letter)
            before, at.shorter = at.shorter[0], []  # what is given out is not looked at again
            at = before
        out, used = [], 0
        for letter in reversed(letters):
            after, wanted = FOLLOWS[self.state]
            role, text = (wanted, "") if letter == "I" else self.pending[used]
            used += letter != "I"
            if letter == "D":
                out.append((letter, None, None))
                continue
            if letter == "K" and role[:1] == "s":
                after = SYSTEM
            self.state = after
            out.append((letter, wanted if letter == "R" else role, text))
        self.pending = self.pending[used:]
        self.given = len(self.pending)
        return out

    def finish(self) -> tuple[int, list[tuple]]:
        """(total cost, the remaining turns) of the cheapest list that ends after an assistant or keeps nothing."""
        ends = [self.best[s] for s in (START, ASSISTANT) if s in self.best]
        cost, edits = ends[0]
        for other_cost, other in ends[1:]:
            if other_cost < cost or (other_cost == cost and comes_first(other, edits)):
                cost, edits = other_cost, other
        return cost, self._settle(edits)


def _turns(conversations: DataFrame) -> DataFrame:
    """The turns with their faults, each conversation whole in one partition and in order.

    Repeated turns are found by (conversation, role, text), so not even a
    very long conversation is held in memory for it.
    """
    order = [F.col("turn").asc_nulls_first()]
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = conversations.select("conv_id", "turn", "role", text.alias("text"))
    seen = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy(*order)) > 1
    blank = ~F.col("text").rlike(WORD)
    ended = F.right(F.rtrim("text", F.lit(SPACE)), F.lit(1)).isin(".", "!", "?")
    fault = F.when(blank, "blank").when(F.col("seen"), "duplicate").when(~ended, "truncated")
    return rows.withColumn("seen", seen).withColumn("fault", fault).repartition("conv_id").sortWithinPartitions(
        "conv_id", *order, "role", "text", "seen")


def _each(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """(conv_id, its turns) for the conversations of a partition, read as they come."""
    rows = (row for b in batches for row in zip(*[b.column(c).to_pylist() for c in ("conv_id", "turn", "role", "text", "fault")]))
    return groupby(rows, key=itemgetter(0))


def _repaired(turns: Iterator[tuple], see: Callable[[tuple], None] = lambda row: None) -> Iterator[tuple]:
    """The edits of one conversation with role and text of the turns they leave, and at last its cost."""
    repair = Repair()
    for row in turns:
        see(row)
        _, _, role, text, fault = row
        yield from repair.add(role, text, fault in ("blank", "duplicate"), fault == "truncated")
    cost, rest = repair.finish()
    yield from rest
    yield "", cost, None


AUDIT = ("conv_id bigint, gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, cost bigint, "
         "audit string, repaired_sha256 string")


class _Counts:
    """Faults of a conversation's turns as they are given."""

    def __init__(self):
        self.faults = {"blank": 0, "duplicate": 0, "truncated": 0}
        self.illegal, self.distinct, self.first, self.last, self.initial = 0, 0, None, None, None

    def __call__(self, row: tuple) -> None:
        _, turn, role, _, fault = row
        if fault:
            self.faults[fault] += 1
        initial = (role or " ")[:1]
        self.illegal += self.initial is not None and self.initial + initial not in ("su", "ua", "au")
        self.initial = initial
        if turn is not None:
            self.first = turn if self.first is None else self.first
            self.distinct += turn != self.last
            self.last = turn

    @property
    def gaps(self) -> int:
        return 0 if self.first is None else self.last - self.first + 1 - self.distinct


def audits(conversations: DataFrame) -> DataFrame:
    """One row per conversation: its faults, the cheapest edits that repair it, and the digest of the repaired text.

    ``conversations``: conv_id, turn, role, text; other columns are ignored.
    A turn's first fault counts: blank, duplicate (role and text seen earlier)
    or truncated (no sentence end). Edits are K (keep), R (change the role), D
    (delete) and I (insert an empty turn). Turns with equal numbers count by
    role and text; NULL turns come first; a NULL text is empty and a NULL role
    none of the known ones; rows with a NULL conv_id are one conversation. An
    empty table gives no rows.
    """
    def audit(batches):
        for conv_id, turns in _each(batches):
            counts, digest, letters, cost, sep = _Counts(), hashlib.sha256(), [], 0, b""
            for letter, role, text in _repaired(turns, counts):
                letters.append(letter)
                if not letter:
                    cost = role
                elif letter != "D":
                    digest.update(sep + f"{role}:{text}".encode())
                    sep = b"\n"
            yield pa.RecordBatch.from_pylist([{
                "conv_id": conv_id, "gaps": counts.gaps, **counts.faults, "illegal": counts.illegal, "cost": cost,
                "audit": "".join(letters), "repaired_sha256": digest.hexdigest()}], schema=schema)

    schema = pa.schema([(c.split()[0], pa.int64() if c.endswith("bigint") else pa.string()) for c in AUDIT.split(", ")])
    return _turns(conversations).mapInArrow(audit, AUDIT)


def repaired(conversations: DataFrame) -> DataFrame:
    """The turns of the repaired conversations (conv_id, turn from 0, role, text); odd rows count as in :func:`audits`."""
    schema = pa.schema([("conv_id", pa.int64()), ("turn", pa.int64()), ("role", pa.string()), ("text", pa.string())])

    def turns_of(batches):
        for conv_id, turns in _each(batches):
            kept, n = [], 0
            for letter, role, text in _repaired(turns):
                if letter and letter != "D":
                    kept.append({"conv_id": conv_id, "turn": n, "role": role, "text": text})
                    n += 1
                if len(kept) >= SETTLE_EVERY or (kept and not letter):
                    yield pa.RecordBatch.from_pylist(kept, schema=schema)
                    kept = []

    return _turns(conversations).mapInArrow(turns_of, "conv_id bigint, turn bigint, role string, text string")
