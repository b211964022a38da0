"""Personal data in texts: fixed patterns, and further spans by weak supervision.

Everything runs in Spark's own functions. The e-mail, IP, card and phone
patterns decide alone on their spans. Long numbers and tokens are only
suspects: labelers vote on each one, expectation-maximisation estimates from
the votes alone how far each labeler can be trusted, and a logistic regression
learns from these soft labels which suspects are private.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from math import exp, prod

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parasol.llm.common import documents, fresh
from parasol.session import saved

# Possessive patterns that never start inside a run of their own first characters: linear on any text.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    "secret": r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{16,}+",
}
BASE = ("email", "ip", "card", "phone")
# Words that announce private data, in the languages of the texts.
GAZETTEER = ("account", "api", "apikey", "auth", "card", "cuenta", "carte", "compte", "credential", "iban", "karte",
             "key", "konto", "login", "passport", "password", "passwd", "pwd", "secret", "ssn", "tarjeta", "token")
LABELERS = 4  # the first bits of a suspect's signs are the labelers' votes
SIGNS = 7
_RUN = 64


def _matches(text: Column, kind: str) -> Column:
    found = F.regexp_extract_all(text, F.lit(PATTERNS[kind]), 0)
    likely = {"email": text.contains("@"), "phone": text.contains("+")}.get(kind)
    return found if likely is None else F.when(likely, found).otherwise(F.array().cast("array<string>"))


def _with(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is worked out once, however often ``body`` uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _starts(sizes: Column) -> Column:
    """Sums of the array ``sizes`` before each run of ``_RUN`` items."""
    run = lambda i: F.aggregate(F.slice(sizes, i * _RUN + 1, _RUN), F.lit(0), lambda a, n: a + n)
    return F.aggregate(F.sequence(F.lit(0), (F.size(sizes) / _RUN).cast("int")),
                       F.struct(F.lit(0).alias("at"), F.array().cast("array<int>").alias("out")),
                       lambda s, i: F.struct((s["at"] + run(i)).alias("at"), F.concat(s["out"], F.array(s["at"])).alias("out")),
                       lambda s: s["out"])


def _located(text: Column, kind: str) -> Column:
    """(start, value, before, after) of each match of a pattern: positions are sums of the sizes of all before it."""
    def each(found: Column, gaps: Column, sizes: Column, starts: Column) -> Column:
        def one(value: Column, i: Column) -> Column:
            run = (i / _RUN).cast("int")
            rest = F.aggregate(F.slice(sizes, run * _RUN + 1, i % _RUN), F.lit(0), lambda a, n: a + n)
            return F.struct((F.get(starts, run) + rest + F.length(F.get(gaps, i))).alias("start"), value.alias("value"),
                            F.right(F.get(gaps, i), F.lit(24)).alias("before"),
                            F.left(F.get(gaps, i + 1), F.lit(1)).alias("after"))
        return F.transform(found, one)

    size = lambda m, g: F.coalesce(F.length(m), F.lit(0)) + F.length(g)
    spans = lambda found: _with(F.split(text, PATTERNS[kind], -1), lambda gaps: _with(
        F.zip_with(found, gaps, size), lambda sizes: _with(_starts(sizes), lambda starts: each(found, gaps, sizes, starts))))
    none = F.array().cast("array<struct<start:int,value:string,before:string,after:string>>")
    return _with(_matches(text, kind), lambda found: F.when(F.size(found) > 0, spans(found)).otherwise(none))


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    """True if the digits, every second from the right doubled, sum to a multiple of ten."""
    double = lambda d, i: F.when(i % 2 == 0, d).when(d > 4, d * 2 - 9).otherwise(d * 2)
    each = F.transform(F.split(F.reverse(digits), ""), lambda c, i: double(c.cast("int"), i))
    return F.aggregate(F.filter(each, lambda d: d.isNotNull()), F.lit(0), lambda a, d: a + d) % 10 == 0


def _holds(kind: str, value: Column) -> Column:
    if kind == "email":
        return F.lit(True)
    if kind == "ip":
        return value.rlike(r"^0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(?:\.0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])){3}$")
    n = F.length(_digits(value))
    return n.between(8, 15) if kind == "phone" else F.when(n.between(16, 19), _luhn(_digits(value))).otherwise(False)


def _signs(x: Column) -> Column:
    """A suspect's labeler votes (shape, gazetteer, context, digits) and further traits, one bit each."""
    value, n = x["value"], F.length(x["value"])
    digits = F.length(_digits(value))
    cue = x["before"].rlike(rf"(?i)\b(?:{'|'.join(GAZETTEER)})\b[^\n]{{0,12}}$")
    marks = [value.rlike(r"^(?:[0-9 -]+|[0-9a-fA-F]+|(?=.*[0-9])(?=.*[A-Za-z]).+)$"), cue,
             x["before"].rlike("[=:\"'#]\\s*$") | x["after"].isin('"', "'"), digits >= 6,
             value.rlike("[A-Za-z]"), n >= 32, digits * 4 >= n]
    return reduce(lambda a, b: a + b, [m.cast("int") * (1 << i) for i, m in enumerate(marks)])


def found_spans(docs: DataFrame, *keep: str) -> DataFrame:
    """Columns ``keep`` of ``docs`` with ``base`` and ``suspects``: arrays of (kind, start, stop[, signs]).

    Positions count code points; stop is exclusive. A NULL text has no spans.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = docs.select(*keep, text.alias("_text")).select(*keep, *[_located(F.col("_text"), k).alias(f"_{k}") for k in PATTERNS])
    span = lambda kind, x: [F.lit(kind).alias("kind"), x["start"].alias("start"),
                            (x["start"] + F.length(x["value"])).alias("stop")]
    certain = lambda kind: F.transform(F.filter(f"_{kind}", lambda x: _holds(kind, x["value"])),
                                       lambda x: F.struct(*span(kind, x)))
    suspect = lambda kind, of, test: F.transform(F.filter(of, test), lambda x: F.struct(
        *span(kind, x), _signs(x).alias("signs")))
    alone = lambda x: ~F.concat(F.right(x["before"], F.lit(1)), x["after"]).rlike("[A-Za-z]")
    numbers = suspect("number", "_card", lambda x: (F.length(_digits(x["value"])) >= 9) & alone(x))
    secrets = suspect("secret", "_secret", lambda x: x["value"].rlike("[A-Za-z]"))
    rows = rows.select(*keep, F.concat(*map(certain, BASE)).alias("base"), F.concat(numbers, secrets).alias("suspects"))
    apart = lambda x: ~F.exists("base", lambda b: (b["start"] < x["stop"]) & (x["start"] < b["stop"]))
    return rows.withColumn("suspects", F.filter("suspects", apart))


@dataclass
class SpanModel:
    """Labelers' rates of votes on private and on other suspects, and the probability for each set of signs."""

    private_rates: list[float]
    other_rates: list[float]
    probability: list[float]


def _reliabilities(votes: dict[int, int], rounds: int = 100) -> tuple[list[float], list[float], float]:
    """EM over the count of each set of votes: rates of a vote if private, if not, and the share of private ones."""
    total, mine, other, share = sum(votes.values()), [0.7] * LABELERS, [0.2] * LABELERS, 0.5
    for _ in range(rounds):
        sure = {v: _posterior(v, mine, other, share) for v in votes}
        held = sum(n * sure[v] for v, n in votes.items())
        rate = lambda i, weight, of: (sum(n * weight(v) for v, n in votes.items() if v >> i & 1) + 0.5) / (of + 1)
        mine = [rate(i, lambda v: sure[v], held) for i in range(LABELERS)]
        other = [rate(i, lambda v: 1 - sure[v], total - held) for i in range(LABELERS)]
        share = (held + 1) / (total + 2)
    return mine, other, share


def _posterior(votes: int, mine: list[float], other: list[float], share: float) -> float:
    fits = lambda rates: prod(r if votes >> i & 1 else 1 - r for i, r in enumerate(rates))
    a, b = share * fits(mine), (1 - share) * fits(other)
    return a / (a + b)


def fit(found: DataFrame) -> SpanModel:
    """Learn from all suspects of :func:`found_spans` which are private. No suspects give a model that finds none."""
    counts = found.select(F.explode("suspects").alias("s")).groupBy(F.col("s.signs").alias("signs")).count()
    seen = {r.signs: r["count"] for r in counts.collect()}  # one row for each set of signs, 2^7 at most
    if not seen:
        return SpanModel([], [], [0.0] * (1 << SIGNS))
    votes: dict[int, int] = {}
    for signs, n in seen.items():
        votes[signs % (1 << LABELERS)] = votes.get(signs % (1 << LABELERS), 0) + n
    mine, other, share = _reliabilities(votes)
    soft = F.array(*[F.lit(_posterior(v, mine, other, share)) for v in range(1 << LABELERS)])
    p = F.element_at(soft, F.col("signs") % (1 << LABELERS) + 1)
    flags = [F.shiftright("signs", i).bitwiseAND(1).cast("double").alias(f"f{i}") for i in range(SIGNS)]
    # Each set of signs once as private and once as not, weighed by its share and its count.
    weights = F.explode(F.array(F.struct(F.lit(1.0).alias("label"), p.alias("w")), F.struct(F.lit(0.0).alias("label"), (1 - p).alias("w"))))
    rows = found.sparkSession.createDataFrame(list(seen.items()), "signs int, count long").select("signs", "count", weights.alias("x")).select(
        F.col("x.label").alias("label"), (F.col("x.w") * F.col("count")).alias("weight"), *flags)
    rows = VectorAssembler(inputCols=[f"f{i}" for i in range(SIGNS)], outputCol="features").transform(rows)
    line = LogisticRegression(weightCol="weight", regParam=1e-3, maxIter=50).fit(rows)
    score = lambda s: line.intercept + sum(float(c) for i, c in enumerate(line.coefficients) if s >> i & 1)
    return SpanModel(mine, other, [1 / (1 + exp(-max(-50.0, min(50.0, score(s))))) for s in range(1 << SIGNS)])


def private_spans(model: SpanModel, threshold: float = 0.5) -> Column:
    """The base spans and the suspects that the model holds for private, by kind and then start."""
    private = F.array(*[F.lit(p >= threshold) for p in model.probability])
    more = F.transform(F.filter("suspects", lambda s: F.element_at(private, s["signs"] + 1)),
                       lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["stop"].alias("stop")))
    return F.concat("base", more)


def _joined(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["stop"])), ",")


def redact(docs: DataFrame) -> DataFrame:
    """``docs`` with each private span of ``text`` replaced by its kind in angle brackets; NULL stays NULL.

    Overlapping spans become one mark, that of the first. Columns are returned as they came.
    """
    (whole,) = fresh(docs, "whole")
    # The search takes far longer than reading its result: the model and the marks below both go by one search.
    found = saved(found_spans(docs.select(F.col("text"), F.struct(*docs.columns).alias(whole)), whole), "spans")
    rows = found.withColumn("spans", F.array_sort(F.transform(
        private_spans(fit(found)), lambda s: F.struct(s["start"], s["stop"], s["kind"]))))
    text = F.col(whole)["text"]
    step = lambda a, s: F.when(s["start"] < a["at"], F.struct(F.greatest(a["at"], s["stop"]).alias("at"), a["out"].alias("out"))).otherwise(
        F.struct(s["stop"].alias("at"), F.concat(a["out"], F.array(F.substring(text, a["at"] + 1, s["start"] - a["at"]),
                                                                   F.concat(F.lit("<"), s["kind"], F.lit(">")))).alias("out")))
    clean = F.aggregate("spans", F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("out")), step,
                        lambda a: F.concat(F.array_join(a["out"], ""), F.substring(text, a["at"] + 1, F.length(text))))
    text_now = F.when(text.isNull() | (F.size("spans") == 0), text).otherwise(clean)
    return rows.select(*[text_now.alias(c) if c == "text" else F.col(whole)[c].alias(c) for c in docs.columns])


def personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Spans of personal data in every document: counts and checksum of the fixed patterns, and all spans."""
    found = saved(found_spans(documents(spark, root), "doc_id"), "spans")
    count = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, BASE), F.sha2(_joined(F.col("base")), 256).alias("base_sha256"),
                        _joined(private_spans(fit(found))).alias("spans"))
