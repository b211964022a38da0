"""Mix sources to target weights by exact word budgets."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from parasol.functions.joins import small
from parasol.llm.common import documents, fresh, word_count
from parasol.session import saved

WEIGHTS = (1, 2, 3)
_SPACE = r"[\x20\x09-\x0D]"


def source_targets(sized: DataFrame, weights: tuple[int, ...] = WEIGHTS, repeat: int = 3) -> DataFrame:
    """(source, source_size, target) for ``sized`` (source, size): shares of all words by weight.

    Sources in code-point order, NULL last, take the weights in turn. A target
    stops at ``repeat`` times its source; what is left over goes to the other
    sources by weight. Sources fill up in the order of limit over weight, so
    the one level that uses up all words follows from running sums.
    """
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    turns = F.array(*map(F.lit, weights))
    everything = Window.partitionBy()
    before = Window.orderBy("fills_at", F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    filled = F.coalesce(F.sum("limit").over(before), F.lit(0))
    heavier = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0))
    return (
        sizes.withColumn("weight", F.element_at(turns, (place % len(weights) + 1).cast("int")))
        .withColumn("limit", F.col("source_size") * repeat)
        .withColumn("fills_at", F.col("limit") / F.col("weight"))
        .withColumn("level", (F.sum("source_size").over(everything) - filled) / heavier)
        .withColumn("level", F.max(F.when(F.col("level") <= F.col("fills_at"), F.col("level"))).over(everything))
        .select("source", "source_size",
                F.least(F.col("limit").cast("double"), F.col("level") * F.col("weight")).alias("target"))
    )


def mixed(docs: DataFrame, size: str = "size", weights: tuple[int, ...] = WEIGHTS, repeat: int = 3,
          seed: int = 9, bits: int = 12) -> DataFrame:
    """``docs`` with a struct column ``mix``: source_size, target, taken, copies, cut.

    ``docs`` has doc_id, source and the word count ``size``. Every document
    gets a random key from its id. By ranges of the key (2^bits per source),
    running sums of words find where a source's budget ends: documents before
    the cut are taken once more than those after it, and the document at the
    cut gives its first ``cut`` words besides its whole ``copies``. Only the
    range with the cut is sorted. Equal rows are interchangeable, so reruns
    agree. An empty table gives no rows; a column called ``mix`` is replaced.
    """
    key, part = fresh(docs, "key", "part")
    keyed = docs.drop("mix").withColumn(key, F.xxhash64(F.lit(seed), "doc_id"))
    keyed = keyed.withColumn(part, F.shiftright(key, 64 - bits))
    sums = saved(keyed.groupBy("source", F.col(part).alias("range")).agg(F.sum(size).alias("size")), "ranges")
    by_source = Window.partitionBy("source").orderBy("range")
    budget = F.round("target").cast("long")
    cuts = (
        source_targets(sums, weights, repeat).withColumnsRenamed({"source": "of"})
        .withColumn("epochs", F.when(F.col("source_size") > 0, F.floor(budget / F.col("source_size"))).otherwise(0))
        .withColumn("rest", budget - F.col("epochs") * F.col("source_size"))
        .join(sums.withColumn("upto", F.sum("size").over(by_source)), F.col("of").eqNullSafe(F.col("source")))
        .where("upto >= rest").groupBy("of", "source_size", "target", "epochs", "rest")
        .agg(F.min_by(F.struct("range", (F.col("upto") - F.col("size")).alias("before")), "range").alias("cut"))
    )
    # Written, their size is known: one row for each source goes to the documents, which stay where they are.
    cuts = small(saved(cuts.select("of", F.struct("source_size", "target", "epochs", "rest", "cut").alias("mix")), "cuts"))
    joined = keyed.join(cuts, F.col("source").eqNullSafe(F.col("of"))).drop("of")
    at_cut = F.col(part) == F.col("mix.cut.range")
    order = Window.partitionBy("source").orderBy(key, "doc_id", size).rowsBetween(Window.unboundedPreceding, -1)
    before = F.col("mix.cut.before") + F.coalesce(F.sum(size).over(order), F.lit(0))
    rows = joined.where(~at_cut).withColumn(key, F.when(F.col(part) < F.col("mix.cut.range"), F.col(size)).otherwise(-1))
    rows = rows.unionByName(joined.where(at_cut).withColumn(key, F.when(
        before <= F.col("mix.rest"), F.least(F.col(size), F.col("mix.rest") - before)).otherwise(-1)))
    more = F.greatest(F.col(key), F.lit(0))
    whole = F.col(key) == F.col(size)
    return rows.withColumn("mix", F.struct(
        "mix.source_size", "mix.target", (F.col("mix.epochs") * F.col(size) + more).alias("taken"),
        (F.col("mix.epochs") + whole.cast("long")).alias("copies"),
        F.when(whole, 0).otherwise(more).alias("cut"))).drop(key, part)


def first_words(text: Column, n: Column) -> Column:
    """The first ``n`` words of ``text`` with the white space around them."""
    pieces = F.split(text, f"(?<={_SPACE})(?=[^\\x20\\x09-\\x0D])")
    return F.array_join(F.slice(pieces, F.lit(1), (n + F.rlike(text, F.lit(f"^{_SPACE}")).cast("int")).cast("int")), "")


def mix_documents(docs: DataFrame) -> DataFrame:
    """The mixture itself: ``docs`` repeated, cut or left out as :func:`mixed` decides, with the same columns."""
    size, nth = fresh(docs, "size", "nth")
    held = docs.withColumnRenamed("mix", "_mix") if "mix" in docs.columns else docs
    out = mixed(held.withColumn(size, word_count(F.col("text"))), size)
    out = out.where("mix.copies > 0 or mix.cut > 0").withColumn(
        nth, F.explode(F.sequence(F.lit(1), F.col("mix.copies") + (F.col("mix.cut") > 0).cast("long"))))
    text = F.when(F.col(nth) > F.col("mix.copies"), first_words(F.col("text"), F.col("mix.cut"))).otherwise(F.col("text"))
    out = out.withColumn("text", text).drop("mix")
    return (out.withColumnRenamed("_mix", "mix") if "mix" in docs.columns else out).select(*docs.columns)


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words the mixture takes of every document: sources weigh 1, 2, 3 in turn, three repeats at most."""
    sized = saved(documents(spark, root).select("doc_id", "source", word_count(F.col("text")).alias("size")), "sizes")
    return mixed(sized).select("doc_id", "size", "mix.source_size", "mix.target", "mix.taken")
