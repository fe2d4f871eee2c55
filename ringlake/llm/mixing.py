"""Mixing sources to target weights along a time-varying curriculum.

Every source has a schedule: its relative weight in each of several equally
long phases of training.  The schedule's integral is the source's share of the
mix; the schedule's shape says when its words are due.  A source is read in a
fixed shuffled order, again from the start if its target exceeds its size, and
each document gets the training time at which the cumulative demand reaches it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ringlake.llm.common import WORD, packed, text_or_empty
from ringlake.session import checkpoint_dir

_STRETCH_BITS = 12  # a source's documents are summed in 4096 stretches of their shuffled order


def source_key(source_col: str) -> Column:
    """A non-null text per source, in code point order with the null source last."""
    return F.coalesce(F.concat(F.lit("a"), F.col(source_col).cast("string")), F.lit("b"))


def word_count(text_col: str = "text") -> Column:
    """Words of a text; none if it is null."""
    return F.regexp_count(text_or_empty(text_col), F.lit(WORD))


def _targets(sources: DataFrame, amount: float, most: float) -> DataFrame:
    """``target`` of each source: a share of ``amount`` times all words by weight, at
    most ``most`` times its own words; what a full source leaves goes to the others."""
    sources = sources.withColumn("cap", F.col("words") * F.lit(float(most))).checkpoint()
    whole = sources.agg(F.coalesce(F.sum("words"), F.lit(0))).first()[0] * amount
    level, full_before = 0.0, -1
    while True:
        full = F.col("weight") * F.lit(level) >= F.col("cap")
        row = sources.agg(
            F.count(F.when(full, 1)), F.coalesce(F.sum(F.when(full, F.col("cap"))), F.lit(0.0)),
            F.coalesce(F.sum(F.when(~full, F.col("weight"))), F.lit(0.0))).first()
        if row[0] == full_before or not row[2]:
            break
        full_before = row[0]
        level = (whole - row[1]) / row[2]
    return sources.withColumn("target", F.least(F.col("weight") * F.lit(level), F.col("cap")))


def _due(demand: Column, schedule: Column) -> Column:
    """Training time in 0..1 at which the part ``demand`` (0..1) of a source's words is due."""
    whole = F.aggregate(schedule, F.lit(0.0), lambda s, w: s + w)
    begin = F.struct((demand * whole).alias("left"), F.lit(0.0).alias("time"))

    def phase(state: Column, weight: Column) -> Column:
        used = F.least(state["left"], weight)
        spent = F.when(state["left"] <= 0, F.lit(0.0)).when(weight > 0, used / weight).otherwise(F.lit(1.0))
        return F.struct((state["left"] - used).alias("left"), (state["time"] + spent).alias("time"))

    return F.aggregate(schedule, begin, phase)["time"] / F.size(schedule)


def _fill_rest(whole: DataFrame, filled: DataFrame, most: int) -> DataFrame:
    """Documents that fill what each source's target leaves after its first ``filled`` words.

    ``whole`` has every document's ``words`` and ``reached``.  A document's
    ``place`` is the number of words up to and with it, earlier readings of the
    source included.  The result has ``key``, ``stretch``, ``place``, ``words``
    and ``at``, the words taken before.  Each step at least halves a source's
    rest or takes all that fits: the largest document that fits, if it fills
    over half, else all that fit in order, up to the first that no longer does.
    What was passed over or taken singly is too large for the new rest.
    """
    places = whole.select("key", "stretch").distinct().checkpoint()
    readings = F.posexplode(F.array(*[F.col("reached") + e * F.col("source_size") for e in range(most)])).alias("epoch", "place")

    def later(state: DataFrame) -> DataFrame:
        # a row of the state for each stretch, so that a large source's documents are not joined in one task
        rows = whole.drop("target").join(places.join(state, "key"), ["key", "stretch"])
        return rows.select("key", "stretch", "words", "target", "rest", "after", readings).where(F.col("place") > F.col("after"))

    begin = filled.select("key", "target", (F.col("target") - F.col("filled")).alias("rest"), F.col("filled").alias("after"))
    state, steps = begin, []
    many = 2 * F.col("best.words") <= F.col("rest")
    at = F.col("target") - F.col("rest")
    while True:
        best = later(state).where("words <= rest").groupBy("key").agg(
            F.max(F.struct("words", (-F.col("place")).alias("back"), "stretch")).alias("best"))
        state = state.join(best, "key").checkpoint()
        sources, in_order = state.agg(F.count("*"), F.count(F.when(many, 1))).first()
        if not sources:
            break
        taken = state.where(~many).select("key", "best.stretch", (-F.col("best.back")).alias("place"), "best.words", at.alias("at"))
        if in_order:
            fits = later(state.where(many).drop("best")).where("words <= rest").checkpoint()
            before = Window.partitionBy("key").orderBy("epoch", "stretch").rowsBetween(Window.unboundedPreceding, -1)
            begins = fits.groupBy("key", "epoch", "stretch").agg(F.sum("words").alias("begin")).withColumn(
                "begin", F.coalesce(F.sum("begin").over(before), F.lit(0)))
            running = Window.partitionBy("key", "epoch", "stretch").orderBy("place").rowsBetween(Window.unboundedPreceding, 0)
            summed = fits.join(begins, ["key", "epoch", "stretch"]).withColumn("sum", F.col("begin") + F.sum("words").over(running))
            taken = taken.unionByName(summed.where("sum <= rest").select(
                "key", "stretch", "place", "words", (at + F.col("sum") - F.col("words")).alias("at")))
        steps.append(taken.checkpoint())
        used = steps[-1].groupBy("key").agg(F.sum("words").alias("used"), F.max("place").alias("last"))
        state = state.join(used, "key").select("key", "target", (F.col("rest") - F.col("used")).alias("rest"),
                                               F.when(many, F.col("last")).otherwise(F.col("after")).alias("after"))
    taken = steps[0] if steps else begin.join(places, "key").where("false").select(
        "key", "stretch", F.col("after").alias("place"), F.col("after").alias("words"), F.col("rest").alias("at"))
    for step in steps[1:]:
        taken = taken.unionByName(step)
    # one document too large for the rest is taken if that ends nearer to the target
    used = taken.groupBy("key").agg(F.sum("words").alias("used"))
    short = begin.join(used, "key", "left").select(
        "key", "target", (F.col("rest") - F.coalesce("used", F.lit(0))).alias("rest"), "after").where("rest > 0.5").checkpoint()
    over = (later(short).where("words > rest and words < 2 * rest").join(taken.select("key", "place"), ["key", "place"], "left_anti")
            .groupBy("key").agg(F.min(F.struct("words", "place", "stretch", at.alias("at"))).alias("best")))
    return taken.unionByName(over.select("key", "best.*"))


def mix(docs: DataFrame, schedules: DataFrame, size: Column, order: Column, amount: float = 1.5, most: int = 2,
        source_col: str = "source") -> DataFrame:
    """The rows of ``docs`` with ``size``, ``source_size``, ``target`` and ``times``:
    the training times, 0 to 1, at which the mix takes the document.

    ``size`` is a document's number of words, ``order`` a hash that fixes the
    shuffled order.  ``schedules`` has ``key`` (see ``source_key``) and
    ``schedule``, an array of weights per phase with a positive sum; sources
    without one are not taken.  The mix takes ``amount`` times all words; a
    source's target is at most ``most`` times its words.  Whole documents are
    taken in order, up to ``most`` times each; one that doesn't fit into the target
    is left out, and later ones fill the rest until none fits.  Documents without
    words are taken once.  Repeated rows count each.  Columns of the result's names
    are replaced.
    """
    checkpoint_dir(docs.sparkSession)
    kept = [c for c in docs.columns if c not in ("size", "source_size", "target", "times")]
    wanted = {"key": source_key(source_col), "words": size.cast("long"), "shuffled": order}
    stretch = F.shiftright("shuffled", 64 - _STRETCH_BITS)
    light = docs.select(*[c.alias(n) for n, c in wanted.items()]).withColumn("stretch", stretch).checkpoint()
    stretches = light.groupBy("key", "stretch").agg(F.sum("words").alias("words"))
    sources = (stretches.groupBy("key").agg(F.sum("words").alias("words")).join(schedules.select(
        "key", "schedule", (F.aggregate("schedule", F.lit(0.0), lambda s, w: s + w) / F.size("schedule")).alias("weight")), "key"))
    plan = _targets(sources, amount, most).select("key", "schedule", "target", F.col("words").alias("source_size"))
    before = Window.partitionBy("key").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    begins = (stretches.select("key", "stretch", F.coalesce(F.sum("words").over(before), F.lit(0)).alias("begin"))
              .join(plan, "key").checkpoint())
    running = Window.partitionBy("key", "stretch").orderBy("shuffled", "words").rowsBetween(Window.unboundedPreceding, 0)

    def placed(rows: DataFrame) -> DataFrame:
        """``reached``: words of the source up to and with this document."""
        return (rows.join(begins, ["key", "stretch"])
                .withColumn("reached", F.col("begin") + F.sum("words").over(running)))

    def ends(epoch: int) -> Column:
        return F.col("reached") + epoch * F.col("source_size")

    whole = placed(light).where("words > 0").select("key", "stretch", "words", "reached", "source_size", "target").checkpoint()
    filled = whole.groupBy("key").agg(F.first("target").alias("target"), F.max(F.greatest(*[
        F.when(ends(e) <= F.col("target"), ends(e)).otherwise(0) for e in range(most)])).alias("filled")).checkpoint()
    fillers = _fill_rest(whole, filled, most).groupBy("key", "stretch").agg(F.collect_list(F.struct("place", "at")).alias("f"))
    begins = begins.join(fillers.select("key", "stretch", F.col("f.place").alias("filler"), F.col("f.at").alias("filler_at")),
                         ["key", "stretch"], "left")

    def taken(epoch: int) -> Column:
        fits = ends(epoch) <= F.col("target")
        begin = F.when(fits, ends(epoch) - F.col("words")).otherwise(F.get("filler_at", (F.array_position("filler", ends(epoch)) - 1).cast("int")))
        time = _due(F.least(begin / F.col("target"), F.lit(1.0)), F.col("schedule"))
        without_words = _due(F.lit(0.0), F.col("schedule")) if epoch == 0 else F.lit(None)
        return F.when(F.col("words") == 0, without_words).when(begin.isNotNull(), time)

    rows = placed(packed(docs.select(*kept), **wanted).withColumn("stretch", stretch))
    return rows.select("row.*", F.col("words").alias("size"), "source_size", "target",
                       F.array_sort(F.array_compact(F.array(*[taken(e) for e in range(most)]))).alias("times"))


def in_training_order(mixed: DataFrame, partitions: int | None = None) -> DataFrame:
    """One row for each time that the mix takes a document, range-sorted by that time."""
    n = partitions or int(mixed.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    own = F.struct(*[F.col(f"`{c}`") for c in mixed.columns if c != "times"]).alias("row")
    rows = mixed.select(own, F.explode("times").alias("time"))
    return rows.repartitionByRange(n, "time").sortWithinPartitions("time").select("row.*")
