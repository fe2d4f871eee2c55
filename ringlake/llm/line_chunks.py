"""Removal of passages that repeat across documents, by content-defined line chunks.

Every line begins a chunk and ends one, each just as many lines long as makes it
worth removing.  The lines in it alone decide where a chunk ends, so the same
passage has the same chunks wherever it stands, and together they cover it from
its first line to its last.  Chunks whose hashes repeat in the corpus are
compared byte for byte; the first document keeps the passage and the others
lose it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ringlake.llm.common import packed, text_key, text_or_empty
from ringlake.session import checkpoint_dir

LONG_LINE = 200  # characters, about 35 words, that make a line a chunk of its own
LEAST_CHUNK = 80  # characters of a chunk of several lines, line ends included


def _lines(text: Column) -> Column:
    return F.split(text, "\n", -1)


def _once(value: Column, then: Callable[[Column], Column]) -> Column:
    """``then`` of a value that is computed once, however often ``then`` looks at it."""
    return F.transform(F.array(value), then)[0]


def _lines_needed(sizes: Column) -> Column:
    """How many of the first lines, whose lengths are given, make a chunk; null if all are too few."""
    def one_more(state: Column, size: Column) -> Column:
        enough = (state["lines"] > 1) & (state["chars"] >= LEAST_CHUNK)
        return F.when(enough, state).otherwise(F.struct(
            (state["lines"] + 1).alias("lines"), (state["chars"] + size + 1).alias("chars")))

    several = F.aggregate(sizes, F.struct(F.lit(0).alias("lines"), F.lit(0).alias("chars")), one_more, lambda state: F.when(
        (state["lines"] > 1) & (state["chars"] >= LEAST_CHUNK), state["lines"]))
    return F.when(F.get(sizes, F.lit(0)) >= LONG_LINE, F.lit(1)).otherwise(several)


def chunks(docs: DataFrame) -> DataFrame:
    """From ``id``, ``key`` and ``text``: one row per chunk, with ``first`` (line
    number), ``lines`` and ``hash``.  Chunks overlap, but none lies inside another
    without sharing its first or last line."""
    lines = _lines(F.col("text"))
    hashed = docs.select("id", "key", F.transform(lines, lambda line: F.xxhash64(line)).alias("hashes"),
                         F.transform(lines, F.length).alias("sizes"))

    # every line counts one character at least, so LEAST_CHUNK lines are always enough
    def beginning(i: Column) -> Column:
        return F.struct(i.alias("first"), _lines_needed(F.slice("sizes", i + 1, LEAST_CHUNK)).alias("lines"))

    def ending(i: Column) -> Column:
        reach = F.least(i + 1, F.lit(LEAST_CHUNK))
        needed = _lines_needed(F.reverse(F.slice("sizes", i + 2 - reach, reach)))
        return F.struct((i + 1 - needed).alias("first"), needed.alias("lines"))

    def both(begun: Column) -> Column:
        # a chunk that begins and ends where another one does is the same
        known = F.filter(F.transform(numbers, ending), lambda c: ~F.get(begun, c["first"])["lines"].eqNullSafe(c["lines"]))
        return F.concat(begun, known)

    numbers = F.sequence(F.lit(0), F.size("sizes") - 1)
    cut = hashed.select("id", "key", "hashes", F.explode(_once(F.transform(numbers, beginning), both)).alias("c")).where("c.lines is not null")
    return cut.select("id", "key", "c.first", "c.lines", F.xxhash64(F.slice("hashes", F.col("c.first") + 1, F.col("c.lines"))).alias("hash"))


def _apart(cuts: str) -> Column:
    """Ordered chunks without the lines that the one before covers; a later chunk never ends earlier."""
    def rest(cut: Column, i: Column) -> Column:
        before = F.get(cuts, i - 1)
        first = F.greatest(cut["first"], F.coalesce(before["first"] + before["lines"], F.lit(0)))
        return F.struct(first.alias("first"), (cut["first"] + cut["lines"] - first).alias("lines"))

    return F.transform(cuts, rest)


def _without(text: Column, cuts: str) -> Column:
    """The text without the line ranges in ``cuts``, which are in order."""
    def between(i: Column) -> Column:
        begin = F.coalesce(F.get(cuts, i - 1)["first"] + F.get(cuts, i - 1)["lines"], F.lit(0))
        return F.struct(begin.alias("begin"), F.get(cuts, i)["first"].alias("end"))

    def joined(lines: Column) -> Column:
        kept = F.transform(F.sequence(F.lit(0), F.size(cuts)), between)
        return F.array_join(F.flatten(F.transform(kept, lambda k: F.slice(
            lines, k["begin"] + 1, F.coalesce(k["end"], F.size(lines)) - k["begin"]))), "\n")

    return _once(_lines(text), joined)


def remove_repeated(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    count_col: str | None = "removed_lines") -> DataFrame:
    """``docs`` without repeated passages, and the number of lines taken out in ``count_col``, if named.

    A passage is one line of ``LONG_LINE`` characters or several of ``LEAST_CHUNK``
    together.  Of equal chunks that of the smallest id stays, and there the first.  Every
    row stays, with whatever text is left.  Rows that repeat both id and text
    count as one document and are treated alike; a null id comes first; a null
    text stays null.  If chunks with one hash differ, none of them is removed.
    """
    checkpoint_dir(docs.sparkSession)
    # groups are checkpointed before a join on their key: Spark splits a hot key only between two fresh shuffles
    place = {"id": F.col(id_col), "key": text_key(text_col)}
    texts = docs.select(*[c.alias(n) for n, c in place.items()], text_or_empty(text_col).alias("text"))
    found = chunks(texts).checkpoint()
    spread = found.groupBy("hash").agg(F.count("*").alias("n")).where("n > 1").drop("n").checkpoint()
    repeated = found.join(spread, "hash").checkpoint()

    def by_document(spans: DataFrame, *columns: str) -> DataFrame:
        return spans.groupBy(F.col("id").alias("d_id"), F.col("key").alias("d_key")).agg(
            F.array_sort(F.collect_list(F.struct(*columns))).alias("cuts"))

    same_document = F.col("id").eqNullSafe(F.col("d_id")) & (F.col("key") == F.col("d_key"))
    shared = texts.join(by_document(repeated, "first", "lines", "hash").hint("shuffle_hash"), same_document)
    cut_out = _once(_lines(F.col("text")), lambda lines: F.transform("cuts", lambda c: F.struct(
        c["hash"].alias("hash"), c["first"].alias("first"), F.array_join(F.slice(lines, c["first"] + 1, c["lines"]), "\n").alias("passage"))))
    passages = shared.select("id", "key", F.explode(cut_out).alias("c")).select(
        "c.hash", "c.passage", F.struct("id", "key", "c.first").alias("at"))
    # grouped by their bytes: a hash with two passages has chunks that differ
    owners = (passages.groupBy("hash", "passage").agg(F.min("at").alias("at")).drop("passage")
              .groupBy("hash").agg(F.min("at").alias("at"), F.count("*").alias("n")).where("n = 1").select("hash", "at").checkpoint())
    # a chunk that overlaps its own first copy, as in a line repeated over and over, does not take lines from it
    doomed = repeated.join(owners, "hash").where(
        (F.struct("id", "key") != F.struct("at.id", "at.key")) | (F.col("first") >= F.col("at.first") + F.col("lines")))
    lost = by_document(doomed, "first", "lines").withColumn("cuts", _apart("cuts"))
    kept = [c for c in docs.columns if c != count_col]
    rows = packed(docs.select(*kept), **place).join(lost.hint("shuffle_hash"), same_document, "left")
    text = F.when(F.col("cuts").isNull(), F.col(f"row.{text_col}")).otherwise(_without(F.col(f"row.{text_col}"), "cuts"))
    removed = F.coalesce(F.aggregate("cuts", F.lit(0), lambda n, c: n + c["lines"]), F.lit(0))
    return rows.select(*[text.alias(c) if c == text_col else F.col(f"row.`{c}`") for c in kept],
                       *[removed.alias(count_col)] if count_col else [])
