"""Secret scanning with corpus-wide ownership frequency.

Three kinds of credentials are found by their form alone.  Other long mixed
tokens only look like credentials, so they are judged by who holds them: the
hash of every candidate is counted over distinct repositories and owners.  A
value that several repositories of several owners share is a copied example; any
other is reported as its owner's live-looking credential.  Copies of a document
count for one repository only, so they don't turn its secrets into examples.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ringlake.llm.common import text_key, text_or_empty
from ringlake.session import checkpoint_dir

# Kind, pattern, group that holds the value, fewest characters of that value.
# A key word takes whatever value follows it before the length is tested; the
# other patterns match maximal runs, so their length can stand in the pattern.
BASE_KINDS = [
    ("assign", r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 1, 6),
    ("access", r"AKIA[A-Z0-9]{16,}", 0, 20),
    ("hex", r"[0-9a-f]{24,}", 0, 24),
]
# Long tokens of letters and digits; they count where no other kind covers them.
OWNED = ("owned", r"[A-Za-z0-9_-]{20,}", 0, 20)
KINDS = [*BASE_KINDS, OWNED]


def _matches(text: Column, kind: int) -> Column:
    """Leftmost non-overlapping matches, each with the length of the text since the one before."""
    pattern = KINDS[kind][1]
    pairs = F.zip_with(
        F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.split(text, pattern, -1),
        lambda m, gap: F.struct(F.lit(kind).alias("kind"), F.length(gap).alias("gap"), m.alias("match")))
    # split has one part more than there are matches; most texts have no match, which one search tells
    return F.when(text.rlike(pattern), F.filter(pairs, lambda p: p["match"].isNotNull())).otherwise(
        F.array().cast("array<struct<kind:int,gap:int,match:string>>"))


def _looks_random(value: Column) -> Column:
    letters = F.regexp_count(value, F.lit("[A-Za-z]"))
    digits = F.regexp_count(value, F.lit("[0-9]"))
    return (letters >= 4) & (digits >= 4) & (F.size(F.array_distinct(F.split(value, ""))) >= 10)


def written(spans: Column) -> Column:
    """Spans as ``kind:start:end``, comma-joined."""
    names = F.array(*[F.lit(kind[0]) for kind in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", names[s["kind"]], s["start"], s["stop"])), ",")


def scan(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", repository_col: str = "doc_id",
         owner_col: str = "source", example_owners: int = 2, example_repositories: int = 2) -> DataFrame:
    """One row per document with ``base`` (spans of the three fixed kinds),
    ``spans`` (those and the owner-specific tokens), ``live`` and ``copied`` (how
    many spans hold a live-looking value, or a copied example: one that
    ``example_owners`` and ``example_repositories`` at least hold).  A text that
    several repositories have counts for the least of them and its owner.

    Spans are ordered by start, then kind.  A null text counts as empty; a null
    owner or repository counts as one more owner or repository; repeated rows
    are each reported.
    """
    checkpoint_dir(docs.sparkSession)
    found = docs.select(
        F.monotonically_increasing_id().alias("n"), F.col(id_col).alias("id"), F.col(owner_col).alias("owner"),
        F.col(repository_col).alias("repository"), text_or_empty(text_col).alias("text"))
    found = found.select("n", "id", "owner", "repository", text_key().alias("key"), F.concat(
        *[_matches(F.col("text"), kind) for kind in range(len(KINDS))]).alias("matches")).checkpoint()
    so_far = Window.partitionBy("n", "kind").orderBy("pos")
    length = F.length("match")
    value = F.coalesce(*[F.when(F.col("kind") == i, F.regexp_extract("match", kind[1], kind[2]))
                         for i, kind in enumerate(KINDS)])
    fewest = F.array(*[F.lit(kind[3]) for kind in KINDS])[F.col("kind")]
    hits = (found.select("n", "owner", "repository", "key", F.posexplode("matches").alias("pos", "m"))
            .select("n", "owner", "repository", "key", "pos", "m.*")
            .withColumn("stop", F.sum(F.col("gap") + length).over(so_far).cast("int"))
            .select("n", "owner", "repository", "key", "kind", "stop", (F.col("stop") - length).alias("start"), value.alias("value"))
            .where(F.length("value") >= fewest))
    # a token counts only apart from the spans of the fixed kinds, all of which end before or start after it
    based = F.col("kind") < len(BASE_KINDS)
    by_start = Window.partitionBy("n").orderBy("start", "kind")
    earlier = F.max(F.when(based, F.col("stop"))).over(by_start.rowsBetween(Window.unboundedPreceding, -1))
    later = F.min(F.when(based, F.col("start"))).over(by_start.rowsBetween(1, Window.unboundedFollowing))
    apart = (F.coalesce(F.col("earlier") <= F.col("start"), F.lit(True))
             & F.coalesce(F.col("later") >= F.col("stop"), F.lit(True)) & _looks_random(F.col("value")))
    hits = (hits.withColumns({"earlier": earlier, "later": later}).where(based | apart)
            .select("n", "owner", "repository", "key", "kind", "start", "stop", F.sha2("value", 256).alias("hash")).checkpoint())
    texts = hits.groupBy("hash", "key").agg(F.min(F.struct("repository", "owner")).alias("holder")).select("hash", "holder.*")
    holders = (texts.groupBy("hash", "owner", "repository").agg(F.lit(1).alias("one"))
               .groupBy("hash", "owner").agg(F.count("*").alias("repositories"))
               .groupBy("hash").agg(F.count("*").alias("owners"), F.sum("repositories").alias("repositories")).checkpoint())
    example = (F.col("owners") >= example_owners) & (F.col("repositories") >= example_repositories)
    # checkpointed, so that Spark may deal the hits of one value to several tasks of the join
    judged = hits.join(holders, "hash").withColumn("example", example).where(based | ~F.col("example"))
    span = F.struct("start", "kind", "stop")
    spans = judged.groupBy("n").agg(
        F.array_sort(F.collect_list(F.when(based, span))).alias("base"), F.array_sort(F.collect_list(span)).alias("spans"),
        F.count(F.when(~F.col("example"), 1)).alias("live"),
        F.count(F.when(F.col("example"), 1)).alias("copied"))
    none = F.array().cast("array<struct<start:int,kind:int,stop:int>>")
    return found.select("n", "id").join(spans, "n", "left").select(
        F.col("id").alias(id_col), F.coalesce("base", none).alias("base"), F.coalesce("spans", none).alias("spans"),
        F.coalesce("live", F.lit(0)).alias("live"), F.coalesce("copied", F.lit(0)).alias("copied"))
