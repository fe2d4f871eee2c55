"""Integrity jobs: the key, null, foreign-key and delete rules of the relational schema.

Parquet tables accept a NOT NULL declaration and then store nulls, and reject
primary keys, foreign keys and DELETE; each rule is therefore a DataFrame job
whose violations go to a report (and reject table) instead of an error.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ringlake.sources.tables import read_latest, write_version

MAX_IDS = "max_ids"


def stored_max_id(spark: SparkSession, root: str, table: str) -> int:
    """Largest id recorded for ``table`` by earlier loads (0 when none).

    The record is one row per table and load, so this reads a tiny table.
    """
    stored = read_latest(spark, root, MAX_IDS)
    if stored is None:
        return 0
    row = stored.filter(F.col("table_name") == table).agg(F.max("max_id")).first()
    return int(row[0]) if row and row[0] is not None else 0


def last_sample_id(spark: SparkSession, root: str) -> int:
    """Largest id that any sample has or had.  A load that stopped after writing its samples
    hasn't recorded theirs, so the stored table counts too."""
    samples = read_latest(spark, root, "heartrate")
    stored = None if samples is None else samples.agg(F.max("sample_id")).first()[0]
    return max(stored_max_id(spark, root, "heartrate"), stored or 0)


def record_max_id(df: DataFrame, root: str, table: str, id_col: str) -> None:
    """Record the largest id of a freshly written table for the next load."""
    spark = df.sparkSession
    new = df.agg(F.max(id_col).alias("max_id")).select(F.lit(table).alias("table_name"),
                                                       F.coalesce("max_id", F.lit(0)).cast("bigint")
                                                       .alias("max_id"))
    old = read_latest(spark, root, MAX_IDS)
    merged = new if old is None else old.unionByName(new)
    # ids are never given twice, so the largest one ever recorded stays; one row per table
    write_version(merged.groupBy("table_name").agg(F.max("max_id").alias("max_id")), root, MAX_IDS)


# ---- contributors and typing ------------------------------------------------------------------

def contributor_rows(land) -> DataFrame:
    """Long form of the three contributor objects: one row per contributor key present."""
    from ringlake.functions import as_int
    parts = []
    for kind, attr in (("sleep", "daily_sleep"), ("activity", "daily_activity"),
                       ("readiness", "daily_readiness")):
        rows = getattr(land, attr)
        parts.append(rows.filter(F.col("contrib").isNotNull()).select(
            F.lit(kind).alias("kind"), "subject_id", "day", F.col("id").alias("parent_id"),
            F.explode("contrib").alias("contributor", "_v"))
            .withColumn("value", as_int(F.col("_v"))).drop("_v"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def normalize_contributors(spark: SparkSession, folder: str) -> DataFrame:
    """Split the three daily scores into parents and contributor children keyed by the
    parent id, and write the three contributor tables; returns them one row per contributor."""
    from ringlake.plans.context import Landing
    from ringlake.plans.load_jobs import SCORE_TABLES, contributor_table
    land = Landing(spark, folder, materialize=True)
    for collection, (_, child, _) in SCORE_TABLES.items():
        write_version(contributor_table(getattr(land, collection), collection), land.root, child)
    return contributor_rows(land)


READINESS_INT_FIELDS = ["score"]
READINESS_DOUBLE_FIELDS = ["temperature_deviation", "temperature_trend_deviation"]


def conform_readiness(kept: DataFrame) -> DataFrame:
    """Give kept readiness packets the declared types and flag the first failing field.

    A field converts when it is absent, JSON null, or a value of its type; id must
    be a 36-character UUID (case ignored) and is lower-cased.
    """
    from ringlake.functions import as_double, as_int, parse_payload, uuid_ok
    from ringlake.plans.loads import READINESS_CONTRIBUTORS
    f = parse_payload(F.col("payload"))
    df = kept.select("subject_id", "day", "pending", f.alias("f"))
    contrib = F.from_json(F.col("f.contributors"), "map<string,string>")
    texts = {"id": F.col("f.id"), "score": F.col("f.score"),
             "temperature_deviation": F.col("f.temperature_deviation"),
             "temperature_trend_deviation": F.col("f.temperature_trend_deviation")}
    for n in sorted(READINESS_CONTRIBUTORS):
        texts[n] = contrib[n]
    typed = {"id": F.when(uuid_ok(texts["id"]), F.lower(texts["id"])),
             "score": as_int(texts["score"]),
             "temperature_deviation": as_double(texts["temperature_deviation"]),
             "temperature_trend_deviation": as_double(texts["temperature_trend_deviation"])}
    for n in sorted(READINESS_CONTRIBUTORS):
        typed[n] = as_int(texts[n])
    fails = [F.when(texts[n].isNotNull() & typed[n].isNull(), F.lit(n)) for n in texts]
    bad = F.coalesce(*fails)
    return df.select("subject_id", "day", typed["id"].alias("id"), typed["score"].alias("score"),
                     typed["temperature_deviation"].alias("temperature_deviation"),
                     typed["temperature_trend_deviation"].alias("temperature_trend_deviation"),
                     "pending", bad.isNull().alias("ok"), bad.alias("bad_field"))


def conform_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Typed readiness rows with an ``ok`` flag; rows that do not type are also written
    to a reject table with the failing field."""
    from ringlake.operators.reconcile import reconcile
    from ringlake.plans.context import Landing
    from ringlake.session import warehouse_dir
    from ringlake.sources.tables import write_and_read
    land = Landing(spark, folder)
    cands = land.candidates.filter(F.col("collection") == "daily_readiness")
    kept = reconcile(cands, ["subject_id", "collection", "day"], ["payload", "pending"], land.cover)
    out = write_and_read(conform_readiness(kept), warehouse_dir(spark), "daily_readiness_typed")
    write_version(out.filter(~F.col("ok")), warehouse_dir(spark), "rejects/daily_readiness_typing")
    return out


# ---- null, key and day checks -----------------------------------------------------------------

def null_violations(df: DataFrame, table: str, nullable: tuple[str, ...] = ()) -> DataFrame:
    """Rows with nulls in required columns, with the offending names in column order."""
    cols = [c for c in df.columns if c not in nullable]
    names = F.filter(F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in cols]),
                     lambda x: x.isNotNull())
    return (df.select(F.lit(table).alias("table_name"), F.lower("id").alias("id"), "subject_id",
                      names.alias("null_columns"))
            .filter(F.size("null_columns") > 0))


def loaded_frames(land) -> dict[str, DataFrame]:
    """The tables that the null and foreign-key checks read, in the form the loads return."""
    from ringlake.plans import load_jobs as lj
    return {"daily_sleep": land.daily_sleep.select(*lj.DAILY_SLEEP_COLUMNS),
            "daily_activity": land.daily_activity.select(*lj.DAILY_ACTIVITY_COLUMNS),
            "daily_readiness": land.daily_readiness.select(*lj.DAILY_READINESS_COLUMNS),
            "sleep_sessions": lj.sessions_frame(land)}


def not_null_frame(tables: dict[str, DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, [null_violations(tables[name], name, ("daily_sleep_id",)) for name in (
        "daily_sleep", "daily_activity", "daily_readiness", "sleep_sessions")])


def not_null_check(spark: SparkSession, folder: str) -> DataFrame:
    """Loaded rows with nulls in required columns; they are written to the reject table
    with reason ``not_null``."""
    from ringlake.plans.context import Landing
    from ringlake.session import warehouse_dir
    out = not_null_frame(loaded_frames(Landing(spark, folder)))
    write_version(out.withColumn("reason", F.lit("not_null")), warehouse_dir(spark),
                  "rejects/not_null")
    return out


def key_violations(records: DataFrame) -> DataFrame:
    """Per (collection, id): ids naming more than one (subject_id, day), and the count
    of records with a null id.  ``records``: collection, id, subject_id, day."""
    named = (records.filter(F.col("id").isNotNull())
             .groupBy("collection", "id")
             .agg(F.count_distinct(F.struct("subject_id", "day")).alias("n"))
             .filter(F.col("n") > 1))
    nulls = (records.filter(F.col("id").isNull()).groupBy("collection")
             .agg(F.count("*").alias("n")).select("collection", F.lit(None).cast("string")
                                                   .alias("id"), "n"))
    return named.unionByName(nulls)


def primary_key_frame(land) -> DataFrame:
    ok = land.requests.filter("ok").select("request_id")
    pk = (land.scanned.filter(F.col("parsed") & F.col("collection").isin(
        "daily_sleep", "daily_activity", "daily_readiness", "sleep_time"))
        .join(ok, "request_id")
        .dropDuplicates(["request_id", "pos"])
        .select("collection", F.trim(F.lower(F.col("f.id"))).alias("id"), "subject_id", "day"))
    sp = (land.table("sleep_periods").join(ok, "request_id")
          .dropDuplicates(["id", "request_id"])
          .select(F.lit("sleep").alias("collection"), F.trim(F.lower("id")).alias("id"),
                  "subject_id", "day"))
    return key_violations(pk.unionByName(sp))


def primary_key_check(spark: SparkSession, folder: str) -> DataFrame:
    """Null or repeated record ids among all deliveries of the daily and session records."""
    from ringlake.plans.context import Landing
    return primary_key_frame(Landing(spark, folder))


def unique_day_frame(land) -> DataFrame:
    ok = land.requests.filter("ok").select("request_id")
    rows = (land.scanned.filter(F.col("reason").isNull() & F.col("collection").isin(
        "daily_sleep", "daily_activity", "daily_readiness"))
        .join(ok, "request_id").filter(F.col("record_id").isNotNull()))
    per_day = rows.groupBy("collection", "subject_id", "day").agg(
        F.array_sort(F.collect_set("record_id")).alias("ids"))
    return (per_day.withColumn("n_ids", F.size("ids").cast("bigint"))
            .filter(F.col("n_ids") > 1)
            .select("collection", "subject_id", "day", "n_ids", "ids"))


def unique_day_check(spark: SparkSession, folder: str) -> DataFrame:
    """Subject days holding more than one record id in a daily collection, over all
    deliveries (an id in upper and lower case counts once)."""
    from ringlake.plans.context import Landing
    return unique_day_frame(Landing(spark, folder))


def orphans(child: DataFrame, parent: DataFrame, fk: str, pk: str, check: str,
            child_key) -> DataFrame:
    """Child rows whose non-null foreign key names no parent (a null key is valid)."""
    keys = parent.select(F.col(pk).alias("_pk")).distinct()
    return (child.filter(F.col(fk).isNotNull())
            .join(keys, F.col(fk) == F.col("_pk"), "left_anti")
            .select(F.lit(check).alias("check"), child_key.alias("child_key"),
                    F.col(fk).cast("string").alias("missing_value"))
            .distinct())


def foreign_key_frame(land, tables: dict[str, DataFrame]) -> DataFrame:
    pulls = land.table("pulls")
    checks = [
        orphans(tables["sleep_sessions"], tables["daily_sleep"], "daily_sleep_id", "id", "sleep_sessions.daily_sleep_id",
                F.col("id")),
        orphans(land.table("packets"), pulls, "request_id", "request_id", "packets.request_id",
                F.concat_ws("|", F.col("request_id").cast("string"), F.col("pos").cast("string"))),
        orphans(land.table("sleep_periods"), pulls, "request_id", "request_id",
                "sleep_periods.request_id",
                F.concat_ws("|", F.col("request_id").cast("string"), F.col("id"))),
        orphans(land.table("heartrate"), pulls, "request_id", "request_id", "heartrate.request_id",
                F.concat_ws("|", F.col("request_id").cast("string"), F.col("timestamp"))),
        orphans(pulls, land.table("subjects"), "subject_id", "subject_id", "pulls.subject_id",
                F.col("request_id").cast("string")),
    ]
    out = checks[0]
    for c in checks[1:]:
        out = out.unionByName(c)
    return out


def foreign_key_check(spark: SparkSession, folder: str) -> DataFrame:
    """Child rows whose foreign key names no parent row."""
    from ringlake.plans.context import Landing
    land = Landing(spark, folder)
    return foreign_key_frame(land, loaded_frames(land))


def child_counts(kind: str, parent: DataFrame, children: DataFrame, fk: str) -> DataFrame:
    """Parents without exactly one child row, and child rows (``orphan``) whose parent does not exist."""
    parents = parent.select(F.col("id").alias("parent_id"), F.lit(True).alias("_parent")).distinct()
    counted = children.groupBy(F.col(fk).alias("parent_id")).agg(F.count("*").alias("n"))
    orphan = F.col("_parent").isNull()
    return (parents.join(counted, "parent_id", "full")
            .select(F.lit(kind).alias("kind"), "parent_id",
                    F.when(orphan, F.lit(0)).otherwise(F.coalesce("n", F.lit(0))).cast("bigint").alias("n_children"),
                    orphan.alias("orphan"))
            .filter(F.col("n_children") != 1))


def cardinality_frame(spark: SparkSession, store: str) -> DataFrame:
    """``child_counts`` of the three stored score tables and their contributor tables."""
    return reduce(DataFrame.unionByName, [
        child_counts(kind, read_latest(spark, store, f"daily_{kind}"), read_latest(spark, store, f"{kind}_contributors"),
                     f"{kind}_id") for kind in ("sleep", "activity", "readiness")])


def cardinality_check(spark: SparkSession, folder: str) -> DataFrame:
    """Load the daily scores and report parents without exactly one contributor row, and orphans."""
    from ringlake.plans import load_jobs
    from ringlake.plans.context import Landing
    land = Landing(spark, folder, materialize=True)
    for load in (load_jobs.load_daily_sleep, load_jobs.load_daily_activity, load_jobs.load_daily_readiness):
        load(spark, folder, land)
    return cardinality_frame(spark, land.root)


# ---- surrogate keys -----------------------------------------------------------------------

def surrogate_key(spark: SparkSession, folder: str, incremental: bool = False) -> DataFrame:
    """Dense sample ids ``m + 1 .. m + N`` for the reconciled heart-rate samples, rising
    with time within each subject; ``m`` is the stored maximum on incremental loads
    (0 on a first load).  The new maximum is recorded for the next load."""
    from ringlake.operators.keys import with_ids
    from ringlake.plans.context import Landing
    from ringlake.session import warehouse_dir
    from ringlake.sources.tables import write_and_read
    root = warehouse_dir(spark)
    start = stored_max_id(spark, root, "heartrate") if incremental else 0
    land = Landing(spark, folder)
    samples = land.heartrate.select("subject_id", "ts", "source")
    out = write_and_read(with_ids(samples, ["subject_id", "ts", "source"], start, "sample_id", land.tasks("heartrate")),
                         root, "heartrate_ids")
    record_max_id(out, root, "heartrate", "sample_id")
    return out.select("subject_id", "ts", "source", "sample_id")
