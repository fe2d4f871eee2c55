"""Lazily built DataFrames shared by the jobs of one run.

A ``Landing`` wraps one folder of landed tables.  Each property builds its
DataFrame once, so every use inside one query plan is the same subtree and
Spark reuses its exchanges.  Jobs that run several actions (several writes, a
model fit and its evaluation) construct it with ``materialize=True``: each
reconciled table is then checkpointed on first use (a reliable checkpoint in
the session's shared checkpoint folder), computed once per job, and re-read
rather than recomputed after a lost executor.  Nothing is collected to the
driver.

With ``since`` or ``until``, only requests pulled from the one instant on and before the
other count, with the records that they delivered.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ringlake.operators import packets as pk
from ringlake.session import checkpoint_dir, warehouse_dir
from ringlake.sources.landing import read_landed


ROWS_PER_TASK = 2_500_000


class Landing:
    def __init__(self, spark: SparkSession, folder: str, materialize: bool = False,
                 root: str | None = None, since: str | None = None, until: str | None = None):
        self.spark = spark
        self.since, self.until = since, until
        self._root = root
        self.folder = folder
        self.materialize = materialize
        if materialize:
            checkpoint_dir(spark)

    @property
    def root(self) -> str:
        """Folder of the tables that jobs write, by default the session's warehouse."""
        return self._root or warehouse_dir(self.spark)

    def keep(self, df: DataFrame) -> DataFrame:
        """Checkpoint ``df`` when materializing, else return it unchanged."""
        return df.checkpoint(eager=True) if self.materialize else df

    def table(self, name: str) -> DataFrame:
        rows = read_landed(self.spark, self.folder, name)
        if name == "pulls":
            if self.since:
                rows = rows.filter(F.col("pulled_at") >= F.lit(self.since).cast("timestamp"))
            if self.until:
                rows = rows.filter(F.col("pulled_at") < F.lit(self.until).cast("timestamp"))
        elif name != "subjects" and (self.since or self.until):
            rows = rows.join(self.table("pulls").select("request_id"), "request_id", "left_semi").select(*rows.columns)
        return rows

    def tasks(self, name: str) -> int:
        """How many tasks take the rows of the landed table ``name`` in bounded numbers each."""
        landed = read_landed(self.spark, self.folder, name).count()
        cores = self.spark.sparkContext.defaultParallelism
        return cores * max(1, -(-landed // (cores * ROWS_PER_TASK)))

    def spread(self, rows: DataFrame, name: str, *keys: str) -> DataFrame:
        """``rows`` of the landed table ``name`` dealt out by ``keys``, to more tasks the larger the
        table is, so that a grouping by these keys takes bounded memory in each.

        It suits keys that hardly repeat: grouping them before the shuffle would gather all
        rows of a file split in one task and save nothing."""
        return rows.repartition(self.tasks(name), *keys)

    @cached_property
    def requests(self) -> DataFrame:
        return pk.requests(self.table("pulls"))

    @cached_property
    def scanned(self) -> DataFrame:
        return pk.scan_packets(self.table("packets"))

    def store_scan(self) -> None:
        """Parse the packets once for a run that loads many collections."""
        checkpoint_dir(self.spark)
        self.scanned = self.scanned.checkpoint()

    @cached_property
    def candidates(self) -> DataFrame:
        return pk.candidates(self.scanned, self.requests)

    @cached_property
    def cover(self) -> DataFrame:
        return pk.coverage(self.requests)

    # Loaded tables, built by ringlake.plans.loads and memoized here.
    @cached_property
    def daily_sleep(self) -> DataFrame:
        from ringlake.plans import loads
        return self.keep(loads.reconciled_daily(self, "daily_sleep"))

    @cached_property
    def daily_activity(self) -> DataFrame:
        from ringlake.plans import loads
        return self.keep(loads.reconciled_daily(self, "daily_activity"))

    @cached_property
    def daily_readiness(self) -> DataFrame:
        from ringlake.plans import loads
        return self.keep(loads.reconciled_daily(self, "daily_readiness"))

    @cached_property
    def daily_spo2(self) -> DataFrame:
        from ringlake.plans import loads
        return self.keep(loads.reconciled_daily(self, "daily_spo2"))

    @cached_property
    def daily_stress(self) -> DataFrame:
        from ringlake.plans import loads
        return self.keep(loads.reconciled_daily(self, "daily_stress"))

    @cached_property
    def daily_resilience(self) -> DataFrame:
        from ringlake.plans import loads
        return self.keep(loads.reconciled_daily(self, "daily_resilience"))

    @cached_property
    def sleep_time(self) -> DataFrame:
        from ringlake.plans import loads
        return self.keep(loads.reconciled_daily(self, "sleep_time"))

    @cached_property
    def vo2_max(self) -> DataFrame:
        from ringlake.plans import loads
        return self.keep(loads.reconciled_by_id(self, "vO2_max"))

    @cached_property
    def workouts(self) -> DataFrame:
        from ringlake.plans import loads
        return self.keep(loads.reconciled_by_id(self, "workout"))

    @cached_property
    def rest_mode_periods(self) -> DataFrame:
        from ringlake.plans import loads
        return self.keep(loads.reconciled_by_id(self, "rest_mode_period"))

    @cached_property
    def sleep_sessions(self) -> DataFrame:
        from ringlake.plans import loads
        return self.keep(loads.reconciled_sessions(self))

    @cached_property
    def unlinked_sessions(self) -> DataFrame:
        """Reconciled sleep sessions without their sleep day's id, which would need the packets."""
        from ringlake.plans import loads
        return loads.reconciled_periods(self)

    @cached_property
    def heartrate(self) -> DataFrame:
        from ringlake.plans import loads
        return self.keep(loads.reconciled_heartrate(self))
