"""Versioned Parquet tables.

Plain Parquet has no transactions, so a table is a folder of versions
``<root>/<name>/v=<n>``.  A version is complete once Spark's job commit has
written its ``_SUCCESS`` marker; readers take the newest complete version and
writers always write a new one, so a version being read is never overwritten
and a crashed write leaves only an incomplete folder that nobody reads.
The file system is reached through Hadoop's API, so the same code runs on a
local disk, HDFS or an object store.

A version may also replace some parts of a table only (see ``replace_parts``).
It then holds the files of those parts, and a list beside it names the parts of
earlier versions that stay as they are.  Clean up old versions only after a
version that was written whole.
"""

from __future__ import annotations

import json
from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

PART = "part"  # a partition column that only lays out a table: readers don't see it


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return hpath.getFileSystem(conf), hpath, jvm


def qualified(spark: SparkSession, path: str) -> str:
    """The URI of a path, with the file system that Hadoop's settings choose for it."""
    fs, hpath, _ = _fs(spark, path)
    return fs.makeQualified(hpath).toUri().toString()


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath, _ = _fs(spark, path)
    return bool(fs.exists(hpath))


def _complete(spark: SparkSession, root: str, name: str) -> list[int]:
    """Complete versions of a table, those from before it was dropped included."""
    base = f"{root.rstrip('/')}/{name}"
    fs, hpath, jvm = _fs(spark, base)
    if not fs.exists(hpath):
        return []
    found = []
    for status in fs.listStatus(hpath):
        entry = status.getPath().getName()
        if not entry.startswith("v=") or not entry[2:].isdigit():
            continue
        marker = jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")
        if fs.exists(marker):
            found.append(int(entry[2:]))
    return sorted(found)


def _dropped(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}/_dropped"


def versions(spark: SparkSession, root: str, name: str) -> list[int]:
    """Complete versions of a table, oldest first; none from before it was last dropped."""
    gone = int(_read_text(spark, _dropped(root, name)) or -1)
    return [v for v in _complete(spark, root, name) if v > gone]


def drop_versions(spark: SparkSession, root: str, name: str) -> None:
    """Hide all rows that a table has so far from every reader, for good.  Its old files are
    left to whoever cleans up old versions."""
    done = _complete(spark, root, name)
    if done:
        _write_text(spark, _dropped(root, name), str(done[-1]))


def version_path(root: str, name: str, version: int) -> str:
    return f"{root.rstrip('/')}/{name}/v={version:06d}"


def _next_version(spark: SparkSession, root: str, name: str) -> int:
    return max(_complete(spark, root, name), default=0) + 1


def _kept_parts(root: str, name: str, version: int) -> str:
    return f"{root.rstrip('/')}/{name}/_kept-{version:06d}.json"


def _read_text(spark: SparkSession, path: str) -> str:
    fs, hpath, jvm = _fs(spark, path)
    if not fs.exists(hpath):
        return ""
    source = fs.open(hpath)
    try:
        return jvm.org.apache.commons.io.IOUtils.toString(source, "UTF-8")
    finally:
        source.close()


def _write_text(spark: SparkSession, path: str, text: str) -> None:
    fs, hpath, _ = _fs(spark, path)
    target = fs.create(hpath, True)
    try:
        target.write(bytearray(text.encode()))
    finally:
        target.close()


def parts(spark: SparkSession, root: str, name: str, version: int) -> dict[str, str]:
    """Folder of every part of a version, below the table's own folder, by the part's name
    (``column=value``); empty if the version isn't laid out in parts."""
    path = version_path(root, name, version)
    fs, hpath, _ = _fs(spark, path)
    own = [status.getPath().getName() for status in fs.listStatus(hpath) if status.isDirectory()]
    found = {part: f"v={version:06d}/{part}" for part in own if "=" in part}
    kept = _read_text(spark, _kept_parts(root, name, version))
    return found | {folder.split("/")[1]: folder for folder in json.loads(kept)["folders"]} if kept else found


def read_version(spark: SparkSession, root: str, name: str, version: int, only: Collection[str] | None = None) -> DataFrame:
    """One version of a table, the parts that it took over from earlier ones included.

    With ``only``, files of parts with other values aren't read.  A table that isn't laid
    out in parts yet is read whole."""
    kept = _read_text(spark, _kept_parts(root, name, version))
    if not kept:
        return spark.read.parquet(version_path(root, name, version)).drop(PART)
    schema = StructType.fromJson(json.loads(kept)["schema"])
    base = f"{root.rstrip('/')}/{name}"
    folders = [f"{base}/{folder}" for part, folder in parts(spark, root, name, version).items()
               if only is None or part.split("=", 1)[1] in only]
    if not folders:
        return spark.createDataFrame([], schema).drop(PART)
    return spark.read.schema(schema).option("basePath", base).parquet(*folders).select(*schema.names).drop(PART)


def part_name(part: Column) -> Column:
    """A part's value as its folder's name has it."""
    return F.coalesce(part.cast("string"), F.lit("__HIVE_DEFAULT_PARTITION__"))


def replace_parts(df: DataFrame, root: str, name: str, touched: Sequence[str], part: Column, column: str = PART,
                  order: Sequence[str] = (), version: int | None = None, gather: bool = True) -> int:
    """Write a version in which ``df`` holds all rows of the parts ``touched``; other parts keep their files.

    ``part`` gives a row's part, which the partition column ``column`` stores; ``order``
    sorts the rows within their files.  A table that isn't laid out in parts yet is
    written whole.  With ``version``, the version before that one is the one that changes, so
    a replayed write gives the same table.  Without ``gather``, rows aren't shuffled by part
    first: that suits few, large parts, as every task writes a file for each part it holds.
    """
    spark = df.sparkSession
    done = [v for v in versions(spark, root, name) if version is None or v < version]
    folders = parts(spark, root, name, done[-1]) if done else {}
    if done and not folders:
        rest = read_version(spark, root, name, done[-1]).where(~part_name(part).isin(list(touched)))
        df = rest.unionByName(df)
    if version is None:
        version = _next_version(spark, root, name)
    laid_out = df.withColumn(column, part)
    if gather:
        laid_out = laid_out.hint("rebalance", F.col(column))
    laid_out = laid_out.sortWithinPartitions(column, *order)
    names = {f"{column}={value}" for value in touched}
    _write_text(spark, _kept_parts(root, name, version), json.dumps(
        {"schema": laid_out.schema.jsonValue(), "folders": [f for p, f in folders.items() if p not in names]}))
    laid_out.write.mode("overwrite").partitionBy(column).option("partitionOverwriteMode", "static").parquet(
        version_path(root, name, version))
    return version


def write_version(df: DataFrame, root: str, name: str, version: int | None = None,
                  partition_by: Sequence[str] = (), fmt: str = "parquet") -> int:
    """Write ``df`` as a version of table ``name``; returns the version number.

    Without ``version`` the next number after the newest complete one is used.
    Writing a given version again replaces only that version, which makes a
    replayed streaming batch idempotent.
    """
    spark = df.sparkSession
    if version is None:
        version = _next_version(spark, root, name)
    if exists(spark, _kept_parts(root, name, version)):
        _write_text(spark, _kept_parts(root, name, version), "")
    writer = df.write.mode("overwrite").format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.option("partitionOverwriteMode", "static").save(version_path(root, name, version))
    return version


def read_latest(spark: SparkSession, root: str, name: str, before: int | None = None,
                only: Collection[str] | None = None) -> DataFrame | None:
    """The newest complete version (older than ``before`` when given), or None; for ``only`` see ``read_version``."""
    done = [v for v in versions(spark, root, name) if before is None or v < before]
    if not done:
        return None
    return read_version(spark, root, name, done[-1], only)


def write_and_read(df: DataFrame, root: str, name: str,
                   partition_by: Sequence[str] = ()) -> DataFrame:
    """Write a new version and return it read back, cutting the lineage."""
    version = write_version(df, root, name, partition_by=partition_by)
    back = df.sparkSession.read.parquet(version_path(root, name, version))
    return back.select(*[back[f.name].cast(f.dataType).alias(f.name) for f in df.schema.fields])
