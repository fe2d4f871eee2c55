"""Typed views of landed packets and of the request log.

A packet is usable when its payload is a JSON object and yields a day: the
value of its ``day`` key when the key exists (a JSON null there means no day),
else the first ten characters of ``timestamp``; rest-mode periods use
``start_day``.  Unusable packets keep a reason (``bad_json``, ``no_day``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ringlake.functions import (
    as_bool,
    local_day,
    parse_payload,
    parse_snapshot_name,
    payload_keys,
    strict_date,
)


def requests(pulls: DataFrame) -> DataFrame:
    """The request log with its parsed range and success flag.

    ``ok`` is true only for HTTP 200; a null status (a timeout) is a failure.
    """
    rng = parse_snapshot_name(F.col("file_name"))
    return pulls.select(
        "request_id", "subject_id", "collection", "file_name", "pulled_at", "http_status",
        rng.start.alias("pull_start"), rng.end.alias("pull_end"),
        rng.isNotNull().alias("name_ok"),
        F.coalesce(F.col("http_status") == 200, F.lit(False)).alias("ok"),
    )


def _has_key(keys: Column, name: str) -> Column:
    return F.coalesce(F.array_contains(keys, F.lit(name)), F.lit(False))


def scan_packets(packets: DataFrame) -> DataFrame:
    """One typed row per landed packet row (copies are not removed here).

    Adds ``parsed``, ``keys``, the raw field struct ``f``, ``record_id``
    (lower-cased id), ``has_day_key``, ``day``, ``pending`` (absent = false)
    and ``reason`` (null for usable packets).
    """
    keys = payload_keys(F.col("payload"))
    df = packets.select("*", keys.alias("keys"), parse_payload(F.col("payload")).alias("f"))
    parsed = F.col("keys").isNotNull()
    has_day_key = _has_key(F.col("keys"), "day")
    day_from_day_key = strict_date(F.col("f.day"))
    day_from_ts = local_day(F.col("f.timestamp"))
    regular_day = F.when(has_day_key, day_from_day_key).otherwise(day_from_ts)
    day = F.when(F.col("collection") == "rest_mode_period", strict_date(F.col("f.start_day"))) \
        .otherwise(regular_day)
    pending = F.when(parsed, F.coalesce(as_bool(F.col("f.pending")), F.lit(False)))
    derived = F.struct(
        parsed.alias("parsed"),
        F.when(parsed, F.lower(F.col("f.id"))).alias("record_id"),
        has_day_key.alias("has_day_key"),
        F.when(parsed, day).alias("day"),
        pending.alias("pending"),
        F.when(~parsed, F.lit("bad_json")).when(day.isNull(), F.lit("no_day")).alias("reason"),
    )
    # The derived fields are produced by a generator so that later filters on
    # them (usable packets only) are evaluated on the computed values instead
    # of being pushed below and recomputing the parse in the filter.
    return df.select("*", F.inline(F.array(derived)))


def candidates(scanned: DataFrame, reqs: DataFrame) -> DataFrame:
    """Usable packets of successful requests, with the request's ``pulled_at``.

    The request log is joined on ``request_id``; Catalyst broadcasts it only
    while its measured size is under the broadcast threshold and falls back to
    a sort-merge join beyond it.
    """
    ok = reqs.filter("ok").select("request_id", "pulled_at")
    return scanned.filter(F.col("reason").isNull()).join(ok, "request_id")


def coverage(reqs: DataFrame) -> DataFrame:
    """For each (subject_id, collection, day): the last successful request whose
    inclusive file-name range contains the day, as ``struct(pulled_at, request_id)``.

    Ranges are expanded to days, so the removal test of provisional records is
    an equi-join instead of a range join; the expansion is as large as the
    ranges are long, which is linear in the pulled days.
    """
    days = (reqs.filter("ok AND name_ok AND pull_start <= pull_end")
            .select("subject_id", "collection",
                    F.explode(F.sequence("pull_start", "pull_end")).alias("day"),
                    F.struct("pulled_at", "request_id").alias("cover")))
    return days.groupBy("subject_id", "collection", "day").agg(F.max("cover").alias("last_cover"))
