"""Landing and check jobs on a small landed folder written here, with results written out by hand."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from ringlake.functions import strict_date
from ringlake.plans import checks, context, features, loads


def uid(n):
    return f"{n:08x}-0000-4000-8000-00000000000a"


def day(d, month=3):
    return dt.date(2024, month, d)


def at(d):
    return dt.datetime(2024, 3, d, 20)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Made-up pulls of two subjects: overlaps, a failure, a timeout, a stray name, broken packets."""
    root = str(tmp_path_factory.mktemp("landed"))
    first, second = "2024-03-01_to_2024-03-04.json", "2024-03-04_to_2024-03-06.json"
    pulls = [(1, 1, "daily_readiness", first, at(4), 200), (2, 1, "daily_readiness", second, at(6), 200),
             (3, 1, "daily_sleep", first, at(4), 200), (4, 1, "daily_sleep", second, at(6), 500),
             (5, 2, "heartrate", "2024-03-01_to_2024-03-03.json", at(3), 200), (6, 2, "daily_sleep", "pull_backup.json", at(6), 200),
             (7, 1, "daily_activity", first, at(4), None), (8, 9, "workout", first, at(4), 200)]
    packets = [
        (1, 0, {"id": uid(1).upper(), "day": "2024-03-02", "score": 80, "temperature_deviation": 0.5, "pending": False,
                "contributors": {"hrv_balance": 70, "previous_night": None}}),
        (1, 1, {"id": uid(2), "day": "2024-03-04", "score": 70, "pending": True}),
        (2, 0, {"id": "no-uuid", "day": "2024-03-04", "score": 71, "contributors": {"hrv_balance": "x"}}),
        (2, 1, {"id": uid(3), "timestamp": "2024-03-06T01:00:00-08:00", "score": "abc", "pending": True}),
        (3, 0, {"id": uid(4), "day": "2024-03-02", "score": 90, "contributors": {"latency": 55, "timing": None}}),
        (3, 1, {"id": uid(5), "day": None, "timestamp": "2024-03-04T01:00:00-08:00"}),
        (3, 2, '{"id": "cut o'), (3, 3, {"id": uid(6), "score": 1}), (3, 4, {"id": uid(7), "day": "2024-03-02", "score": 60}),
        (6, 0, {"id": uid(8), "day": "2024-03-05", "score": 50}), (77, 0, {"id": uid(9), "day": "2024-03-05"})]
    owner = {r[0]: r[1:3] for r in pulls} | {77: (1, "daily_sleep")}
    samples = [("2024-02-29T23:59:59-08:00", 61, False), ("2024-03-01T00:00:00-08:00", 62, True), ("2024-03-01T08:00:00+00:00", 63, False),
               ("2024-03-15T12:00:00-08:00", 64, False), ("2024-03-15T23:00:01+03:00", 65, False), ("2024-03-02T10:00:00-08:00", 0, False)]
    tables = {
        "subjects": ([(1, day(1, 1), "-08:00"), (2, day(2, 1), "+00:00")], "subject_id long, enrolled_on date, utc_offset string"),
        "pulls": (pulls, "request_id long, subject_id long, collection string, file_name string, pulled_at timestamp, http_status int"),
        "packets": ([(r, *owner[r], pos, p if isinstance(p, str) else json.dumps(p)) for r, pos, p in packets] * 2,
                    "request_id long, subject_id long, collection string, pos int, payload string"),
        "heartrate": ([(2, 5, ts, bpm, "awake", pending) for ts, bpm, pending in samples],
                      "subject_id long, request_id long, timestamp string, bpm int, source string, pending boolean"),
        "sleep_periods": ([], "request_id long, id string, subject_id long, day date, type string, bedtime_start string, bedtime_end string, "
                              "total_sleep_duration int, deep_sleep_duration int, rem_sleep_duration int, light_sleep_duration int, "
                              "awake_time int, lowest_heart_rate int, pending boolean")}
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{root}/{name}.parquet")
    return root


def rows(table):
    return {tuple(tuple(sorted(v.items())) if isinstance(v, dict) else tuple(v) if isinstance(v, list) else v for v in r) for r in table.collect()}


def test_rows_that_do_not_type_name_their_field(spark, folder):
    columns = ["day", "id", "score", "temperature_deviation", "pending", "ok", "bad_field"]
    assert rows(checks.conform_schema(spark, folder).select(columns)) == {
        (day(2), uid(1), 80, 0.5, False, True, None), (day(4), None, 71, None, False, False, "id"), (day(6), uid(3), None, None, True, False, "score")}


def test_days_and_keys_are_checked(spark, folder):
    assert rows(checks.unique_day_check(spark, folder)) == {
        ("daily_sleep", 1, day(2), 2, (uid(4), uid(7))), ("daily_readiness", 1, day(4), 2, (uid(2), "no-uuid"))}
    assert rows(checks.foreign_key_check(spark, folder)) == {("packets.request_id", "77|0", "77"), ("pulls.subject_id", "8", "9")}


def test_contributors_split_and_join_again(spark, folder):
    assert rows(checks.normalize_contributors(spark, folder)) == {
        ("sleep", 1, day(2), uid(4), "latency", 55), ("sleep", 1, day(2), uid(4), "timing", None), ("readiness", 1, day(2), uid(1), "hrv_balance", 70),
        ("readiness", 1, day(2), uid(1), "previous_night", None), ("readiness", 1, day(4), "no-uuid", "hrv_balance", None)}
    joined = {(r["kind"], r["id"]): (r["n_children"], r["contributors"]) for r in features.contributors_join(spark, folder).collect()}
    assert joined["sleep", uid(8)] == (0, None) and joined["sleep", uid(4)][0] == 1
    assert {k: v for k, v in joined["sleep", uid(4)][1].items() if v} == {"latency": 55} and len(joined["sleep", uid(4)][1]) == 7


def test_sample_times_are_read_once(spark, folder):
    samples = loads.heartrate_candidates(context.Landing(spark, folder)).where("ts IS NOT NULL")
    plan = samples._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("gettimestamp(timestamp") + plan.count("cast(timestamp#") == 1, plan


def test_only_whole_dates_are_days(spark):
    texts = ["2024-02-29", "2023-02-29", "2024-2-9", "2024-02", "2024-02-09\n", " 2024-02-09", "2024-02-09T08", None]
    found = spark.createDataFrame([(t,) for t in texts], "text string").select(strict_date(F.col("text"))).collect()
    assert [r[0] for r in found] == [day(29, 2)] + [None] * 7
