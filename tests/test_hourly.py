"""The hourly stream on samples made up for the test, in batches of several sizes and with restarts."""

import datetime as dt
import random

import pytest
from ringlake.streaming import hourly

START = dt.datetime(2024, 3, 1, 9)


@pytest.fixture(scope="module")
def landed():
    """Requests (id, arrival, status), about one a day, and their samples, some delivered twice or long after their hour."""
    rng = random.Random(2)
    pulls, rows = [], []
    for i in range(30):
        arrival = START + dt.timedelta(days=i, minutes=i)
        pulls.append((i, arrival, 200 if i % 9 else 500))
        for _ in range(25):
            ts = arrival - dt.timedelta(minutes=5 * rng.choice([1, 3, 9, 40, 290, 2000, 2303, 2304, 2310, 2320, 2400]))
            for bpm in rng.sample([None, 10, 60, 70, 80, 250, 251], rng.choice([1, 1, 2])):
                rows.append((rng.randint(1, 2), i, ts.strftime("%Y-%m-%dT%H:%M:%S+00:00"), bpm, rng.choice(["rest", "awake"]), rng.random() < .4))
    return pulls, rows


def expected(pulls, rows, watermark):
    arrivals = {i: arrival for i, arrival, status in pulls if status == 200}
    found, late = {}, 0
    for subject, request, text, bpm, source, pending in rows:
        ts = dt.datetime.fromisoformat(text).replace(tzinfo=None)
        if request not in arrivals or bpm is None or not 20 <= bpm <= 250:
            continue
        waited = arrivals[request] - ts.replace(minute=0, second=0) - dt.timedelta(hours=1)
        if watermark is not None and waited < dt.timedelta(0):
            continue
        if watermark is not None and waited > dt.timedelta(days=watermark):
            late += 1
            continue
        found.setdefault((subject, ts, source), []).append((pending, request, bpm))
    hours = {}
    for (subject, ts, _), seen in found.items():
        final = [(request, -bpm) for pending, request, bpm in seen if not pending]
        bpm = -min(final)[1] if final else max((request, bpm) for _, request, bpm in seen)[1]
        hours.setdefault((subject, ts.replace(minute=0, second=0)), []).append(bpm)
    return {(*key, len(b), min(b), max(b), round(sum(b) / len(b), 6)) for key, b in hours.items()}, late


def test_the_request_log_is_not_sent_to_the_driver(spark, landed):
    pulls, rows = landed
    table = spark.createDataFrame(pulls, "request_id long, pulled_at timestamp, http_status int").selectExpr(
        "*", "1L subject_id", "'heartrate' collection", "'x' file_name")
    found = hourly.deliveries(spark.createDataFrame(rows, hourly.HEARTRATE_SCHEMA), table)
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()
