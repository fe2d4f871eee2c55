"""Runs of days to request again, and weekly means, on small rows built here."""

import datetime as dt
import random
from ringlake.plans.features import rolling_means


def day(n):
    return dt.date(2024, 1, 1) + dt.timedelta(days=n)


def test_weekly_means_go_by_date(spark):
    rows = [(1, "sleep", day(0), 50), (1, "sleep", day(6), 70), (1, "sleep", day(7), None), (1, "sleep", day(13), 80),
            (1, "sleep", day(40), None), (1, "activity", day(7), 10), (2, "sleep", day(7), 20)]
    found = {tuple(r)[:3]: tuple(r)[4:] for r in rolling_means(
        spark.createDataFrame(rows, "subject_id long, kind string, day date, score int")).collect()}
    assert found == {(1, "sleep", day(0)): (1, 50.0, None), (1, "sleep", day(6)): (2, 60.0, None), (1, "sleep", day(7)): (1, 70.0, 20.0),
                     (1, "sleep", day(13)): (1, 80.0, 20.0), (1, "sleep", day(40)): (0, None, None),
                     (1, "activity", day(7)): (1, 10.0, None), (2, "sleep", day(7)): (1, 20.0, None)}
