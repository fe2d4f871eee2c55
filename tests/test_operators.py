"""Operators on small rows built here, checked against a direct computation."""

import datetime as dt

from pyspark.sql import types as T
from ringlake.operators.keys import with_ids


def _ts(day, hour, minute=0):
    return dt.datetime(2024, 1, day, hour, minute)


def test_with_ids_dense_and_ordered_under_a_hot_key(spark):
    rows = [(0, i) for i in range(300)] + [(k, 0) for k in range(1, 40)]  # device 0 holds most rows
    df = spark.createDataFrame(rows, T.StructType([T.StructField("device", T.LongType()),
                                                   T.StructField("seq", T.LongType())]))
    out = with_ids(df, ["device", "seq"], start=10, id_col="sample_id", partitions=5).collect()
    ids = sorted(r["sample_id"] for r in out)
    assert ids == list(range(11, 11 + len(rows)))
    by_order = [r["sample_id"] for r in sorted(out, key=lambda r: (r["device"], r["seq"]))]
    assert by_order == ids


def test_stratified_split_matches_direct_ranking(spark):
    import math

    from pyspark.sql import functions as F

    from ringlake.operators.prepare import stratified_split

    day0 = dt.date(2024, 1, 1)
    rows = ([(1, day0 + dt.timedelta(days=i), 0) for i in range(120)]     # one big class
            + [(2, day0 + dt.timedelta(days=i), 1) for i in range(7)]
            + [(3, day0 + dt.timedelta(days=i), None) for i in range(4)]  # null label
            + [(4, day0, 2)])                                             # class of one
    df = spark.createDataFrame(rows, "subject_id long, day date, bin int")
    out = stratified_split(df, ["bin"], 0.2, 7).collect()
    assert len(out) == len(rows)

    hashed = df.select("subject_id", "day", "bin",
                       F.xxhash64(F.lit(7), "subject_id", "day").alias("h")).collect()
    want = {}
    for cls in {r["bin"] for r in hashed}:
        members = sorted((r for r in hashed if r["bin"] == cls),
                         key=lambda r: (r["h"], r["subject_id"], r["day"]))
        n = len(members)
        k = min(max(math.floor(n * 0.2 + 0.5), 1), n - 1)
        for i, r in enumerate(members):
            want[(r["subject_id"], r["day"])] = i < k
    assert {(r["subject_id"], r["day"]): r["is_test"] for r in out} == want


def test_roc_table_matches_direct_curve(spark):
    from ringlake.operators.models import roc_table

    scores = [0.9, 0.9, 0.8, 0.7, 0.7, 0.6, 0.4, 0.4, 0.2, 0.1, 0.1, 0.05]  # ties form one point
    labels = [2, 0, 2, 2, 1, 0, 2, 0, 1, 0, 2, 0]
    pred = spark.createDataFrame(list(zip(labels, scores)), "label int, p_bin2 double")
    got = sorted((r["threshold"], r["fpr"], r["tpr"], r["auc"])
                 for r in roc_table(pred, "p_bin2").collect())

    n_pos = sum(1 for label in labels if label == 2)
    n_neg = len(labels) - n_pos
    points = []
    for t in sorted(set(scores)) + [float("inf")]:
        tp = sum(1 for s, label in zip(scores, labels) if s >= t and label == 2)
        fp = sum(1 for s, label in zip(scores, labels) if s >= t and label != 2)
        points.append((t, fp / n_neg, tp / n_pos))
    ordered = sorted(points, key=lambda x: (x[1], x[2]))
    auc = sum((b[1] - a[1]) * (b[2] + a[2]) / 2 for a, b in zip(ordered, ordered[1:]))
    want = sorted((t, f, p, auc) for t, f, p in points)
    assert len(got) == len(want)
    for g, w in zip(got, want):
        assert g[0] == w[0]
        assert abs(g[1] - w[1]) < 1e-12 and abs(g[2] - w[2]) < 1e-12 and abs(g[3] - w[3]) < 1e-12
