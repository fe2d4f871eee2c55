"""Web archives and nearest neighbours against direct computations on small rows."""

import hashlib
from base64 import b32encode

import numpy as np
from pyspark.sql import functions as F

from ringlake.llm import nearest, pages


def test_archives_round_trip_through_the_index(spark, tmp_path):
    rows = [(i, f"http://www.site{i % 3}.example.org/p{i % 5}?q={i}", f"<p>page {i % 9} é</p>" * (i % 4)) for i in range(50)]
    rows += [(50, None, None), (51, "not a url", ""), (None, "http://x.example/", "alone"), (3, rows[3][1], rows[3][2]),
             (52, "http://x.example/", "\r\n\r\nWARC/1.1\r\n" * 3), (53, "http://[bad", "x" * 300_000)]
    table = spark.createDataFrame(rows, "page_id long, url string, html string").withColumn("key", F.lit(1)).repartition(4)
    captures = pages.write_archives(table, str(tmp_path))
    directory = pages.write_index(captures, str(tmp_path), block_lines=7)
    found = pages.read_records(pages.find_captures(captures, directory)).collect()
    holder = {}
    for page_id, _, html in rows:
        if page_id is not None:
            holder[html or ""] = max(page_id, holder.get(html or "", -1))
    wanted = []
    for page_id, _, html in rows:
        payload = (html or "").encode()
        other = holder.get(html or "")
        refers_to = other if page_id is not None and other != page_id else None
        wanted.append((str(page_id), len(payload), b32encode(hashlib.sha1(payload).digest()).decode(),
                       "response" if refers_to is None else "revisit", refers_to))
    got = [(str(r["page_id"]), r["payload_bytes"], r["payload_digest"], r["record_type"], r["refers_to"]) for r in found]
    assert sorted(got, key=str) == sorted(wanted, key=str)
    index = pages.CaptureIndex(directory.collect())
    assert [p["page_id"] for p in index.pages(rows[8][1])] == [8]
    assert index.pages("http://x.example/")[-1]["payload"] == b"alone" and index.pages("http://nowhere.example/") == []
    assert len(index.pages(rows[3][1])) == 2


def test_many_pages_of_one_address_and_payload(spark, tmp_path):
    rows = [(i, "http://x.example/", "the same") for i in range(200)] + [(None, "http://x.example/", "other")] * 9
    table = spark.createDataFrame(rows, "page_id long, url string, html string").repartition(3)
    captures = pages.write_archives(table, str(tmp_path))
    index = pages.write_index(captures, str(tmp_path), block_lines=4)
    few = captures.where("page_id % 50 = 7 OR page_id IS NULL")
    found = pages.read_records(pages.find_captures(few, index)).collect()
    assert sorted((r["page_id"] or -1, r["refers_to"]) for r in found if r["page_id"]) == [(i, 199) for i in (7, 57, 107, 157)]
    assert len(found) == 13 and len(pages.CaptureIndex(index.collect()).pages("http://x.example/")) == 209


def test_empty_archive(spark, tmp_path):
    none = spark.createDataFrame([], "page_id long, url string, html string")
    captures = pages.write_archives(none, str(tmp_path))
    directory = pages.write_index(captures, str(tmp_path))
    assert pages.read_records(pages.find_captures(captures, directory)).count() == 0
    assert pages.CaptureIndex(directory.collect()).pages("http://x.example/") == []


def test_neighbours_against_brute_force(spark):
    rng = np.random.default_rng(5)
    vectors = rng.normal(size=(1500, 16)).astype(np.float32)
    vectors[100:600] = vectors[7]  # a third are equal
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(2000, None), (2020, [0.0] * 16), (2040, [float("nan")] * 16), (2060, [None] * 16), (None, rows[1][1]),
           (2080, [1.0, 2.0]), (20, rows[20][1])]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>").withColumn("v", F.lit("own"))
    found = {}
    for r in nearest.search(table).collect():
        found.setdefault(r["query_id"], {})[r["rank"]] = (r["vec_id"], r["score"])
    assert set(found) == set(range(0, 1500, 20))
    exact, hits = vectors.astype(float), 0
    for query, ranked in found.items():
        scores = exact @ exact[query]
        scores[query] = -np.inf
        best = np.lexsort((np.arange(1500), -scores))[:20]
        got = [ranked[rank] for rank in range(1, 21)]
        assert np.allclose([s for _, s in got], [scores[i] for i, _ in got])
        hits += len({i for i, _ in got} & set(best.tolist()))
    assert hits >= 0.9 * 20 * len(found)


def test_few_or_no_vectors(spark):
    kind = "vec_id long, embedding array<float>"
    assert nearest.search(spark.createDataFrame([], kind)).count() == 0
    few = nearest.search(spark.createDataFrame([(0, [1.0, 0.0]), (1, [0.5, 0.5]), (2, [0.5, 0.5])], kind)).collect()
    assert sorted((r["rank"], r["vec_id"]) for r in few) == [(1, 1), (2, 2)]
