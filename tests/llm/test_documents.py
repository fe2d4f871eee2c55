"""Document operators against direct computations on small rows."""

import collections
import hashlib
import math
import os
import random
import re
import zlib

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from ringlake.llm import (credentials, kneser_ney, language, line_chunks, mixing, packing, simhash, spans)
from tests.llm.conftest import CLASHES, sentence


def texts_by_id(rows):
    found = collections.defaultdict(list)
    for doc_id, text, *_ in rows:
        found[doc_id].append(text)
    return found


def test_secret_spans_are_found_and_judged_by_owner(spark):
    # made-up credentials
    own, copied = "zx81-KLmn42-PQrs77-tuVW09", "ab12-CDef34-GHij56-klMN78"
    rows = [(1, "x password = 'hunter22' é\U0001f642 token:abc", "a"), (2, f"see {own} and {copied}", "a"),
            (3, f"see {copied}", "b"), (4, "AKIA" + "Q7" * 9 + " secret=token:" + "0f" * 14, "b"), (5, None, None), (5, "", "a")]
    found = {(r["doc_id"], len(r["base"])): r for r in credentials.scan(
        spark.createDataFrame(rows, "doc_id long, text string, source string")).withColumn(
        "base_text", credentials.written(F.col("base"))).withColumn("all_text", credentials.written(F.col("spans"))).collect()}
    assert found[1, 1]["base_text"] == "assign:2:22"  # the second value is too short
    start = rows[1][1].index(own)
    assert found[2, 0]["all_text"] == f"owned:{start}:{start + len(own)}"  # held by one owner; the other is copied
    assert found[3, 0]["all_text"] == ""
    text = rows[3][1]
    assert found[4, 2]["base_text"] == f"access:0:22,hex:{text.index('0f')}:{len(text)}"  # "secret=token" takes the key word
    assert found[5, 0]["all_text"] == ""


def test_fixed_kinds_equal_a_plain_search(spark):
    rng = random.Random(9)
    # pieces of made-up credentials, in any order
    pieces = ["password", "Api_Key", "apikey", "TOKEN", "secret", "=", ":", " ", "'", '"', "\n", "AKIA", "AKIAIOSFODNN7", "QQ7Z", "0f3a9c1e", "deadbeef77", "é",
              "🙂", "hunter2", "x.y/z+", "-", "_"]
    texts = ["".join(rng.choice(pieces) for _ in range(rng.randint(0, 40))) for _ in range(400)]
    patterns = [(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I, 2, 6), ("AKIA[A-Z0-9]+", 0, 0, 20), ("[0-9a-f]+", 0, 0, 24)]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("source", F.lit("a"))
    found = {r["doc_id"]: [(s["start"], s["kind"], s["stop"]) for s in r["base"]] for r in credentials.scan(table).collect()}
    wanted = {i: sorted((m.start(), kind, m.end()) for kind, (pattern, flags, group, least) in enumerate(patterns)
                        for m in re.finditer(pattern, text, flags) if len(m[group]) >= least) for i, text in enumerate(texts)}
    assert found == wanted and {kind for spans in wanted.values() for _, kind, _ in spans} == {0, 1, 2}


def test_copies_of_a_document_do_not_hide_its_secret(spark):
    # made-up credentials
    own, twice, shared = "zx81-KLmn42-PQrs77-tuVW09", "qk53-RSab19-TUcd28-vwEF37", "ab12-CDef34-GHij56-klMN78"
    rows = [(1, f"see {own}", "a"), (2, f"see {own}", "b"), (3, f"one {twice}", "a"), (4, f"two {twice}", "a"), (5, f"two {twice}", "b"),
            (6, f"one {shared}", "a"), (7, f"two {shared}", "b"), (8, f"three {shared}", "b")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    for least, hidden in ((2, {6, 7, 8}), (3, {6, 7, 8}), (4, set())):
        found = credentials.scan(docs, example_repositories=least).collect()
        assert {r["doc_id"] for r in found if not r["spans"]} == hidden
        assert {r["doc_id"] for r in found if r["live"]} == set(range(1, 9)) - hidden


def test_secret_scan_of_odd_tables(docs, no_docs, clashing):
    assert credentials.scan(docs).count() == docs.count() == credentials.scan(clashing).count()
    assert credentials.scan(no_docs).count() == 0


def test_language_is_learned_and_texts_without_letters_are_undetermined(docs, no_docs, clashing):
    labelled = docs.where("doc_id < 60")
    model = language.fit(labelled.where("doc_id % 3 <> 0"))
    found = language.identify(clashing, model).collect()
    assert len(found) == docs.count() and set(clashing.columns) < set(found[0].asDict())
    held = [r for r in found if r["doc_id"] is not None and r["doc_id"] < 60 and r["doc_id"] % 3 == 0]
    assert sum(r["lang_pred"] == r["lang"] for r in held) >= 0.95 * len(held)
    assert all(0 <= r["score"] <= 1 for r in found)
    assert {r["lang_pred"] for r in found if r["doc_id"] in (80, 81, 82, 83)} == {"und"}
    assert language.fit(no_docs) is None
    assert {r["lang_pred"] for r in language.identify(docs, None).collect()} == {"und"}


def test_long_texts_are_scored_whole(monkeypatch):
    model = language.LanguageModel(["a", "b"], np.zeros(2), np.random.default_rng(0).normal(
        size=(language.BUCKETS + 1, 2)).astype(np.float32) / 1000)
    model.weights[-1] = 0
    texts = ["some words " * 50, "", "other"]
    whole = model.score(texts)
    monkeypatch.setattr(language, "_SLICE", 64)
    assert np.allclose(model.score(texts), whole, atol=1e-6)


def simhash_by_hand(text):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates_equal_all_pairs(docs, no_docs, rows):
    prints = [simhash_by_hand(text) for _, text, *_ in rows]
    root = list(range(len(rows)))

    def top(i):
        while root[i] != i:
            i = root[i]
        return i

    for i in range(len(rows)):
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= 4:
                root[top(i)] = top(j)
    least = collections.defaultdict(list)
    for i, row in enumerate(rows):
        if row[0] is not None:
            least[top(i)].append(row[0])
    wanted = sorted((str(row[0]), prints[i], min(least[top(i)], default=None) or 0) for i, row in enumerate(rows))
    found = simhash.near_duplicates(docs).collect()
    assert sorted((str(r["doc_id"]), r["fingerprint"] % (1 << 64), r["component_id"] or 0) for r in found) == wanted
    assert simhash.near_duplicates(no_docs).count() == 0


def test_fingerprints_within_four_bits_are_always_linked(spark):
    """Random fingerprints and copies with up to five flipped bits, in a hot group and apart."""
    rng = np.random.default_rng(1)
    prints = set()
    for centre in rng.integers(0, 2 ** 63, 60).tolist():
        prints.add(centre)
        for _ in range(40 if len(prints) == 1 else 3):
            flipped = centre
            for bit in rng.choice(63, rng.integers(1, 6), replace=False).tolist():
                flipped ^= 1 << bit
            prints.add(flipped)
    prints = sorted(prints)
    found = {r["fingerprint"]: r["root"] for r in simhash.link_classes(
        spark.createDataFrame([(p,) for p in prints], "fingerprint long")).collect()}
    linked = {}
    for i, a in enumerate(prints):
        for b in prints[:i]:
            if (a ^ b).bit_count() <= 4:
                assert found[a] == found[b]
                linked[a] = linked[b] = True
    assert {p for p, root in found.items()} == set(linked)


def test_one_document_of_each_group_stays(clashing, docs):
    kept = simhash.keep_one(clashing)
    groups = simhash.groups(docs)  # one id has two texts here, so component ids do not tell groups apart
    assert kept.columns == clashing.columns and kept.count() == groups.select("root").distinct().count()


def test_repeated_passages_go_and_single_ones_stay(clashing, docs, no_docs, rows):
    found = line_chunks.remove_repeated(clashing)
    assert set(found.columns) == set(clashing.columns)
    holders = collections.defaultdict(set)
    for doc_id, text, *_ in rows:
        for line in (text or "").split("\n"):
            holders[line].add((doc_id is not None, doc_id or 0, text))
    left = collections.defaultdict(list)
    for r in found.collect():
        left[r["doc_id"]].append(r["text"])
    assert left[80] == [None] and sum(map(len, left.values())) == len(rows)
    for doc_id, text, *_ in rows:
        for line in (text or "").split("\n"):
            stays = any(line in (t or "").split("\n") for t in left[doc_id])
            if len(holders[line]) == 1:
                assert stays
            elif len(line) >= line_chunks.LONG_LINE:
                assert stays == ((doc_id is not None, doc_id or 0, text) == min(holders[line]))
    assert line_chunks.remove_repeated(no_docs).count() == 0


def test_chunks_do_not_depend_on_what_stands_before(spark):
    lines = [f"a line of about forty characters, no {i}" for i in range(60)]
    docs = spark.createDataFrame([(1, 1, "\n".join(lines)), (2, 2, "\n".join(["new", "lines", *lines]))], "id long, key long, text string")
    cut = collections.defaultdict(set)
    for r in line_chunks.chunks(docs).collect():
        cut[r["id"]].add(r["hash"])
    assert len(cut[1] & cut[2]) >= len(cut[1]) - 1 > 3


def test_passages_of_short_lines_go_whole(spark):
    rng = random.Random(5)
    rows, passages = [], {}
    for i in range(70):
        passages[i] = [sentence(rng, 60 // (2 + i % 7) + 1) for _ in range(2 + i % 7)]
        own = [[sentence(rng, rng.randint(2, 9)) for _ in range(3)] for _ in range(4)]
        rows += [(i, "\n".join([*own[0], *passages[i], *own[1]])), (100 + i, "\n".join([*own[2], *passages[i], *own[3]]))]
        passages[100 + i] = [*own[2], *own[3]]
    same = "one line of some forty characters, always"
    rows.append((200, "\n".join([same] * 9)))
    assert max(len(line) for _, text in rows for line in text.split("\n")) < line_chunks.LONG_LINE
    found = {r["doc_id"]: r for r in line_chunks.remove_repeated(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    for i in range(70):
        assert found[i]["text"] == rows[2 * i][1] and found[i]["removed_lines"] == 0
        assert found[100 + i]["text"] == "\n".join(passages[100 + i]) and found[100 + i]["removed_lines"] == 2 + i % 7
    assert found[200]["text"] == "\n".join([same] * 2) and found[200]["removed_lines"] == 7


def test_mix_fills_what_a_very_long_document_leaves(spark):
    rng = random.Random(7)
    rows, sizes = [], {}
    for part in (0.1, 0.2, 0.3):
        words = [rng.randint(100, 900) for _ in range(400)]
        words.insert(int(400 * (0.79 - part / 2) / (1 - part)), int(sum(words) * part / (1 - part)))  # where the target falls into it
        sizes[str(part)] = sum(words)
        rows += [(str(part), n, (i - 200) << 54) for i, n in enumerate(words)]
    docs = spark.createDataFrame(rows, "source string, n int, place long")
    schedules = docs.groupBy(mixing.source_key("source").alias("key")).agg(F.array(F.sum("n").cast("double")).alias("schedule"))
    for amount in (0.8, 1.7):
        taken, target = collections.Counter(), {}
        for r in mixing.mix(docs, schedules, F.col("n"), F.col("place"), amount=amount).collect():
            taken[r["source"]] += r["size"] * len(r["times"])
            target[r["source"]] = r["target"]
            assert len(r["times"]) <= 2 and r["times"] == sorted(r["times"]) and all(0 <= t <= 1 for t in r["times"])
        for source, size in sizes.items():
            assert target[source] == pytest.approx(amount * size) and abs(taken[source] - target[source]) <= 0.001 * size


def test_due_time_inverts_the_schedule(spark):
    rows = spark.createDataFrame([(0.25, [1.0, 3.0]), (0.625, [1.0, 3.0]), (0.5, [0.0, 2.0]), (1.0, [2.0, 0.0])], "x double, s array<double>")
    assert [r[0] for r in rows.select(mixing._due(F.col("x"), F.col("s"))).collect()] == pytest.approx([0.5, 0.75, 0.75, 0.5])


def test_bigram_model_equals_direct_counts(docs, no_docs, rows, tmp_path):
    tokens = [[w for w in (text or "").encode().lower().split()] + [None] for _, text, *_ in rows]
    model = kneser_ney.fit(docs, str(tmp_path))
    found = kneser_ney.score(docs, model).collect()
    seen = collections.Counter(w for t in tokens for w in t)
    pairs = collections.Counter(p for t in tokens for p in zip([0, *t[:-1]], t))
    follows = collections.Counter(w for _, w in pairs)

    def discounts(counts):
        n = [sum(c == k for c in counts.values()) for k in (1, 2, 3, 4)]
        return kneser_ney._discounts(np.array(n))

    high, low = discounts(pairs), discounts(follows)
    total, freed = collections.Counter(), collections.Counter()
    for (u, _), c in pairs.items():
        total[u] += c
        freed[u] += high[min(c, 3)]
    rest = sum(low[min(c, 3)] for c in follows.values()) / len(pairs)

    def chance(u, w):
        lower = (follows[w] - low[min(follows[w], 3)]) / len(pairs) + rest / (len(seen) + 1)
        return (pairs[u, w] - high[min(pairs[u, w], 3)] + freed[u] * lower) / total[u] if total[u] else lower

    assert sum(chance(0, w) for w in seen) + chance(0, b"unseen") == pytest.approx(1)
    wanted = sorted((len(t), sum(math.log10(chance(u, w)) for u, w in zip([0, *t[:-1]], t))) for t in tokens)
    got = sorted((r["n_tokens"], r["score"]) for r in found)
    assert [g[0] for g in got] == [w[0] for w in wanted] and np.allclose([g[1] for g in got], [w[1] for w in wanted])
    assert all(r["n_known"] == r["n_tokens"] for r in found) and model.tokens == sum(seen.values())
    empty = kneser_ney.fit(no_docs, str(tmp_path / "empty"))
    assert kneser_ney.score(no_docs, empty).count() == 0
    assert all(math.isfinite(r["score"]) for r in kneser_ney.score(docs, empty).collect())


def test_spans_and_extensions_equal_string_comparison():
    a, b = "the quick brown fox 漢字 jumps", "a quick brown fox 漢字 jumped"
    x, y = spans.PrefixHashes(a), spans.PrefixHashes(b)
    for i in range(len(a)):
        for j in range(0, len(b), 3):
            same = len(os.path.commonprefix([a[i:], b[j:]]))
            assert x.common(y, i, j) == same
    assert x.span(3, 10) == y.span(1, 10) and x.span(3, 10) != y.span(2, 10)


def test_edited_documents(docs, no_docs, clashing, rows):
    found = spans.compare_with_edited(docs).collect()
    assert len(found) == len(rows) == spans.compare_with_edited(clashing).count()
    order = sorted({doc_id for doc_id, *_ in rows if doc_id is not None})
    texts, by_id = texts_by_id(rows), {r["doc_id"]: r for r in found}
    for doc_id, following in zip(order, order[1:]):
        if doc_id is not None and len(texts[doc_id]) == len(texts[following]) == 1:
            text, other = texts[doc_id][0] or "", texts[following][0] or ""
            half = len(text) // 2
            edited = text[:len(text) - half] + other[:half]
            row = by_id[doc_id]
            assert row["n_chars"] == len(text) and row["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest()
            assert row["common_edited"] == len(os.path.commonprefix([text, edited]))
            assert row["common_next"] == len(os.path.commonprefix([text, other]))
            assert 0 <= row["near_next"] <= 1 and (row["near_edited"] == 1) >= (text == edited)
    assert len({r["fingerprint"] for r in found}) == len({text or "" for _, text, *_ in rows})
    assert spans.compare_with_edited(no_docs).count() == 0


def test_hilbert_curve_visits_neighbours():
    cells = np.stack(np.meshgrid(*[np.arange(8)] * 3), axis=-1).reshape(-1, 3)
    keys = packing.hilbert_key(cells, 3)
    assert sorted(keys.tolist()) == list(range(512))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def test_sequences_keep_to_the_training_order(spark, docs, tmp_path):
    import corpus_pipeline
    docs.where("doc_id < 60").select("doc_id", "text").repartitionByRange(6, "doc_id").write.parquet(f"{tmp_path}/mix")
    mixed = spark.read.parquet(f"{tmp_path}/mix")
    part = {r[0]: r[1] for r in mixed.select("doc_id", "_metadata.file_name").collect()}
    packed = corpus_pipeline.training_sequences(spark, mixed, "").where("start = 0").orderBy("sequence_id", "offset").collect()
    order = [part[r["doc_id"]] for r in packed]
    assert len(set(order)) > 3 and order == sorted(order)


def test_pipeline_keeps_unlabelled_documents(spark, docs):
    import corpus_pipeline
    unlabelled = docs.withColumn("lang", F.lit(None).cast("string"))
    kept = corpus_pipeline.known_language(spark, unlabelled, "").collect()
    assert len(kept) == docs.count() - 4 and not {80, 81, 82, 83} & {r["doc_id"] for r in kept}


def test_pipeline_stages_on_odd_tables(spark, clashing, no_docs, tmp_path):
    import corpus_pipeline
    for name, table in (("odd", clashing), ("none", no_docs)):
        docs = table
        for i, (_, stage) in enumerate(corpus_pipeline.STAGES):
            stage(spark, docs, "").write.parquet(f"{tmp_path}/{name}/{i}")
            kept = spark.read.parquet(f"{tmp_path}/{name}/{i}")
            if i < 4:
                assert kept.columns == table.columns
                assert name == "none" or {r[0] for r in kept.select(CLASHES[0]).distinct().collect()} == {"own row"}
            docs = kept
        assert (docs.count() > 0) == (name == "odd")
