"""Merkle manifests against trees built plainly in memory."""

import hashlib

import pytest
from pyspark.sql import functions as F

from ringlake.llm import manifest as m


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def tree(level):
    """The top of a tree, and the siblings before and after each leaf, level by level."""
    proofs, at = [[] for _ in level], list(range(len(level)))
    while len(level) > 1:
        for proof, i in zip(proofs, at):
            run = i - i % 8
            proof.append(("".join(level[run:i]), "".join(level[i + 1:run + 8])))
        level = [digest("".join(level[i:i + 8])) for i in range(0, len(level), 8)]
        at = [i // 8 for i in at]
    return level[0], proofs


def expected(rows):
    """Leaf, subroot, root and proof of every row (order, group, text)."""
    def part(v):
        return "-" if v is None else f"{len(str(v).encode())}:{v}"
    groups = {}
    for order, group, text in rows:
        groups.setdefault(group, []).append((order is not None, order or 0, digest(part(order) + part(text))))
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = [tree([leaf for *_, leaf in sorted(groups[g])]) for g in names]
    root, above = tree([top for top, _ in trees])
    return sorted((leaf, top, root, str(proof + up)) for g, (top, proofs), up in zip(names, trees, above)
                  for (*_, leaf), proof in zip(sorted(groups[g]), proofs))


@pytest.mark.parametrize("levels", [1, 2, 4])  # large trees take several stretches
def test_manifest_equals_a_plain_tree(spark, levels):
    rows = [(i, "en", f"text {i} é") for i in range(130)] + [(i, "de", None) for i in range(8)] + [(7, None, "alone"), (None, "z", ""), (3, "z", "x")]
    rows += [rows[5], (6, "en", "the id again")] + [(1, f"g{i}", "one") for i in range(9)]
    table = spark.createDataFrame(rows, "place long, tree string, root string").repartition(5)
    found = m.manifest(table, m.record_digest(F.col("place"), F.col("root")), F.col("tree"), F.col("place"), levels)
    checked = found.withColumn("folded", m.folded(F.col("leaf"), F.col("proof"))).collect()
    assert sorted((r["leaf"], r["subroot"], r["root"], str([(s["before"], s["after"]) for s in r["proof"]])) for r in checked) == expected(rows)
    assert all(r["folded"] == r["root"] for r in checked)
    assert sorted(map(str, (tuple(r["row"]) for r in checked))) == sorted(map(str, rows))


def test_manifest_of_an_empty_table_and_of_one_row(spark):
    table = spark.createDataFrame([(1, None, "x")], "id long, lang string, text string")
    leaf = m.record_digest(F.col("text"))
    only = m.manifest(table, leaf, F.col("lang"), F.col("id")).collect()
    assert [(r["leaf"] == r["subroot"] == r["root"] == digest("1:x"), r["proof"]) for r in only] == [(True, [])]
    assert m.manifest(table.where("id < 0"), leaf, F.col("lang"), F.col("id")).count() == 0
