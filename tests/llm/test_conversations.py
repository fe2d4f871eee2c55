"""Repairs of conversations against all possible edits.  All turns are made up for the tests."""

import itertools
import random

from pyspark.sql import functions as F

from ringlake.llm import conversations as c

SOUND = {"s" * s + "ua" * n for s in (0, 1) for n in range(1, 8)} | {""}


def apply(roles, faults, audit):
    """Cost of edits and the roles that they leave, or None if they can't be applied or lead nowhere."""
    cost, left, turns = 0, "", list(zip(roles, faults))
    odd = (len(audit) - audit.count("D")) % 2
    for edit in audit:
        given = "ua"[(len(left) - odd) % 2]
        if edit == "I":
            cost, left = cost + 5, left + given
            continue
        if not turns:
            return None
        role, fault = turns.pop(0)
        if edit == "D":
            cost += 2
        elif fault in "bd":
            return None
        else:
            cost, left = cost + (edit == "R") + 5 * (fault == "t"), left + (role if edit == "K" else given)
    return None if turns or left not in SOUND else (cost, left)


def test_cells_hold_the_cheapest_of_all_edits():
    rng = random.Random(5)
    audits = ["".join(a) for n in range(7) for a in itertools.product("DIKR", repeat=n)]
    for _ in range(60):
        n = rng.randint(1, 4)
        roles, faults = ("".join(rng.choice(letters) for _ in range(n)) for letters in ("sua?", "---tbd"))
        best = min((done[0], audit) for audit in audits if (done := apply(roles, faults, audit)))
        cell = c.cheapest_edits(roles, faults)
        assert min(cell[s] for s in [(0, 0), (0, 3)] if s in cell) == best, (roles, faults)


def test_long_spans_cost_what_a_walk_over_their_turns_finds():
    rng = random.Random(6)
    for n in (9, 40, 333):
        roles, faults = ("".join(rng.choice(letters) for _ in range(n)) for letters in ("suauaua", "------tbd"))
        after = {0: (0, ""), 3: (0, "")}  # from the last turn back: the cheapest edits from each state on
        for role, fault in [*zip(roles, faults), (None, None)][::-1]:
            if role:
                cut = 5 * (fault == "t")
                after = {p: min([(after[p][0] + 2, "D" + after[p][1])] * (p in after) + [
                    (after[q][0] + cut + (role != to), "KR"[role != to] + after[q][1]) for (state, to), q in c._NEXT.items()
                    if state == p and q in after and fault not in "bd" and (role == to or to != "s")], default=(10 ** 9, "")) for p in range(4)}
            for _ in range(3):
                for (p, to), q in c._NEXT.items():
                    if to != "s" and q in after:
                        after[p] = min(after.get(p, (10 ** 9, "")), (after[q][0] + 5, "I" + after[q][1]))
        cell = c.cheapest_edits(roles, faults)
        assert min(cell[s] for s in [(0, 0), (0, 3)] if s in cell) == after[0]


def test_conversations_are_repaired(spark, monkeypatch):
    monkeypatch.setattr(c, "BLOCK", 3)
    rows = [(1, 0, "system", "Be kind."), (1, 1, "user", "Why?"), (1, 2, "assistant", "So."),
            (2, 0, "user", "Hi!"), (2, 0, "user", "Hi!"), (2, 3, "user", "Well."), (2, 4, "assistant", " \t"), (2, 9, "assistant", "é漢 no end"),
            (3, None, None, None), (None, 1, "assistant", "Yes.  "), (None, 2, "tool", "x?")]
    rows += [(4, i, ("user", "assistant")[i % 2], f"turn {i}.") for i in range(20)]
    turns = spark.createDataFrame(rows, "id long, n long, role string, said string").withColumnRenamed("id", "conv_id")
    turns = turns.withColumnsRenamed({"n": "turn", "said": "text"}).selectExpr("*", "'mine' as key", "1 as at", "2 as place").repartition(3)
    numbered = c.numbered_turns(turns)
    plans = c.plans(numbered)
    found = {r["conv"]: (r["gaps"], r["roles"], r["faults"], r["cost"], r["audit"]) for r in plans.collect()}
    assert found == {1: (0, "sua", "---", 0, "KKK"), 2: (6, "uuuaa", "-d-bt", 7, "KDRDD"), 3: (0, "?", "b", 2, "D"),
                     None: (0, "a?", "--", 2, "RR"), 4: (0, "ua" * 10, "-" * 20, 0, "K" * 20)}
    told = {}
    for r in sorted(c.repaired(turns, numbered, plans).collect(), key=lambda r: (r["conv"] or 0, r["place"])):
        told.setdefault(r["conv"], []).append((r["edit"], r["role"], r["text"]))
    assert told[1] == [("K", role, text) for *_, role, text in rows[:3]]
    assert told[2] == [("K", "user", "Hi!"), ("R", "assistant", "Well.")]
    assert told[None] == [("R", "user", "Yes.  "), ("R", "assistant", "x?")]
    assert [text for *_, text in told[4]] == [f"turn {i}." for i in range(20)] and 3 not in told


def test_inserted_turns_are_empty_and_empty_tables_stay_empty(spark):
    turns = spark.createDataFrame([(7, 0, "user", "Only a question?")], "conv_id long, turn long, role string, text string")
    numbered = c.numbered_turns(turns)
    plans = c.plans(numbered)
    assert [r["audit"] for r in plans.collect()] == ["D"]
    told = c.repaired(turns, numbered, plans.withColumn("audit", F.lit("KI"))).orderBy("place").collect()
    assert [tuple(r) for r in told] == [(7, 0, "K", "user", "Only a question?"), (7, 1, "I", "assistant", "")]
    none = turns.where("turn > 0")
    numbered = c.numbered_turns(none)
    plans = c.plans(numbered)
    assert plans.count() == c.repaired(none, numbered, plans).count() == 0
