"""Repair of conversations: the cheapest edits that make their turns well formed.

A well-formed conversation is an optional system turn, then user and assistant
turns in pairs, none of them blank or repeated.  The edits come from weighted
interval parsing.  A symbol of the grammar, ``(p, q)``, stands for turns that
take a conversation from state ``p`` to state ``q``.  Its rules are
``(p, q) -> (p, r) (r, q)`` and ``(p, q) ->`` one turn, kept, given another role
or deleted, with any turns inserted around it.  The cell of a span of turns holds
for each symbol the cheapest edits.  Cells are built bottom up, each round
joining neighbours into spans of twice the length.  As every symbol splits at every
turn, one split of a span finds what all splits would.

Long conversations are parsed in blocks, whose cells are then joined.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructType

from ringlake.llm.common import encoded, text_or_empty
from ringlake.operators.keys import with_ids

BLOCK = 4096  # turns parsed in one piece
# costs of edits; a turn that is cut off costs _CUT more unless it is deleted
_REROLE, _DELETE, _INSERT, _CUT = 1, 2, 5, 5
# from the start, after a system turn, a user turn, an assistant turn
_NEXT = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (2, "a"): 3, (3, "u"): 2}
_WHOLE = [(0, 0), (0, 3)]
_SYMBOLS = [(p, q) for p in range(4) for q in range(4) if p == q or q > 1 or (p, q) == (0, 1)]
_CELLS = StructType().add("costs", ArrayType(LongType())).add("audits", ArrayType(StringType()))
_REPAIR = StructType().add("cost", LongType()).add("audit", StringType())

Cell = dict[tuple[int, int], tuple[int, str]]


def _offer(cell: Cell, symbol: tuple[int, int], cost: int, audit: str) -> None:
    # Equal costs are told apart by the edits as text.  Of two lists of edits for the same turns, neither
    # begins with the other unless it costs less, so the least parts make the least whole.
    if symbol not in cell or (cost, audit) < cell[symbol]:
        cell[symbol] = (cost, audit)


def _join(left: Cell, right: Cell) -> Cell:
    found: Cell = {}
    for (p, r), (cost, audit) in left.items():
        for q in range(4):
            if (r, q) in right:
                more, rest = right[r, q]
                _offer(found, (p, q), cost + more, audit + rest)
    return found


def _joined(spans: list[Cell]) -> Cell:
    while len(spans) > 1:
        spans = [_join(*spans[i:i + 2]) if i + 1 < len(spans) else spans[i] for i in range(0, len(spans), 2)]
    return spans[0]


def _insertions() -> Cell:
    """What insertions alone lead to."""
    found: Cell = {(p, p): (0, "") for p in range(4)}
    for (p, role), q in _NEXT.items():
        if role in "ua":
            _offer(found, (p, q), _INSERT, "I")
    return _join(found, found)


_GAP = _insertions()


@lru_cache(maxsize=1 << 15)
def _few(roles: str, faults: str) -> Cell:
    """The cell of a few turns."""
    spans = []
    for role, fault in zip(roles, faults):
        turn: Cell = {(p, p): (_DELETE, "D") for p in range(4)}
        if fault not in "bd":
            cut = _CUT if fault == "t" else 0
            for (p, wanted), q in _NEXT.items():
                if wanted == role:
                    _offer(turn, (p, q), cut, "K")
                elif wanted in "ua":
                    _offer(turn, (p, q), cut + _REROLE, "R")
        spans.append(_join(_join(_GAP, turn), _GAP))
    return _joined(spans)


def cheapest_edits(roles: str, faults: str) -> Cell:
    """The cell of a span of turns, given the initial of each turn's role and its fault:
    ``b``\\ lank, ``d``\\ uplicate, ``t``\\ runcated or none."""
    return _joined([_few(roles[i:i + 8], faults[i:i + 8]) for i in range(0, len(roles), 8)])


@F.pandas_udf(_CELLS)
def _parse(roles: pd.Series, faults: pd.Series) -> pd.DataFrame:
    cells = [cheapest_edits(*span) for span in zip(roles, faults)]
    return pd.DataFrame({"costs": [[cell.get(s, (None,))[0] for s in _SYMBOLS] for cell in cells],
                         "audits": [[cell.get(s, (None, None))[1] for s in _SYMBOLS] for cell in cells]})


@F.pandas_udf(_REPAIR)
def _best(costs: pd.Series, audits: pd.Series) -> pd.DataFrame:
    """The cheapest edits of whole conversations, from the cells of their blocks."""
    found = []
    for blocks in zip(costs, audits):
        cell = _joined([{s: (int(c), a) for s, c, a in zip(_SYMBOLS, *block) if a is not None} for block in zip(*blocks)])
        found.append(min(cell[s] for s in _WHOLE if s in cell))
    return pd.DataFrame(found, columns=["cost", "audit"])


def _steps(plans: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each turn that a conversation has after its repair."""
    for batch in plans:
        parts = [np.zeros((5, 0), np.int64)]
        for i, (first, audit) in enumerate(zip(batch["first"].to_pylist(), batch["audit"].to_pylist())):
            edits = np.frombuffer(audit.encode(), np.uint8)
            left = edits != ord("D")
            place = np.arange(np.count_nonzero(left))
            # an inserted turn has no number
            at = np.where(edits == ord("I"), 0, first - 1 + np.cumsum(edits != ord("I")))[left]
            asks = (place - len(place) % 2) % 2 == 0  # an odd number of turns begins with a system turn
            parts.append(np.stack([np.full(len(place), i), place, edits[left], asks, at]))
        conversation, *columns = np.concatenate(parts, axis=1)
        yield pa.RecordBatch.from_arrays([batch["conv"].take(pa.array(conversation)), *map(pa.array, columns)],
                                         ["conv", "place", "edit", "asks", "at"])


def _key(conversation: str, role: str, text: str) -> Column:
    return F.md5(encoded(F.col(conversation), text_or_empty(role), text_or_empty(text)))


def numbered_turns(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role",
                   text: str = "text") -> DataFrame:
    """The turns in order, without their texts: ``at`` (a running number), ``conv``, ``turn``, ``role``,
    ``key`` (the same for turns that a conversation repeats) and ``fault``."""
    said = text_or_empty(text)
    end = F.regexp_extract(said, r"([^\x20\x09-\x0D])[\x20\x09-\x0D]*\z", 1)
    light = turns.select(F.col(conversation).alias("conv"), F.col(turn).alias("turn"), text_or_empty(role).alias("role"),
                         _key(conversation, role, text).alias("key"), end.alias("end"))
    rows = with_ids(light, ["conv", "turn", "role", "key"], id_col="at")
    first = rows.groupBy("key").agg(F.min("at").alias("at")).withColumn("new", F.lit(True))
    fault = (F.when(F.col("end") == "", "b").when(F.col("new").isNull(), "d")
             .when(~F.col("end").isin(".", "!", "?"), "t").otherwise("-"))
    return rows.join(first.drop("key"), "at", "left").select("at", "conv", "turn", "role", "key", fault.alias("fault")).checkpoint()


def plans(numbered: DataFrame) -> DataFrame:
    """One row per conversation: ``conv``, ``gaps`` in its turn numbers, the initials of its ``roles``
    (``?`` for unknown ones), its turns' ``faults``, and the ``cost`` and ``audit`` of its repair.

    The audit has a letter for each edit, in order: Keep, Rerole, Delete or Insert.
    An audit is one value, so the letters of a conversation must fit into a task's memory.
    """
    initial = F.substring("role", 1, 1)
    letter = F.struct("at", F.when(initial.isin("s", "u", "a"), initial).otherwise("?").alias("role"), "fault")
    blocks = numbered.groupBy("conv", F.floor(F.col("at") / BLOCK).alias("block")).agg(F.array_sort(F.collect_list(letter)).alias("turns"))
    spelled = blocks.select("conv", F.col("turns")[0]["at"].alias("first"), F.array_join("turns.role", "").alias("roles"),
                            F.array_join("turns.fault", "").alias("faults"))
    cells = spelled.withColumn("cell", _parse("roles", "faults"))
    whole = cells.groupBy("conv").agg(F.array_sort(F.collect_list(F.struct("first", "roles", "faults", "cell"))).alias("b"))
    turns = numbered.groupBy("conv").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).cast("long").alias("gaps"))
    found = whole.select("conv", F.col("b")[0]["first"].alias("first"), F.array_join("b.roles", "").alias("roles"),
                         F.array_join("b.faults", "").alias("faults"), _best("b.cell.costs", "b.cell.audits").alias("best"))
    return found.join(turns.withColumnRenamed("conv", "c"), F.col("conv").eqNullSafe(F.col("c"))).select(
        "conv", "first", "gaps", "roles", "faults", "best.cost", "best.audit")


def repaired(turns: DataFrame, numbered: DataFrame, plans: DataFrame, conversation: str = "conv_id", role: str = "role",
             text: str = "text") -> DataFrame:
    """The turns after repair: ``conv``, ``place`` (from 0), ``edit``, ``role`` and ``text``, empty where inserted."""
    schema = StructType([numbered.schema["conv"], *StructType.fromDDL("place long, edit long, asks long, at long")])
    steps = plans.select("conv", "first", "audit").mapInArrow(_steps, schema)
    kept = steps.where("at > 0").join(numbered.select("at", "role", "key"), "at")
    # repeated turns are deleted, so a key stands in one turn at most
    texts = turns.select(_key(conversation, role, text).alias("key"), text_or_empty(text).alias("text"))
    kept = kept.join(texts.groupBy("key").agg(F.any_value("text").alias("text")), "key")
    given = F.when(F.col("asks") == 1, "user").otherwise("assistant")
    columns = ["conv", "place", F.char("edit").alias("edit")]
    return kept.select(*columns, F.when(F.char("edit") == "K", F.col("role")).otherwise(given).alias("role"), "text").unionByName(
        steps.where("at = 0").select(*columns, given.alias("role"), F.lit("").alias("text")))
