"""Reconciling overlapping pulls into one current record per key.

Each pull re-delivers the last day of the previous pull; records of the pull
date arrive provisional (``pending``) and again, final, in the next pull.
Per key the earliest final candidate wins; with no final candidate the latest
provisional one is kept, unless a later successful request of the same
subject and collection covers its day without delivering it, which removes it.

Both choices are one aggregation of ordered structs, so a key is decided in a
single shuffle with map-side partial aggregation: a hot key is combined on the
map side before it crosses the network.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ORDER = ("pulled_at", "request_id", "pos")


def pick_current(cands: DataFrame, keys: Sequence[str], carry: Sequence[str],
                 order: Sequence[str] = ORDER, pending: str = "pending") -> DataFrame:
    """Per key, the earliest non-pending row, else the latest pending row.

    Returns ``keys`` plus ``order`` and ``carry`` columns of the chosen row and
    ``has_final`` (whether a non-pending candidate existed).
    """
    ranked = F.struct(*[F.col(c) for c in order], *[F.col(c) for c in carry])
    is_pending = F.coalesce(F.col(pending), F.lit(False))
    agg = cands.groupBy(*keys).agg(
        F.min(F.when(~is_pending, ranked)).alias("_final"),
        F.max(F.when(is_pending, ranked)).alias("_pending"),
    )
    chosen = F.coalesce("_final", "_pending")
    return agg.select(*keys, F.col("_final").isNotNull().alias("has_final"),
                      *[chosen[c].alias(c) for c in list(order) + list(carry)])


def drop_covered(current: DataFrame, cover: DataFrame,
                 on: Sequence[str] = ("subject_id", "collection", "day")) -> DataFrame:
    """Remove provisional records that a later successful request covered.

    ``cover`` holds ``last_cover = struct(pulled_at, request_id)`` per
    (subject, collection, day); a record without a final candidate survives
    only when no covering request comes after its own request.
    """
    joined = current.join(cover, list(on), "left")
    later = F.col("last_cover") > F.struct("pulled_at", "request_id")
    keep = F.col("has_final") | F.col("last_cover").isNull() | ~later
    return joined.filter(keep).drop("last_cover")


def reconcile(cands: DataFrame, keys: Sequence[str], carry: Sequence[str],
              cover: DataFrame | None, cover_on: Sequence[str] = ("subject_id", "collection", "day"),
              order: Sequence[str] = ORDER) -> DataFrame:
    """``pick_current`` followed by ``drop_covered`` (when ``cover`` is given)."""
    current = pick_current(cands, keys, carry, order)
    if cover is not None:
        current = drop_covered(current, cover, cover_on)
    return current
