"""Language identification with multinomial naive Bayes.

Texts are counted as hashed character n-grams.  The fitted model is one matrix
of log probabilities, languages by hash buckets, which is broadcast; scoring a
batch of documents is a sparse product: the matrix rows of the n-grams that
occur are gathered and summed per document.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ringlake.llm.common import packed

BUCKETS = 1 << 16
UNDETERMINED = "und"
_SLICE = 1 << 20  # characters turned into n-grams at a time, which bounds a worker's memory
_SPREAD = np.array([2654435761, 2246822519, 3266489917], np.uint32)
_FIT_TASKS = 32


@dataclass
class LanguageModel:
    """``weights[b, l]``: log probability of bucket ``b`` in language ``l``; the last row is zero."""

    languages: list[str]
    prior: np.ndarray
    weights: np.ndarray

    def score(self, texts: list[str]) -> np.ndarray:
        """Probability of each language (columns) for each text (rows)."""
        total = np.tile(self.prior, (len(texts), 1))
        for owners, starts, grams in _grams(texts):
            for column in range(len(self.languages)):
                weight = np.ascontiguousarray(self.weights[:, column])
                summed = sum(np.add.reduceat(weight[g], starts, dtype=np.float64) for g in grams)
                np.add.at(total[:, column], owners, summed)
        total -= total.max(axis=1, keepdims=True)
        likely = np.exp(total)
        return likely / likely.sum(axis=1, keepdims=True)


def _slices(texts: list[str]) -> Iterator[tuple[list[int], list[str]]]:
    """Padded, lower-cased texts in groups of about ``_SLICE`` characters.  A longer
    text is cut with two characters of overlap, so that every trigram occurs once."""
    owners, parts, size = [], [], 0
    for i, text in enumerate(texts):
        text = f" {text.lower()}  "
        for at in range(0, len(text) - 2, _SLICE):
            part = text[at:at + _SLICE + 2]
            owners.append(i)
            parts.append(part)
            size += len(part)
            if size >= _SLICE:
                yield owners, parts
                owners, parts, size = [], [], 0
    if parts:
        yield owners, parts


def _grams(texts: list[str]) -> Iterator[tuple[list[int], np.ndarray, list[np.ndarray]]]:
    """Owning texts, their first positions, and bucket numbers of the bigram and
    the trigram that start at each position; positions that would run into the
    next text get the bucket after the last."""
    for owners, parts in _slices(texts):
        codes = np.frombuffer("".join(parts).encode("utf-32-le"), np.uint32)
        ends = np.cumsum([len(p) for p in parts])
        starts = np.concatenate([[0], ends[:-1]])
        pair = codes[:-2] * _SPREAD[0] + codes[1:-1] * _SPREAD[1]
        triple = pair ^ (codes[2:] * _SPREAD[2])
        grams = []
        for mixed in (pair, triple):
            mixed = mixed ^ (mixed >> np.uint32(15))
            bucket = np.full(len(codes), BUCKETS, np.int32)
            bucket[:-2] = (mixed * _SPREAD[1]) >> np.uint32(16)
            bucket[ends - 1] = bucket[ends - 2] = BUCKETS
            grams.append(bucket)
        yield owners, starts, grams


def fit(docs: DataFrame, rows_per_language: int = 20_000, text_col: str = "text",
        lang_col: str = "lang", id_col: str = "doc_id") -> LanguageModel | None:
    """Fit on labelled rows; None when there is none.

    At most about ``rows_per_language`` rows of each language are used, chosen
    by a hash of their id and text, so that a refit takes the same rows.  Rows
    without text or label are left out.
    """
    spark = docs.sparkSession
    known = docs.select(F.col(lang_col).cast("string").alias("lang"), F.col(text_col).alias("text"),
                        F.xxhash64(F.col(id_col), F.lit("language fit")).alias("pick")).dropna(subset=["lang", "text"])
    sizes = {r["lang"]: r["count"] for r in known.groupBy("lang").count().collect()}
    if not sizes:
        return None
    languages = sorted(sizes)
    rate = F.create_map(*[x for lang in languages for x in (
        F.lit(lang), F.lit(min(1.0, rows_per_language / sizes[lang])))])
    sample = known.where((F.col("pick") / F.lit(2.0 ** 64) + 0.5) <= rate[F.col("lang")])
    order = {lang: i for i, lang in enumerate(languages)}

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen = np.zeros((len(order), BUCKETS + 1), np.int64)
        for batch in batches:
            which = batch["lang"].map(order).to_numpy()
            for lang in np.unique(which):
                for _, _, grams in _grams(batch["text"][which == lang].tolist()):
                    for g in grams:
                        seen[lang] += np.bincount(g, minlength=BUCKETS + 1)
        lang, bucket = np.nonzero(seen[:, :BUCKETS])
        yield pd.DataFrame({"lang": lang, "bucket": bucket, "n": seen[lang, bucket]})

    counted = (sample.select("lang", "text").repartition(_FIT_TASKS)
               .mapInPandas(count, "lang int, bucket int, n long")
               .groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas())
    counts = np.zeros((BUCKETS + 1, len(languages)))
    counts[counted["bucket"], counted["lang"]] = counted["n"]
    weights = np.log(counts + 0.5) - np.log(counts.sum(axis=0) + 0.5 * BUCKETS)
    weights[BUCKETS] = 0.0
    rows = np.array([sizes[lang] for lang in languages], float)
    return LanguageModel(languages, np.log(rows / rows.sum()), weights.astype(np.float32))


def has_letters(text_col: str = "text") -> Column:
    """False for a null text too."""
    return F.coalesce(F.col(text_col).rlike(r"\p{L}"), F.lit(False))


def identify(docs: DataFrame, model: LanguageModel | None, text_col: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``, the model's probability of that language.

    A text that is null or has no letter gets ``und`` and 0; so does every text
    when there is no model.  Columns of these names are replaced.
    """
    spark = docs.sparkSession
    kept = [c for c in docs.columns if c not in ("lang_pred", "score")]
    if model is None:
        return docs.select(*kept, F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score"))
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        found = shared.value
        chance = found.score(texts.tolist())
        best = chance.argmax(axis=1)
        return pd.DataFrame({"lang_pred": np.array(found.languages, object)[best],
                             "score": chance[np.arange(len(best)), best]})

    scored = packed(docs.select(*kept), lettered=has_letters(text_col),
                    guess=predict(F.when(has_letters(text_col), F.col(text_col)).otherwise("")))
    return scored.select(
        "row.*", F.when(F.col("lettered"), F.col("guess.lang_pred")).otherwise(UNDETERMINED).alias("lang_pred"),
        F.when(F.col("lettered"), F.col("guess.score")).otherwise(0.0).alias("score"))
