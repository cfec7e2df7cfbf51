"""Quality classifier by importance resampling.

Two generative models over hashed n-grams are counted: one of the target (documents labelled
good) and one of the raw corpus (every document).  A document's importance is the ratio of
its probabilities under both; Gumbel noise on the logarithms and a top-k cut then draw a
sample without replacement in proportion to importance.

An n-gram is four consecutive bytes, or a pair of neighbouring words that only counts as
"same" or "different": machine-made repetition shows there and nowhere else.
"""

from __future__ import annotations

from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from simlake.llm.staging import stage

BUCKETS = 1 << 16
SAME, DIFFERENT = BUCKETS, BUCKETS + 1
# The target is fitted on at most this many labelled documents, in the order of a hash of their id.
MAX_LABELLED = 20_000
# Log ratios are whole multiples of 1/SCALE, so that sums do not depend on their order.
SCALE = 1000
# A longer text weighs as this many of its average n-grams: small errors of the models would add
# up over its length otherwise.
FULL_LENGTH = 200
# Texts are hashed together up to this many bytes.
BLOCK = 1 << 22


def _blocks(texts: list[bytes]):
    """(first, last) index of consecutive texts that together hold about BLOCK bytes."""
    start, size = 0, 0
    for i, text in enumerate(texts):
        size += len(text)
        if size >= BLOCK:
            yield start, i + 1
            start, size = i + 1, 0
    if start < len(texts):
        yield start, len(texts)


def _grams(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Buckets of all byte 4-grams, and for each text where its own begin and end."""
    data = np.frombuffer(b"".join(texts) + b"\0\0\0", np.uint8).astype(np.uint32)
    code = data[:-3] | data[1:-2] << 8 | data[2:-1] << 16 | data[3:] << 24
    ends = np.cumsum([len(x) for x in texts])
    starts = np.concatenate(([0], ends[:-1]))
    return (code * np.uint32(2654435761)) >> np.uint32(16), starts, np.maximum(starts, ends - 3)


def _pairs(text: bytes) -> tuple[int, int]:
    """How many neighbouring words are the same, and how many pairs there are."""
    words = text.split()
    return sum(map(eq, words, words[1:])), max(0, len(words) - 1)


def _count(batches):
    """Per partition, n-gram counts of all its texts and of those labelled good."""
    raw, target = np.zeros(BUCKETS + 2, np.int64), np.zeros(BUCKETS + 2, np.int64)
    for batch in batches:
        texts = [(x or "").encode("utf-8", "replace") for x in batch["text"]]
        good = (batch["quality"] == 1).to_numpy(bool)
        for a, b in _blocks(texts):
            buckets, starts, ends = _grams(texts[a:b])
            for i, (start, end) in enumerate(zip(starts, ends), a):
                if good[i]:
                    target[:BUCKETS] += np.bincount(buckets[start:end], minlength=BUCKETS)
            keep, last = np.ones(len(buckets), bool), np.append(starts[1:], len(buckets))
            for back in (1, 2, 3):  # n-grams that reach into the next text
                over = last - back
                keep[over[over >= ends]] = False
            raw[:BUCKETS] += np.bincount(buckets[keep], minlength=BUCKETS)
        same, pairs = np.array([_pairs(x) for x in texts], np.int64).reshape(-1, 2).T
        for total, rows in ((raw, slice(None)), (target, good)):
            total[SAME] += same[rows].sum()
            total[DIFFERENT] += (pairs - same)[rows].sum()
    used = np.flatnonzero(raw)
    yield pd.DataFrame({"bucket": used, "raw": raw[used], "target": target[used]})


def log_ratios(docs: DataFrame, labels: DataFrame, id_col: str, text_col: str) -> tuple[np.ndarray, float]:
    """Scaled log ratio of every bucket, and the share of good documents among labelled ones.

    The share is the upper end of its 95 % interval: losing good text costs more than some noise.
    The driver receives the two fixed-size models only.
    """
    sample = (labels.where(F.col(id_col).isNotNull() & F.col("quality").isNotNull())
              .groupBy(F.col(id_col).alias("_id")).agg(F.min("quality").alias("quality"))
              .orderBy(F.xxhash64("_id"), "_id").limit(MAX_LABELLED))
    rows = docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("text"))
    marked = rows.join(F.broadcast(sample), "_id", "left").select("text", "quality")
    counts = (marked.mapInPandas(_count, "bucket int, raw long, target long")
              .groupBy("bucket").agg(F.sum("raw").alias("raw"), F.sum("target").alias("target")).toPandas())
    raw, target = np.ones(BUCKETS + 2), np.ones(BUCKETS + 2)
    raw[counts["bucket"]] += counts["raw"]
    target[counts["bucket"]] += counts["target"]
    if target.sum() == len(target):
        return np.zeros(BUCKETS + 2, np.int64), 1.0
    ratio = np.empty(BUCKETS + 2)
    for part in (slice(0, BUCKETS), slice(BUCKETS, None)):  # two event spaces, each with its own total
        ratio[part] = np.log(target[part] / target[part].sum()) - np.log(raw[part] / raw[part].sum())
    share, labelled = sample.agg(F.avg((F.col("quality") == 1).cast("int")), F.count("*")).first()
    share = min(1.0, share + 2 * (share * (1 - share) / labelled) ** 0.5)
    return np.rint(ratio * SCALE).astype(np.int64), share


def importance(text: Column, ratios: np.ndarray) -> Column:
    """Log importance of each text in units of 1/SCALE; 0 for null and empty texts."""
    @F.pandas_udf("long")
    def run(column: pd.Series) -> pd.Series:
        texts = [(x or "").encode("utf-8", "replace") for x in column]
        out = np.zeros(len(texts), np.int64)
        for a, b in _blocks(texts):
            buckets, starts, ends = _grams(texts[a:b])
            sums = np.concatenate(([0], np.cumsum(ratios[buckets])))
            out[a:b] = sums[ends] - sums[starts]
        same, pairs = np.array([_pairs(x) for x in texts], np.int64).reshape(-1, 2).T
        out += same * ratios[SAME] + (pairs - same) * ratios[DIFFERENT]
        length = np.maximum([len(x) for x in texts], FULL_LENGTH)
        return pd.Series(out * FULL_LENGTH // length)
    return run(text)


def _threshold(keys: DataFrame, count: int) -> int:
    """The greatest value that at least ``count`` rows of ``key`` reach, by ever finer histograms."""
    low, high = keys.agg(F.min("key"), F.max("key")).first()
    while low < high:
        width = max(1, -(-(high - low + 1) // 2048))
        bins = (keys.where(F.col("key").between(low, high))
                .groupBy(F.expr(f"(key - {low}L) div {width}L").alias("bin")).count().collect())
        for number, size in sorted(map(tuple, bins), reverse=True):
            if size >= count:
                low, high = low + number * width, min(high, low + (number + 1) * width - 1)
                break
            count -= size
    return low


def _scored(docs: DataFrame, ratios: np.ndarray, id_col: str, text_col: str) -> DataFrame:
    """``docs`` with ``_weight`` (log importance) and ``_key`` (the same with Gumbel noise)."""
    uniform = (F.pmod(F.xxhash64(F.col(id_col).cast("string")), F.lit((1 << 40) - 1)) + 0.5) / float(1 << 40)
    return (docs.withColumn("_weight", importance(F.col(text_col), ratios))
            .withColumn("_key", F.round(F.col("_weight") - F.log(-F.log(uniform)) * SCALE).cast("long")))


def resample(docs: DataFrame, labels: DataFrame, share: float | None = None,
             id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents that importance resampling draws, with all their columns.

    ``labels`` has the id and ``quality`` (1 good, 0 bad).  ``share`` of the rows is drawn, by
    default the share of good documents that the labels allow for; rows tied at the cut all
    stay.  A null or empty text has importance 1, a repeated row is drawn with its copies,
    and without any good label all rows stay.  The columns ``_weight`` and ``_key`` must be free.
    """
    ratios, good = log_ratios(docs, labels, id_col, text_col)
    scored = _scored(docs, ratios, id_col, text_col)
    keys = stage(scored.select(F.col("_key").alias("key")))
    count = round(keys.count() * (good if share is None else share))
    if count == 0:
        return docs.limit(0)
    return scored.where(F.col("_key") >= _threshold(keys, count)).drop("_weight", "_key")


def drawn(docs: DataFrame, labels: DataFrame, share: float | None = None,
          id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Like ``resample``, but only the id and ``log_importance`` of every document drawn."""
    ratios, good = log_ratios(docs, labels, id_col, text_col)
    scored = stage(_scored(docs, ratios, id_col, text_col)
                   .select(id_col, (F.col("_weight") / SCALE).alias("log_importance"), F.col("_key").alias("key")))
    count = round(scored.count() * (good if share is None else share))
    if count == 0:
        return scored.drop("key").limit(0)
    return scored.where(F.col("key") >= _threshold(scored, count)).drop("key")
