"""Exact de-duplication by an exchange of compressed fingerprints.

Every partition of the documents sends its sorted fingerprints, Golomb-Rice coded, to the
owners of the fingerprint ranges.  An owner answers each partition with a bitmap of the
fingerprints that other partitions hold too.  Only the documents marked in this way (or met
twice inside their partition) are shuffled with their texts and compared byte by byte.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from simlake.llm.staging import stage

WHITE_SPACE = "[\\x20\\x09-\\x0D]+"
# Extra fingerprint bits beyond log2 of the number of documents: one chance match in 2^8.
SPARE_BITS = 8
# Fingerprints one owner handles on average.
OWNER_SIZE = 1_000_000


def normalised(text: Column) -> Column:
    """The text with every run of white space turned into one space; null counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), WHITE_SPACE, " ")


def golomb_encode(values: np.ndarray) -> tuple[int, bytes, bytes]:
    """Rice parameter, unary quotients and packed remainders of sorted distinct values."""
    gaps = np.diff(values, prepend=np.uint64(0))
    shift = max(0, int(math.log2(max(1.0, float(values[-1]) / len(values)))))
    ends = np.cumsum((gaps >> np.uint64(shift)).astype(np.int64) + 1) - 1
    unary = np.zeros(int(ends[-1]) + 1, np.uint8)
    unary[ends] = 1
    low = (gaps[:, None] >> np.arange(shift, dtype=np.uint64)) & np.uint64(1)
    return shift, np.packbits(unary).tobytes(), np.packbits(low.astype(np.uint8)).tobytes()


def golomb_decode(count: int, shift: int, unary: bytes, low: bytes) -> np.ndarray:
    """The values that ``golomb_encode`` was given."""
    ends = np.flatnonzero(np.unpackbits(np.frombuffer(unary, np.uint8)))
    gaps = (np.diff(ends, prepend=-1) - 1).astype(np.uint64) << np.uint64(shift)
    if shift:
        bits = np.unpackbits(np.frombuffer(low, np.uint8), count=count * shift).reshape(count, shift)
        gaps += (bits.astype(np.uint64) << np.arange(shift, dtype=np.uint64)).sum(axis=1, dtype=np.uint64)
    return np.cumsum(gaps, dtype=np.uint64)


def _suspects(hashed: DataFrame) -> DataFrame:
    """The ids whose fingerprint occurs more than once, a few chance matches included."""
    total = hashed.count()
    bits = min(63, max(1, total).bit_length() + SPARE_BITS)
    owners = max(1, math.ceil(total / OWNER_SIZE))

    def prints(rows: pd.DataFrame) -> np.ndarray:
        return rows["hash"].to_numpy().view(np.uint64) >> np.uint64(64 - bits)

    def owner_of(values: np.ndarray) -> np.ndarray:
        return (values.astype(np.float64) * owners / 2.0 ** bits).astype(np.int64)

    def send(rows: pd.DataFrame) -> pd.DataFrame:
        values = np.unique(prints(rows))
        out = []
        for owner, part in pd.Series(values).groupby(owner_of(values)):
            out.append((int(owner), int(rows["sender"].iloc[0]), len(part), *golomb_encode(part.to_numpy())))
        return pd.DataFrame(out, columns=["owner", "sender", "count", "shift", "unary", "low"])

    def answer(rows: pd.DataFrame) -> pd.DataFrame:
        lists = [golomb_decode(*row) for row in rows[["count", "shift", "unary", "low"]].itertuples(index=False)]
        _, place, times = np.unique(np.concatenate(lists), return_inverse=True, return_counts=True)
        shared = np.split(times[place] > 1, np.cumsum([len(x) for x in lists])[:-1])
        return pd.DataFrame({"owner": rows["owner"], "sender": rows["sender"],
                             "bitmap": [np.packbits(x).tobytes() for x in shared]})

    def mark(rows: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        if rows.empty:
            return rows[["id"]]
        own = prints(rows)
        values, place, times = np.unique(own, return_inverse=True, return_counts=True)
        found = times > 1
        owner = owner_of(values)
        for number, bitmap in zip(answers["owner"], answers["bitmap"]):
            # The values are sorted, so those of one owner lie together.
            start, end = np.searchsorted(owner, [number, number + 1])
            found[start:end] |= np.unpackbits(np.frombuffer(bitmap, np.uint8), count=int(end - start)).astype(bool)
        return rows.loc[found[place], ["id"]]

    sent = hashed.groupBy("sender").applyInPandas(
        send, "owner long, sender long, count long, shift int, unary binary, low binary")
    bitmaps = sent.groupBy("owner").applyInPandas(answer, "owner long, sender long, bitmap binary")
    return (hashed.groupBy("sender").cogroup(bitmaps.groupBy("sender"))
            .applyInPandas(mark, hashed.select("id").schema))


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: which document of its group of equal texts stays.

    Columns: the id, ``keep_id`` (least id of the group), ``group_size``, ``kept`` and
    ``text_sha256`` of the normalised text.  Null and empty texts are equal to each other.  A
    repeated row counts as one more copy and shares the decision of its id.  A row without an
    id counts as a copy and stays only if no row of its group has an id.  Other columns are
    not read.
    """
    rows = docs.select(F.col(id_col).alias("id"), normalised(F.col(text_col)).alias("body"))
    hashed = stage(rows.select("id", F.xxhash64("body").alias("hash"), F.sha2("body", 256).alias("text_sha256"),
                               F.spark_partition_id().cast("long").alias("sender")))
    suspects = stage(_suspects(hashed.select("id", "hash", "sender")).distinct())
    # Null-safe matching would hinder the join's shuffle; rows without an id are few and are all checked.
    texts = rows.join(suspects.where("id is not null"), "id", "left_semi").unionByName(rows.where("id is null"))
    groups = (texts.groupBy("body").agg(F.min("id").alias("keep_id"), F.count("*").alias("group_size"))
              .where("group_size > 1").select(F.sha2("body", 256).alias("text_sha256"), "keep_id", "group_size"))
    kept = F.coalesce(F.col("id") == F.col("keep_id"), F.col("keep_id").isNull())
    return (hashed.join(groups, "text_sha256", "left")
            .withColumn("keep_id", F.when(F.col("group_size").isNull(), F.col("id")).otherwise(F.col("keep_id")))
            .select(F.col("id").alias(id_col), "keep_id", F.coalesce("group_size", F.lit(1)).alias("group_size"),
                    kept.alias("kept"), "text_sha256"))


def drop_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One document of each group of equal texts, the one with the least id; all columns stay.

    Of a repeated row one copy stays.  Rows that share an id but not the text are judged apart.
    """
    # Written first: the rows lie by text there, and a frequent text would be grouped in one task.
    found = stage(exact_duplicates(docs, id_col, text_col).select(
        F.col(id_col).alias("_id"), F.col("text_sha256").alias("_text"), "kept")).groupBy("_id", "_text")
    found = stage(found.agg(F.min("kept").alias("kept"), F.count("*").alias("copies")).where("not kept or copies > 1"))
    body = F.sha2(normalised(docs[text_col]), 256)

    def matching(kind: str, rows: DataFrame) -> DataFrame:
        return docs.join(rows, docs[id_col].eqNullSafe(rows["_id"]) & (body == rows["_text"]), kind)
    mark = "_".join(["", *docs.columns])  # longer than any column's name, so free
    repeated = matching("left_semi", found.where("kept")).withColumn(mark, body).dropDuplicates([id_col, mark])
    return matching("left_anti", found).unionByName(repeated.drop(mark))
