"""Near-duplicate detection with SimHash fingerprints.

Two fingerprints that differ in at most r bits agree on at least two of r + 2 blocks, so each
fingerprint is filed under every pair of its blocks.  Large files are cut into tiles of equal
numbers of set bits.  Only tiles whose numbers differ by at most r meet, and they are compared
exactly: exclusive-or and bit count in numpy.  Linked fingerprints form components.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from simlake.llm.components import components
from simlake.llm.staging import stage

SEED = 42
# Fingerprints in one tile; two tiles meet in one comparison.
TILE = 1024
# Shingles whose bits are added up at a time.
SHINGLES = 1 << 16


def fingerprint(text: str | None, shingle: int) -> int:
    """64-bit SimHash over the word shingles of a text, repeats included; 0 without words."""
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    if len(words) <= shingle:
        parts = iter([[xxhash.xxh64_intdigest(b" ".join(words), SEED)]])
        count = 1
    else:
        joined, digest = memoryview(b" ".join(words)), xxhash.xxh64_intdigest
        ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
        starts = np.concatenate(([0], ends[:-1] + 1))
        count = len(words) - shingle + 1
        last = ends[shingle - 1:]
        parts = ([digest(joined[a:b], SEED) for a, b in zip(starts[i:min(i + SHINGLES, count)].tolist(),
                                                             last[i:i + SHINGLES].tolist())]
                 for i in range(0, count, SHINGLES))
    ones = np.zeros(64, np.int64)
    for hashes in parts:
        ones += np.unpackbits(np.array(hashes, "<u8").view(np.uint8).reshape(-1, 8), axis=1,
                              bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > count, bitorder="little").view("<u8")[0])


def fingerprints(text: Column, shingle: int) -> Column:
    """The fingerprint of each text as a signed long."""
    @F.pandas_udf("long")
    def run(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint(x, shingle) for x in texts], np.uint64).view(np.int64))
    return run(text)


def spanning_links(values: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join all values within ``radius`` bits of each other, one per joined value."""
    left = np.unique(values)
    left = left[np.argsort(np.bitwise_count(left), kind="stable")]
    near, far = [], []
    while left.size > 1:
        front, left = left[:1], left[1:]
        while front.size and left.size:
            tile, front = front[:256], front[256:]
            ones = np.bitwise_count(tile).astype(np.int64)
            low, high = np.searchsorted(np.bitwise_count(left), [ones.min() - radius, ones.max() + radius + 1])
            close = np.bitwise_count(tile[:, None] ^ left[None, low:high]) <= radius
            hit = np.flatnonzero(close.any(axis=0))
            if hit.size:
                near.append(tile[close[:, hit].argmax(axis=0)])
                far.append(left[low + hit])
                front = np.concatenate([front, far[-1]])
                left = np.delete(left, low + hit)
    if not near:
        return values[:0], values[:0]
    return np.concatenate(near), np.concatenate(far)


def fingerprint_links(prints: DataFrame, radius: int) -> DataFrame:
    """Links (a, b) that join all distinct fingerprints (column ``print``) within ``radius`` bits."""
    size = radius + 2
    edges = [64 * i // size for i in range(size + 1)]
    masks = [((1 << b) - (1 << a)) for a, b in zip(edges, edges[1:])]
    signed = [int(np.uint64(masks[i] | masks[j]).view(np.int64)) for i, j in combinations(range(size), 2)]
    filed = prints.select("print", F.posexplode(F.array(
        *[F.col("print").bitwiseAND(F.lit(m)) for m in signed])).alias("band", "key"))
    # Per file, its tiles for each number of set bits; a small file is one tile, whatever the numbers.
    sizes = filed.groupBy("band", "key", F.bit_count("print").alias("ones")).agg(F.count("*").alias("n"))
    files = sizes.groupBy("band", "key").agg(F.sum("n").alias("total"), F.collect_list(F.struct(
        "ones", F.ceil(F.col("n") / TILE).cast("int").alias("tiles"))).alias("levels")).where("total > 1").select(
        "band", "key", F.when(F.col("total") > TILE, F.col("levels")).alias("levels"))
    ones = F.bit_count("print")
    whole = F.struct(F.lit(0).alias("ones"), F.lit(0).alias("tile"))
    near = F.filter("levels", lambda level: F.abs(level.ones - ones) <= radius)
    partners = F.flatten(F.transform(near, lambda level: F.transform(
        F.sequence(F.lit(0), level.tiles - 1), lambda i: F.struct(level.ones.alias("ones"), i.alias("tile")))))
    own = F.struct(ones.alias("ones"), F.pmod(F.xxhash64("print", F.lit(1)), F.filter(
        "levels", lambda level: level.ones == ones)[0].tiles).cast("int").alias("tile"))
    tiles = (filed.join(files, ["band", "key"])
             .withColumn("own", F.when(F.col("levels").isNull(), whole).otherwise(own))
             .withColumn("other", F.explode(F.coalesce(partners, F.array(whole))))
             .groupBy("band", "key", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"))
             .agg(F.collect_list("print").alias("prints")))

    def compare(batches):
        for batch in batches:
            found = [spanning_links(np.asarray(x, np.int64).view(np.uint64), radius) for x in batch["prints"]]
            if found:
                yield pd.DataFrame({k: np.concatenate([x[i] for x in found]).view(np.int64)
                                    for i, k in enumerate("ab")})
    return tiles.select("prints").mapInPandas(compare, "a long, b long").distinct()


def near_duplicates(docs: DataFrame, shingle: int = 3, radius: int = 2,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: id, ``fingerprint`` (16 hex digits) and ``component_id``.

    Documents are linked if their fingerprints differ in at most ``radius`` bits;
    ``component_id`` is the least id that links lead to.  Null, empty and blank texts have
    fingerprint zero and are linked like any other.  Repeated rows share a component.  A row
    without an id gets its component too and never names one unless all ids there are null.
    """
    prints = stage(docs.select(F.col(id_col).alias("id"), fingerprints(F.col(text_col), shingle).alias("print")))
    roots = components(fingerprint_links(prints.groupBy("print").agg(F.count("*")).select("print"), radius))
    first = prints.groupBy("print").agg(F.min("id").alias("first"))
    placed = stage(first.join(roots, first["print"] == roots["node"], "left")
                   .select("print", "first", F.coalesce("root", "print").alias("root")))
    least = placed.groupBy("root").agg(F.min("first").alias("component_id"))
    return (prints.join(placed.join(least, "root").select("print", "component_id"), "print")
            .select(F.col("id").alias(id_col), F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"),
                    "component_id"))


def drop_near_duplicates(docs: DataFrame, shingle: int = 3, radius: int = 2,
                         id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one document of each component, the one with the least id; all columns stay."""
    gone = (near_duplicates(docs, shingle, radius, id_col, text_col)
            .where(F.col(id_col) != F.col("component_id")).select(F.col(id_col).alias("_gone")))
    return docs.join(gone, docs[id_col] == gone["_gone"], "left_anti")
