"""Alignment of the tokens that two tokenizers make of the same text.

Each tokenizer's tokens end at byte offsets of the text.  The offsets where tokens of both end,
found as the common keys of two dictionaries from end to token number, cut the text into groups.
Within a group every token is linked with the tokens of the other tokenizer whose bytes it
shares.  How many documents hold a pair of tokens linked says which pairs belong together.
"""

from __future__ import annotations

from array import array
from functools import lru_cache
from itertools import accumulate, chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from simlake.llm.byte_pairs import BLOCK, WORD_START, BytePairs, Memory
from simlake.llm.staging import stage

# Pairs whose counts go to every task at most; the counts of all others are joined by a shuffle.
SHARED_PAIRS = 1 << 20


class Aligner:
    """A byte-level tokenizer (A, its JSON text) beside a SentencePiece model (B, its bytes)."""

    def __init__(self, tokenizer: str, model: bytes):
        from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2
        self.a = BytePairs(tokenizer, plain_specials=True)
        self.b = SentencePieceProcessor(model_proto=model)
        proto = sentencepiece_model_pb2.ModelProto.FromString(model)
        rules = proto.normalizer_spec
        self.b_output = [bytes([int(p.piece[3:5], 16)]) if p.type == p.BYTE else p.piece.replace("▁", " ").encode()
                         for p in proto.pieces]
        # Words are independent if no piece goes on past a space, and nothing rewrites the text.
        self.apart = rules.add_dummy_prefix and not (
            rules.precompiled_charsmap or rules.remove_extra_whitespaces
            or any("▁" in p.piece.lstrip("▁") for p in proto.pieces))
        self.known = Memory(self._learn)

    def _learn(self, pieces: list[str]) -> list[tuple | None]:
        """Each piece's (tokens of A, of B, groups, linked pairs, groups as text); None if a side
        doesn't give the piece back."""
        found = zip(pieces, self.a.encode_pieces(pieces), self.b.encode([x[1:] for x in pieces], num_threads=1))
        return [self._aligned(x.encode(), a, b) for x, a, b in found]

    def _aligned(self, text: bytes, a: list[int], b: list[int]) -> tuple | None:
        a_bytes, b_bytes = [self.a.output[x] for x in a], [self.b_output[x] for x in b]
        if not b"".join(a_bytes) == b"".join(b_bytes) == text:
            return None
        a_ends, b_ends = list(accumulate(map(len, a_bytes))), list(accumulate(map(len, b_bytes)))
        a_at, b_at = dict(zip(a_ends, range(len(a)))), dict(zip(b_ends, range(len(b))))
        i = j = 0
        groups, links = [], array("q")
        for end in sorted(a_at.keys() & b_at.keys()):
            next_i, next_j = a_at[end] + 1, b_at[end] + 1
            groups.append(",".join(map(str, a[i:next_i])) + "|" + ",".join(map(str, b[j:next_j])))
            while i < next_i:
                links.append(a[i] << 32 | b[j])
                # The token that ends first shares no more bytes; both end at the group's end only.
                done, other = a_ends[i], b_ends[j]
                i, j = i + (done <= other), j + (other <= done)
        return len(a), len(b), len(groups), links.tobytes(), ";".join(groups)

    def align_all(self, texts: list[str | None]) -> list[tuple]:
        """Groups and links of a space and each text; zeros and nothing for null and empty texts and
        where the tokens of a side don't give the text back."""
        pieces = [() if not x else WORD_START.split(" " + x) if self.apart else (" " + x,) for x in texts]
        known = self.known.of(chain.from_iterable(pieces))
        out = []
        for parts in pieces:
            parts = [known[x] for x in parts]
            if not parts or None in parts:
                out.append((0, 0, 0, b"", ""))
                continue
            n_a, n_b, n_groups, links, groups = zip(*parts)
            out.append((sum(n_a), sum(n_b), sum(n_groups), b"".join(links), ";".join(groups)))
        return out


@lru_cache(maxsize=1)
def _loaded(tokenizer: str, model: bytes) -> Aligner:
    return Aligner(tokenizer, model)


def aligned(docs: DataFrame, tokenizer_file: str, model_file: str, id_col: str = "doc_id",
            text_col: str = "text") -> DataFrame:
    """The alignment of a space and each text: one row per row of ``docs``.

    ``groups`` lists the groups in order as ``a1,a2|b1;a3|b2,b3`` (ids of A, then of B); ``pairs``
    holds the distinct linked pairs, A's id in the upper 32 bits, and ``times`` how often each
    occurs.  Special tokens in a text are plain text.  A text without tokens (null, empty, or one
    that a side doesn't give back byte by byte) has zeros and empty lists.  Other columns are not read.
    """
    with open(tokenizer_file, encoding="utf-8") as a, open(model_file, "rb") as b:
        shared = docs.sparkSession.sparkContext.broadcast((a.read(), b.read()))
    fields = [("n_a", pa.int64()), ("n_b", pa.int64()), ("n_groups", pa.int64()), ("n_links", pa.int64()),
              ("groups", pa.string()), ("pairs", pa.list_(pa.int64())), ("times", pa.list_(pa.int32()))]

    def run(batches):
        aligner = _loaded(*shared.value)
        for batch in batches:
            for at in range(0, len(batch), BLOCK):
                part = batch.slice(at, BLOCK)
                rows, pairs, times = [], [np.empty(0, np.int64)], [np.empty(0, np.int32)]
                for n_a, n_b, n_groups, links, groups in aligner.align_all(part.column(1).to_pylist()):
                    linked, number = np.unique(np.frombuffer(links, np.int64), return_counts=True)
                    rows.append((n_a, n_b, n_groups, len(links) // 8, groups))
                    pairs.append(linked)
                    times.append(number.astype(np.int32))
                ends = pa.array(np.cumsum([len(x) for x in pairs]).astype(np.int32))
                columns = [pa.array(x, t) for x, (_, t) in zip(zip(*rows), fields)]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), *columns, pa.ListArray.from_arrays(ends, np.concatenate(pairs)),
                     pa.ListArray.from_arrays(ends, np.concatenate(times))],
                    names=[id_col, *(name for name, _ in fields)])
    return docs.select(F.col(id_col).cast("long").alias(id_col), F.col(text_col).alias("text")).mapInArrow(
        run, f"`{id_col}` long, n_a long, n_b long, n_groups long, n_links long, groups string, "
             "pairs array<long>, times array<int>")


def with_support(rows: DataFrame) -> DataFrame:
    """Add to aligned rows how well all of them together support each row's links.

    A pair's count is the number of rows that hold it linked.  ``count_sum`` adds the counts of a
    row's links, and ``n_best`` is the number of links whose count is the highest of their A id,
    ties included.  ``pairs`` and ``times`` are dropped.

    The counts of the most frequent pairs, at most ``SHARED_PAIRS``, are sent to every task, so
    that no task receives all rows of a pair that most texts hold; the others are joined by pair.
    """
    rows = stage(rows.withColumn("_row", F.monotonically_increasing_id()))
    counts = rows.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count("*").alias("count"))
    counts = stage(counts)
    # One row for each id of A: no more than its vocabulary.
    best = counts.groupBy(F.shiftright("pair", 32).alias("a")).agg(F.max("count").alias("most"))
    counts = counts.join(F.broadcast(best), F.shiftright("pair", 32) == F.col("a")).select(
        "pair", "count", (F.col("count") == F.col("most")).alias("best"))
    sizes = dict(counts.groupBy(F.length(F.bin("count")).alias("bits")).agg(F.count("*")).collect())
    least, shared = 65, 0  # bits of the least count that is shared
    for bits in sorted(sizes, reverse=True):
        shared += sizes[bits]
        if shared > SHARED_PAIRS:
            break
        least = bits
    frequent = F.length(F.bin("count")) >= least
    links = rows.select("_row", F.explode(F.arrays_zip("pairs", "times")).alias("link")).select(
        "_row", F.col("link.pairs").alias("pair"), F.col("link.times").alias("times"))
    top = F.broadcast(counts.where(frequent))
    met = links.join(top, "pair")
    if shared > SHARED_PAIRS:
        others = links.join(top.select("pair"), "pair", "left_anti")
        met = met.unionByName(others.join(counts.where(~frequent), "pair"))
    sums = met.groupBy("_row").agg(F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"),
                                   F.sum(F.col("times") * F.col("count")).alias("count_sum"))
    return (rows.drop("pairs", "times").join(sums, "_row", "left").drop("_row")
            .fillna(0, ["n_best", "count_sum"]))
