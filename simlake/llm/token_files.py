"""Token ids in wavelet-matrix files.

One shard of consecutive documents is one file.  It holds the ids as bit-planes, the highest
bit first; each plane is stably sorted by the bit of the plane before.  Counts of set bits
(rank) and their inverse (select) answer which id stands at a place, how often an id occurs
in a range, and where, without unpacking the file.
"""

from __future__ import annotations

import os
import re
import zlib
from array import array
from functools import lru_cache
from itertools import chain
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from simlake.llm.byte_pairs import BLOCK, Memory
from simlake.llm.staging import work_folder

# A shard is closed once it holds this many ids; a longer document stays in one shard.
SHARD_IDS = 1 << 21
# Characters of words whose ids a task remembers.
MEMORY = 12_000_000
# Bits of a plane that are compressed together, and how many such blocks a reader keeps unpacked.
BLOCK_BITS = 1 << 18
OPEN_BLOCKS = 64
_SIGNS = re.compile(r"[,.](?<=[^\w\s][,.]|_[,.])\s")


class WaveletMatrix:
    """Succinct sequence of ids with access, count and find.

    ``data`` is the content of a file: the number of ids and of planes, the clear bits of each
    plane, a directory, and the planes in blocks that are compressed one by one.  For each block
    the directory has its end in the file and the set bits of its plane before it, so that a
    lookup unpacks only the blocks it meets.
    """

    def __init__(self, data: bytes):
        self.data = data
        self.size, levels = np.frombuffer(data, "<i8", 2).tolist()
        self.blocks = -(-self.size // BLOCK_BITS)
        self.zeros = np.frombuffer(data, "<i8", levels, 16).tolist()
        cells = levels * (self.blocks + 1)
        self.ends, self.ones = np.frombuffer(data, "<i8", 2 * cells, 16 + 8 * levels).reshape(2, levels, -1)
        self.start = 16 + 8 * levels + 16 * cells
        self._open: dict[tuple[int, int], np.ndarray] = {}

    @classmethod
    def build(cls, ids: np.ndarray, levels: int) -> WaveletMatrix:
        zeros, ends, ones, packed, end, rest = [], [], [], [], 0, ids
        compress = zstandard.ZstdCompressor(level=1).compress
        for level in reversed(range(levels)):
            bits = (rest >> ids.dtype.type(level)) & ids.dtype.type(1) != 0
            plane, before = np.packbits(bits), 0
            for at in range(0, len(plane), BLOCK_BITS // 8):
                block = plane[at:at + BLOCK_BITS // 8]
                ends.append(end)
                ones.append(before)
                packed.append(compress(block))
                end += len(packed[-1])
                before += int(np.bitwise_count(block).sum(dtype=np.int64))
            ends.append(end)
            ones.append(before)
            low = rest[~bits]
            zeros.append(len(low))
            rest = np.concatenate([low, rest[bits]])
        return cls(np.array([len(ids), levels, *zeros, *ends, *ones], "<i8").tobytes() + b"".join(packed))

    def to_bytes(self) -> bytes:
        return self.data

    @classmethod
    def from_bytes(cls, data: bytes) -> WaveletMatrix:
        return cls(data)

    def _unpacked(self, level: int, block: int) -> np.ndarray:
        start, end = self.ends[level, block:block + 2] + self.start
        return np.frombuffer(zstandard.ZstdDecompressor().decompress(self.data[start:end]), np.uint8)

    def _block(self, level: int, block: int) -> np.ndarray:
        """A block of a plane; the last ones used stay unpacked."""
        if (level, block) not in self._open:
            if len(self._open) >= OPEN_BLOCKS:
                self._open.clear()
            self._open[level, block] = self._unpacked(level, block)
        return self._open[level, block]

    def to_ids(self) -> np.ndarray:
        """All ids in order, from the lowest plane up."""
        out = np.zeros(self.size, np.uint32)
        for level in reversed(range(len(self.zeros))):
            zeros, value = self.zeros[level], np.uint32(1 << (len(self.zeros) - 1 - level))
            plane = np.concatenate([np.zeros(0, np.uint8), *(self._unpacked(level, x) for x in range(self.blocks))])
            bits = np.unpackbits(plane, count=self.size).astype(bool)
            before = np.empty_like(out)
            before[~bits] = out[:zeros]
            before[bits] = out[zeros:] | value
            out = before
        return out

    def _rank(self, level: int, place: int) -> int:
        """Set bits of a plane before ``place``."""
        block, inside = divmod(place, BLOCK_BITS)
        ones = int(self.ones[level, block])
        if inside:
            plane, (byte, bit) = self._block(level, block), divmod(inside, 8)
            ones += int(np.bitwise_count(plane[:byte]).sum(dtype=np.int64))
            ones += (int(plane[byte]) >> (8 - bit)).bit_count() if bit else 0
        return ones

    def _select(self, level: int, bit: int, number: int) -> int:
        """Place of the ``number``-th (from 0) bit of this value in a plane."""
        before = self.ones[level]
        if not bit:
            before = np.minimum(np.arange(self.blocks + 1) * BLOCK_BITS, self.size) - before
        block = int(np.searchsorted(before, number, "right")) - 1
        places = np.flatnonzero(np.unpackbits(self._block(level, block)) == bit)
        return block * BLOCK_BITS + int(places[number - int(before[block])])

    def access(self, place: int) -> int:
        """The id at ``place``."""
        out = 0
        for level, zeros in enumerate(self.zeros):
            ones = self._rank(level, place)
            bit = self._rank(level, place + 1) - ones
            place = zeros + ones if bit else place - ones
            out = out << 1 | bit
        return out

    def _range(self, token: int, start: int, end: int) -> tuple[int, int]:
        for level, zeros in enumerate(self.zeros):
            a, b = self._rank(level, start), self._rank(level, end)
            if token >> (len(self.zeros) - 1 - level) & 1:
                start, end = zeros + a, zeros + b
            else:
                start, end = start - a, end - b
        return start, end

    def count(self, token: int, start: int = 0, end: int | None = None) -> int:
        """How often ``token`` occurs from ``start`` up to ``end``."""
        if token >> len(self.zeros):
            return 0
        a, b = self._range(token, start, self.size if end is None else end)
        return b - a

    def find(self, token: int, number: int = 0) -> int | None:
        """Place of the ``number``-th occurrence (from 0) of ``token``; None if there are fewer."""
        if number >= self.count(token):
            return None
        place = self._range(token, 0, self.size)[0] + number
        for level in reversed(range(len(self.zeros))):
            bit = token >> (len(self.zeros) - 1 - level) & 1
            place = self._select(level, bit, place - self.zeros[level] * bit)
        return place


class WordTokens:
    """Ids of whole texts, from a tokenizer that lowers the case and never joins words across white space."""

    def __init__(self, tokenizer: str):
        from tokenizers import Tokenizer
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(tokenizer)
        self.tokenizer.encode_special_tokens = True  # a word may look like a special token in lower case only
        self.special = [x.content for x in self.tokenizer.get_added_tokens_decoder().values()]
        self.levels = max(1, (self.tokenizer.get_vocab_size() - 1).bit_length())
        self.type = np.dtype("<u2" if self.levels <= 16 else "<u4")
        self.known = Memory(self._learn, MEMORY)

    def _learn(self, words: list[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast(words, add_special_tokens=False)
        return [array(self.type.char, x.ids).tobytes() for x in found]

    def _words(self, text: str) -> list[str]:
        """Words told apart as little as the tokenizer does, which lowers the case and takes a comma or
        full stop after a letter for a word of its own."""
        text = text.replace("\n", " ")
        small = text.lower()
        # Σ and İ depend on their neighbours in lower case.  The tokenizer composes characters before it
        # lowers the case, so the order only is free where there is nothing to compose.
        if "Σ" not in text and "İ" not in text and is_normalized("NFC", text) and is_normalized("NFC", small):
            text = small
            if not _SIGNS.search(text):
                text = text.replace(", ", " , ").replace(". ", " . ")
        return text.split(" ")

    def encode_all(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text.  A text that holds a special token is encoded whole."""
        whole = [i for i, text in enumerate(texts) if any(x in text for x in self.special)]
        words = [[] if i in whole else self._words(text) for i, text in enumerate(texts)]
        known = self.known.of(chain.from_iterable(words))
        out = [np.frombuffer(b"".join(map(known.__getitem__, x)), self.type) for x in words]
        self.tokenizer.encode_special_tokens = False
        for i in whole:
            out[i] = np.array(self.tokenizer.encode(texts[i], add_special_tokens=False).ids, self.type)
        self.tokenizer.encode_special_tokens = True
        return out


@lru_cache(maxsize=1)
def _loaded(tokenizer: str) -> WordTokens:
    return WordTokens(tokenizer)


def write_tokens(docs: DataFrame, tokenizer_file: str, end_id: int, path: str,
                 id_col: str = "doc_id", text_col: str = "text") -> None:
    """Write the ids of all documents in ascending order of their id, one shard per file.

    ``end_id`` follows every document; null and empty texts consist of it alone.  Repeated
    rows are written again, rows without an id come first.  Other columns are not read.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())
    schema = pa.schema([("part", pa.int32()), ("number", pa.int32()), ("ids", pa.list_(pa.int64())),
                        ("lengths", pa.list_(pa.int64())), ("matrix", pa.binary())])

    def shards(batches):
        tokens, part, number = _loaded(shared.value), TaskContext.get().partitionId(), 0
        ids, pieces, size = [], [], 0

        def closed():
            data = WaveletMatrix.build(np.concatenate(pieces), tokens.levels).to_bytes()
            return pa.RecordBatch.from_arrays(
                [pa.array([x], t) for x, t in zip([part, number, ids, list(map(len, pieces)), data], schema.types)],
                schema=schema)
        for batch in batches:
            for at in range(0, len(batch), BLOCK):
                docs, texts = (x.to_pylist() for x in batch.slice(at, BLOCK).columns)
                for doc, found in zip(docs, tokens.encode_all([x or "" for x in texts])):
                    ids.append(doc)
                    pieces.append(np.append(found, tokens.type.type(end_id)))
                    size += len(pieces[-1])
                    if size >= SHARD_IDS:
                        yield closed()
                        ids, pieces, size, number = [], [], 0, number + 1
        if ids:
            yield closed()

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    (rows.repartitionByRange("id").sortWithinPartitions("id")
     .mapInArrow(shards, "part int, number int, ids array<long>, lengths array<long>, matrix binary")
     .write.option("maxRecordsPerFile", 1).option("compression", "none").parquet(path))


def read_tokens(shards: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """(id, ``start``, ``n_tokens``, ``ids_crc32``) of every document, from the files alone."""
    schema = pa.schema([("part", pa.int32()), ("number", pa.int32()), (id_col, pa.int64()), ("inside", pa.int64()),
                        ("n_tokens", pa.int64()), ("ids_crc32", pa.int64())])

    def documents(batches):
        for batch in batches:
            for shard in batch.to_pylist():
                ids = WaveletMatrix.from_bytes(shard["matrix"]).to_ids().astype("<u4", copy=False)
                ends = np.cumsum(shard["lengths"])
                starts = ends - shard["lengths"]
                sums = [zlib.crc32(ids[a:b]) for a, b in zip(starts, ends)]
                same = [np.full(len(ends), shard[x]) for x in ("part", "number")]
                yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(
                    [*same, shard["ids"], starts, shard["lengths"], sums], schema.types)], schema=schema)

    # Ids before a shard: those of earlier partitions, then those of earlier shards in its own.
    sizes = shards.select("part", "number", F.aggregate("lengths", F.lit(0).cast("long"), lambda a, x: a + x).alias("size"))
    earlier = Window.rowsBetween(Window.unboundedPreceding, -1)
    parts = sizes.groupBy("part").agg(F.sum("size").alias("size")).select(
        "part", F.coalesce(F.sum("size").over(earlier.orderBy("part")), F.lit(0)).alias("base"))
    starts = sizes.join(parts, "part").select("part", "number", (F.col("base") + F.coalesce(
        F.sum("size").over(earlier.partitionBy("part").orderBy("number")), F.lit(0))).alias("before"))
    rows = shards.mapInArrow(documents, f"part int, number int, `{id_col}` long, inside long, n_tokens long, ids_crc32 long")
    return rows.join(starts, ["part", "number"]).select(
        id_col, (F.col("before") + F.col("inside")).alias("start"), "n_tokens", "ids_crc32")


def occurrences(shards: DataFrame, token: int, id_col: str = "doc_id") -> DataFrame:
    """(id, ``place``) of every occurrence of a token id, its place counted from the document's start.

    Each file is searched through its directory; only blocks on the way to an occurrence are unpacked.
    """
    schema = pa.schema([(id_col, pa.int64()), ("place", pa.int64())])

    def found(batches):
        for batch in batches:
            for shard in batch.to_pylist():
                matrix, ends = WaveletMatrix.from_bytes(shard["matrix"]), np.cumsum(shard["lengths"])
                places = np.array([matrix.find(token, x) for x in range(matrix.count(token))], np.int64)
                docs = np.searchsorted(ends, places, "right")
                ids = [shard["ids"][x] for x in docs]
                starts = (ends - shard["lengths"])[docs]
                yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(places - starts)], schema=schema)
    return shards.select("ids", "lengths", "matrix").mapInArrow(found, f"`{id_col}` long, place long")


def token_index(docs: DataFrame, tokenizer_file: str, end_id: int, id_col: str = "doc_id",
                text_col: str = "text") -> DataFrame:
    """Write the token files of ``docs`` to a new shared folder and read them back."""
    path = work_folder(docs.sparkSession)
    write_tokens(docs, tokenizer_file, end_id, path, id_col, text_col)
    return read_tokens(docs.sparkSession.read.parquet(path), id_col)
