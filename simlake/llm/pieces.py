"""SentencePiece encoding and decoding with weighted finite-state transducers.

The model compiles into three transducers: the normaliser (characters are rewritten by the
model's rules, spaces become a visible mark, one is put in front), the pieces with their
weights, and the byte fallback for characters that no piece holds.  A text is composed with them, and the path of least weight in the tropical
semiring (minimum, plus) gives the ids.

For a unigram model an arc weighs the negative score of its piece.  For a byte-pair model the
weight depends on the piece before: it is 0 if merging the two pieces' characters by score
gives these same two pieces, and infinite otherwise.  Exactly one path is finite then, and it
is the result of the merges, since a segmentation is the merges' own if every two neighbours are.
"""

from __future__ import annotations

import math
import os
import re
from collections.abc import Callable
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

MARK = "▁"
UNIGRAM, BPE = 1, 2
NORMAL, USER_DEFINED, BYTE = 1, 4, 6
# Words (and pairs of pieces) whose results a task remembers.
MEMORY = 600_000


class Normaliser:
    """The model's rewriting rules as a transducer: the longest rule that fits is applied at each place.

    ``rules`` holds the size of a double array, the array and the rules' results.  A cell of the
    array has its label in the lowest 8 bits, then a mark that a rule ends, and the way to the
    cells that follow it.
    """

    def __init__(self, rules: bytes):
        size = int.from_bytes(rules[:4], "little")
        self.cells = np.frombuffer(rules, "<u4", size // 4, 4).tolist()
        self.results = rules[4 + size:]
        self.known = _Memory(self._start)

    def _start(self, char: str) -> tuple[int, str | None]:
        """Where the rules go on after ``char`` (0: nowhere), and its own result."""
        return self._step(self._next(0), char.encode("utf-8", "replace"))

    def _next(self, at: int) -> int:
        cell = self.cells[at]
        return at ^ (cell >> 10 << ((cell & 1 << 9) >> 6))

    def _step(self, base: int, char: bytes) -> tuple[int, str | None]:
        """Follow the bytes of a character from ``base``."""
        found = None
        for byte in char:
            at = base ^ byte
            if at >= len(self.cells) or self.cells[at] & (1 << 31 | 0xFF) != byte:
                return 0, None
            base, found = self._next(at), None
            if self.cells[at] >> 8 & 1:
                start = self.cells[base] & 0x7FFFFFFF
                found = self.results[start:self.results.index(b"\0", start)].decode()
        return base, found

    def __call__(self, text: str) -> str:
        out, at, size = [], 0, len(text)
        while at < size:
            base, result = self.known[text[at]]
            end, ahead = at + 1, at + 1
            best = text[at] if result is None else result
            while base and ahead < size:
                base, result = self._step(base, text[ahead].encode("utf-8", "replace"))
                ahead += 1
                if result is not None:
                    best, end = result, ahead
            out.append(best)
            at = end
        return "".join(out)


class Transducer:
    """The compiled model: ``encode`` and ``decode`` one text."""

    def __init__(self, model: bytes):
        from sentencepiece import sentencepiece_model_pb2
        proto = sentencepiece_model_pb2.ModelProto.FromString(model)
        rule, kind = proto.normalizer_spec, proto.trainer_spec.model_type
        if not rule.escape_whitespaces or proto.trainer_spec.treat_whitespace_as_suffix:
            raise ValueError("only models that mark white space, in front of words, are supported")
        if kind not in (UNIGRAM, BPE):
            raise ValueError("only unigram and byte-pair models are supported")
        self.rewritten = Normaliser(rule.precompiled_charsmap) if rule.precompiled_charsmap else None
        self.single_spaces = rule.remove_extra_whitespaces
        self.prefix = MARK if rule.add_dummy_prefix else ""
        self.ids = {p.piece: i for i, p in enumerate(proto.pieces) if p.type in (NORMAL, USER_DEFINED)}
        self.scores = [p.score for p in proto.pieces]
        self.bytes = {int(p.piece[3:5], 16): i for i, p in enumerate(proto.pieces) if p.type == BYTE}
        self.unknown = proto.trainer_spec.unk_id
        self.names = [p.piece for p in proto.pieces]
        self.output = [bytes([int(p.piece[3:5], 16)]) if p.type == BYTE
                       else p.piece.replace(MARK, " ").encode() if p.type in (NORMAL, USER_DEFINED) else b""
                       for p in proto.pieces]
        self.alphabet = {c for p in self.ids for c in p}
        # Every beginning of a piece, with the piece's id where it is complete.
        self.arcs = {p[:i]: -1 for p in self.ids for i in range(1, len(p))} | self.ids
        self.bpe = kind == BPE
        # No piece goes on past a mark that follows other characters, so words are independent.
        inner = any(MARK in p.lstrip(MARK) for p in self.ids)
        self.words = re.compile("(?s).+" if inner else f"{MARK}+[^{MARK}]*|[^{MARK}]+")
        self.plain = not inner and "\n" not in self.alphabet
        self.rank = [-x for x in self.scores]
        self.parts: dict[str, tuple[str, str] | None] = {}
        self.weights = _Memory(lambda arc: self.weight(*arc))
        self.known = _Memory(lambda word: np.array(self.shortest_path(word), "<i4").tobytes())

    def halves(self, piece: str) -> tuple[str, str] | None:
        """The two parts whose merge forms the piece last; None for one character, or if merges miss it."""
        if piece not in self.parts:
            parts, last = list(piece), None
            while len(parts) > 1:
                pairs = [(-self.scores[self.ids[a + b]], i) for i, (a, b) in enumerate(zip(parts, parts[1:]))
                         if a + b in self.ids]
                if not pairs:
                    last = None
                    break
                at = min(pairs)[1]  # best score first, leftmost among equals
                last = (parts[at], parts[at + 1])
                parts[at:at + 2] = ["".join(last)]
            self.parts[piece] = last
        return self.parts[piece]

    def apart(self, left: str, right: str) -> bool:
        """Whether merging the characters of both pieces leaves the border between them.

        The merges are undone from the last to the first.  At each moment the two parts that
        touch the border must not have a merge that ranks before the next one of either.
        """
        rank, limit, on_right = self.rank, math.inf, False
        while True:
            joint = self.ids.get(left + right)
            if joint is not None and (rank[joint] < limit or on_right and rank[joint] == limit):
                return False
            a = rank[self.ids[left]] if len(left) > 1 else -math.inf
            b = rank[self.ids[right]] if len(right) > 1 else -math.inf
            if a == b == -math.inf:
                return True
            on_right = b >= a  # of equal merges the left one comes first, so the right one is undone first
            if on_right:
                limit, right = b, self.halves(right)[0]
            else:
                limit, left = a, self.halves(left)[1]

    def weight(self, last: int, piece: int) -> float:
        """Weight of the arc for ``piece`` after ``last`` (-1 at the start and after a fallback)."""
        if not self.bpe:
            return -self.scores[piece]
        name = self.names[piece]
        fits = (len(name) == 1 or self.halves(name) is not None) and (
            last < 0 or self.apart(self.names[last], name))
        return 0.0 if fits else math.inf

    def shortest_path(self, word: str) -> list[int]:
        """Ids along the least-weight path of the word through the composed transducers."""
        size = len(word)
        arcs, weights, alphabet = self.arcs, self.weights, self.alphabet
        cost, back = [0.0] + [math.inf] * size, [(-1, 0)] * (size + 1)
        for i, char in enumerate(word):
            if cost[i] == math.inf:
                continue
            if char not in alphabet:
                if cost[i] < cost[i + 1]:
                    cost[i + 1], back[i + 1] = cost[i], (-1, i)
                continue
            last = back[i][0]
            for j in range(i + 1, size + 1):
                piece = arcs.get(word[i:j])
                if piece is None:
                    break
                if piece >= 0 and (total := cost[i] + weights[last, piece]) < cost[j]:
                    cost[j], back[j] = total, (piece, i)
        out: list[int] = []
        at = size
        while at:
            piece, start = back[at]
            if piece >= 0:
                out.append(piece)
            else:
                raw = word[start:at].encode("utf-8", "replace")
                out.extend(self.bytes.get(x, self.unknown) for x in reversed(raw))
            at = start
        return out[::-1]

    def normalised(self, text: str) -> str:
        """The text after the model's rules, before spaces are marked."""
        if self.rewritten:
            text = self.rewritten(text)
        if self.single_spaces:
            text = re.sub("  +", " ", text.lstrip(" ").rstrip(" " + MARK))
        return text

    def encode(self, text: str | None) -> bytes:
        """The ids of a text as 32-bit integers; none for a null or empty text."""
        text = self.normalised(text or "")
        if not text:
            return b""
        if self.plain and "  " not in text and text[0] != " " and MARK not in text and "\0" not in text:
            cut = (self.prefix + text).replace(" ", "\0" + MARK).replace("\n", "\0\n\0").split("\0")
        else:
            cut = self.words.findall(self.prefix + text.replace(" ", MARK))
        return b"".join(map(self.known.__getitem__, cut))

    def decode(self, ids: np.ndarray) -> bytes:
        """The text of the ids as UTF-8."""
        text = b"".join(map(self.output.__getitem__, ids.tolist()))
        return text[1:] if self.prefix and text.startswith(b" ") else text


class _Memory(dict):
    """Results met before, forgotten all at once when there are too many."""

    def __init__(self, work: Callable):
        super().__init__()
        self.work = work

    def __missing__(self, key):
        if len(self) >= MEMORY:
            self.clear()
        value = self.work(key)
        if len(key) < 100:
            self[key] = value
        return value


@lru_cache(maxsize=2)
def _compiled(model: bytes) -> Transducer:
    return Transducer(model)


def read_model(folder: str | None = None, name: str = "piece_bpe_32k.model") -> bytes:
    """The model file ``name`` of ``folder`` (by default that of the variable TOKENIZER_DIR)."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def encoded(spark: SparkSession, text: Column, model: bytes) -> Column:
    """A struct of ``ids`` and ``restored``, which says whether decoding them gives the text.

    Null and empty texts have no ids and count as restored.  A text that holds the mark
    itself decodes to a space there and is not restored, nor is one that the model's rules change.
    """
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("struct<ids: array<int>, restored: boolean>")
    def run(texts: pa.Array) -> pa.Array:
        transducer = _compiled(shared.value)
        parts, restored = [], []
        for text in texts.to_pylist():
            ids = transducer.encode(text)
            parts.append(ids)
            restored.append(transducer.decode(np.frombuffer(ids, "<i4")) == (text or "").encode("utf-8", "replace"))
        ends = np.cumsum([0] + [len(x) // 4 for x in parts]).astype(np.int32)
        lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(parts), "<i4")))
        return pa.StructArray.from_arrays([lists, pa.array(restored)], ["ids", "restored"])
    return run(text)


def decoded(spark: SparkSession, ids: Column, model: bytes) -> Column:
    """The text of each list of ids; bytes that are no valid UTF-8 become replacement characters."""
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("string")
    def run(lists: pa.Array) -> pa.Array:
        transducer = _compiled(shared.value)
        return pa.array([None if x is None else transducer.decode(np.array(x, int)).decode("utf-8", "replace")
                         for x in lists.to_pylist()], pa.string())
    return run(ids)
