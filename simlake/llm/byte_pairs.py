"""Byte-pair encoding and decoding by tree concatenation, for texts of any length.

Byte-level tokenizers split a text into words and merge byte pairs inside each word.  A word may
be as long as the text, where nothing splits it.  Such a word is cut into short leaves, which are
encoded together; neighbours are then joined pair by pair, up to the whole word.  At each join a
window of tokens from both sides is encoded anew, and grows until its first and its last token
are the ones that stood there before.

This is exact: a sequence of tokens is the encoding of its text if every two neighbours are the
encoding of theirs, and after such a join every two neighbours come from one encoding.
"""

from __future__ import annotations

import json
import re
from array import array
from collections.abc import Callable, Iterable
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# Bytes of a leaf; longer words are encoded by joining leaves.
LEAF = 16
# Characters of text whose ids a task remembers, and texts that are encoded together.
MEMORY, BLOCK = 5_000_000, 500
# White space and text before a word never change how the text from its space on is split.
WORD_START = re.compile(r"(?<=[^ ▁])(?= [^\s▁])")


def _byte_names() -> dict[int, str]:
    """The visible character that stands for each byte in a byte-level vocabulary."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in shown]
    return {b: chr(b) for b in shown} | {b: chr(256 + i) for i, b in enumerate(hidden)}


class Memory:
    """Results for pieces of text met before, forgotten all at once when there are too many."""

    def __init__(self, work: Callable[[list[str]], list], limit: int = MEMORY):
        self.work, self.limit, self.known, self.size = work, limit, {}, 0

    def of(self, pieces: Iterable[str]) -> dict:
        """A dictionary that holds the results of these pieces, and perhaps of others."""
        pieces = set(pieces)
        if self.size > self.limit:
            self.known, self.size = {}, 0
        new = [x for x in pieces if x not in self.known]
        self.known.update(zip(new, self.work(new)))
        self.size += sum(map(len, new))
        return self.known


class BytePairs:
    """A byte-level tokenizer, from the text of its JSON file.

    Special tokens inside a text get their own id, or are plain text with ``plain_specials``.
    """

    def __init__(self, tokenizer: str, plain_specials: bool = False):
        from tokenizers import Tokenizer
        parts = json.loads(tokenizer)
        split, model = parts["pre_tokenizer"] or {}, parts["model"]
        if (parts["normalizer"] or split.get("type") != "ByteLevel" or split["add_prefix_space"]
                or not split.get("use_regex", True) or model["type"] != "BPE" or model.get("dropout")):
            raise ValueError("only byte-level byte-pair tokenizers without normaliser and prefix are supported")
        full = Tokenizer.from_str(tokenizer)
        full.encode_special_tokens = True
        self.leaves = full
        self.split = full.pre_tokenizer.pre_tokenize_str
        self.pairs = Tokenizer(full.model)  # merges only: takes a word as it is
        added = full.get_added_tokens_decoder()
        if any(x.lstrip or x.rstrip or x.single_word for x in added.values()):
            raise ValueError("added tokens that reach beyond their own text are not supported")
        self.added = {} if plain_specials else {x.content: i for i, x in added.items()}
        self.special = re.compile("(" + "|".join(
            re.escape(x) for x in sorted(self.added, key=len, reverse=True)) + ")") if self.added else None
        self.names = {i: name for name, i in full.get_vocab().items()}
        codes = {name: byte for byte, name in _byte_names().items()}
        self.output = {i: x.content.encode() if (x := added.get(i)) else bytes(map(codes.__getitem__, name))
                       for i, name in self.names.items()}
        self.known = Memory(self._learn)

    def _merged(self, words: list[str]) -> list[list[int]]:
        return [x.ids for x in self.pairs.encode_batch_fast(words, add_special_tokens=False)]

    def _joined(self, parts: list[list[int]]) -> list[list[int]]:
        """Neighbours of ``parts`` joined two by two; an odd last one stays."""
        out: list = [None] * (len(parts) // 2)
        waiting, size = list(range(len(out))), 1
        while waiting:
            windows = [parts[2 * i][-size:] + parts[2 * i + 1][:size] for i in waiting]
            again = []
            for i, window, new in zip(waiting, windows, self._merged(
                    ["".join(map(self.names.__getitem__, x)) for x in windows])):
                left, right = parts[2 * i], parts[2 * i + 1]
                # A side that lies wholly in the window has no neighbour to agree with.
                if (size >= len(left) or new[0] == window[0]) and (size >= len(right) or new[-1] == window[-1]):
                    out[i] = left[:-size] + new + right[size:]
                else:
                    again.append(i)
            waiting, size = again, 2 * size
        return out + parts[2 * len(out):]

    def encode_words(self, words: list[str]) -> list[list[int]]:
        """Ids of unsplit words, given with one character for each byte."""
        ids = self._merged([x if len(x) <= LEAF else "" for x in words])
        for i, word in enumerate(words):
            if len(word) > LEAF:
                parts = self._merged([word[at:at + LEAF] for at in range(0, len(word), LEAF)])
                while len(parts) > 1:
                    parts = self._joined(parts)
                ids[i] = parts[0]
        return ids

    def encode_pieces(self, pieces: list[str]) -> list[list[int]]:
        """Ids of pieces of text between word starts."""
        # No word of a short piece exceeds a leaf.
        long = [x for x in pieces if len(x) > LEAF or len(x.encode()) > LEAF]
        words = [[name for name, _ in self.split(x)] for x in long]
        ids = iter(self.encode_words(list(chain.from_iterable(words))))
        found = {x: list(chain.from_iterable(next(ids) for _ in y)) for x, y in zip(long, words)}
        short = [x for x in pieces if x not in found]
        found.update((x, y.ids) for x, y in zip(short, self.leaves.encode_batch_fast(short, add_special_tokens=False)))
        return [found[x] for x in pieces]

    def encode_all(self, texts: list[str | None]) -> list[np.ndarray]:
        """The ids of each text; none for a null or empty one."""
        parts = [self.special.split(x or "") if self.special else [x or ""] for x in texts]
        pieces = [[[x] if x in self.added else WORD_START.split(x) for x in y if x] for y in parts]
        known = self.known.of(chain.from_iterable(chain.from_iterable(pieces)))
        return [np.frombuffer(b"".join(map(known.__getitem__, chain.from_iterable(x))), np.int32) for x in pieces]

    def _learn(self, pieces: list[str]) -> list[bytes]:
        plain = iter(self.encode_pieces([x for x in pieces if x not in self.added]))
        return [array("i", [self.added[x]] if x in self.added else next(plain)).tobytes() for x in pieces]

    def decode(self, ids: np.ndarray) -> str:
        """The text of the ids, special tokens included; bytes that are no UTF-8 become replacement characters."""
        return b"".join(map(self.output.__getitem__, ids.tolist())).decode("utf-8", "replace")


@lru_cache(maxsize=2)
def loaded(tokenizer: str, plain_specials: bool = False) -> BytePairs:
    """The tokenizer, built once in each worker."""
    return BytePairs(tokenizer, plain_specials)


def coded(spark: SparkSession, text: Column, tokenizer_file: str) -> Column:
    """A struct of the ``ids`` of each text and the text ``decoded`` from them.

    Null and empty texts have no ids and decode to the empty text.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        shared = spark.sparkContext.broadcast(file.read())

    @F.arrow_udf("struct<ids: array<int>, decoded: string>")
    def run(texts: pa.Array) -> pa.Array:
        tokenizer = loaded(shared.value)
        texts = texts.to_pylist()
        ids = [x for at in range(0, len(texts), BLOCK) for x in tokenizer.encode_all(texts[at:at + BLOCK])]
        ends = np.cumsum([0, *map(len, ids)]).astype(np.int32)
        lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([np.empty(0, np.int32), *ids])))
        return pa.StructArray.from_arrays([lists, pa.array(map(tokenizer.decode, ids), pa.string())],
                                          ["ids", "decoded"])
    return run(text)
