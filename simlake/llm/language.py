"""Language identification by compression.

Each language has a raw-content dictionary of sample text.  A text is compressed with every
dictionary, and the language whose dictionary gives the fewest bytes wins.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
import regex
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Bytes of sample text in a dictionary, and the most documents it is taken from.
DICTIONARY_BYTES = 100_000
SAMPLE_DOCUMENTS = 200
# A long text is compressed in pieces of this size: later text would learn from earlier text
# instead of the dictionary otherwise.
PIECE = 2000
# Below this relative margin between the best two languages, the text is compressed once more
# with the strongest search for matches; if the margin stays narrow, the answer is rejected.
MARGIN = 0.02
LEVEL, STRONGEST = 3, 19
UNKNOWN = "und"

_NO_LETTERS = regex.compile(r"\P{L}+")


def words(text: str | None) -> bytes:
    """The text in lower case with its words only: numbers and signs tell nothing of the language."""
    return _NO_LETTERS.sub(" ", text or "").strip().lower().encode("utf-8", "replace")


def dictionaries(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang", order_col: str = "doc_id",
                 documents: int = SAMPLE_DOCUMENTS, characters: int = PIECE) -> dict[str, bytes]:
    """Sample text of every language: the first ``characters`` of at most ``documents`` documents each.

    The documents are those of least hash of ``order_col``.  One scan counts each language's
    documents, a second one draws about three times as many as needed by their hash.
    """
    rows = labelled.select(F.xxhash64(F.col(order_col).cast("string")).alias("hash"), F.col(lang_col).alias("lang"),
                           F.col(text_col).alias("text")).where("lang is not null and length(text) > 0")
    sizes = rows.groupBy("lang").agg(F.approx_count_distinct("hash").alias("n")).collect()
    if not sizes:
        return {}
    reach = F.create_map(*(F.lit(x) for lang, count in sizes
                           for x in (lang, min(2 ** 64 - 1, 3 * documents * 2 ** 64 // count) - 2 ** 63)))
    drawn = (rows.where(F.col("hash") <= reach[F.col("lang")])
             .select("lang", "hash", F.substring("text", 1, characters).alias("text"))
             .withColumn("number", F.row_number().over(Window.partitionBy("lang").orderBy("hash", "text")))
             .where(F.col("number") <= documents).collect())
    parts: dict[str, list[str]] = {lang: [] for lang, _ in sizes}
    for row in sorted(drawn, key=lambda x: x.number):
        parts[row.lang].append(row.text)
    return {lang: words(" ".join(parts[lang]))[:DICTIONARY_BYTES] for lang in sorted(parts)}


def _coder(sample: bytes, level: int) -> Callable[[bytes], bytes]:
    known = zstandard.ZstdCompressionDict(sample, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    known.precompute_compress(level=level)
    return zstandard.ZstdCompressor(level=level, dict_data=known, write_checksum=False, write_content_size=False,
                                    write_dict_id=False).compress


def predicted(text: Column, samples: dict[str, bytes]) -> Column:
    """A struct of ``lang``, ``score`` (0 to 1) and ``rejected`` for each text.

    ``lang`` is ``und`` for a null text, one without letters, or if nothing was learned.  Of
    equally short results the first language in alphabetical order wins.  ``rejected`` marks
    answers whose margin over the second language is narrow.
    """
    names = list(samples)

    @F.pandas_udf("lang string, score double, rejected boolean")
    def run(column: pd.Series) -> pd.DataFrame:
        coders = {level: [_coder(samples[name], level) for name in names] for level in (LEVEL, STRONGEST)}
        out = []
        for text in column:
            data = words(text)
            if not names or not data:
                out.append((UNKNOWN, 0.0, True))
                continue
            pieces = [data[i:i + PIECE] for i in range(0, len(data), PIECE)]
            for level in (LEVEL, STRONGEST):
                sizes = np.array([sum(len(code(x)) for x in pieces) for code in coders[level]], float)
                best = int(sizes.argmin())
                second = np.partition(sizes, 1)[1] if len(sizes) > 1 else np.inf
                narrow = second - sizes[best] < MARGIN * sizes[best]
                if not narrow:
                    break
            score = 1 / np.exp2(np.maximum(sizes[best] - sizes, -60)).sum()
            out.append((names[best], float(score), bool(narrow)))
        return pd.DataFrame(out, columns=["lang", "score", "rejected"])
    return run(text)
