"""Benchmark decontamination that also finds questions asked with other numbers or names.

Texts are reduced to templates: numbers, units after them and names become typed
placeholders.  Windows of template words are matched by their hash, and so are windows of the
plain words in lower case, which find copies in other letter case.  Where a document holds
enough windows of a benchmark item, the values behind the placeholders are compared: in windows
that don't match word for word, each value of the item must stand for one value of the document.
Everything is built from DataFrame functions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from simlake.llm.staging import stage

WINDOW = 5
COVERAGE = 0.8
# The two kinds of windows, hashed apart.
TEMPLATE, WORDS = 0, 1
# Benchmark windows that are sent to every task (16 bytes each); more are joined by shuffling.
MAX_BROADCAST = 1_000_000
UNITS = ("mm|cm|m|km|in|ft|yd|mi|miles?|met(?:er|re)s?|feet|inch(?:es)?|mg|g|kg|grams?|kilograms?|tons?|lbs?|"
         "pounds?|ounces?|ml|l|lit(?:er|re)s?|gallons?|ms|s|min|h|seconds?|minutes?|hours?|days?|weeks?|"
         "months?|years?|percent|dollars?|euros?|cents?|degrees?")


def _plain(text: Column) -> Column:
    """The words of a text, single-spaced: letters and digits only, numbers without separators."""
    joined = F.regexp_replace(F.coalesce(text, F.lit("")), "(?<=[0-9])[.,](?=[0-9])", "")
    return F.trim(F.regexp_replace(joined, "[^\\p{L}\\p{M}\\p{N}]+", " "))


def _template(plain: Column) -> Column:
    """``plain`` with placeholders, word for word: 0 a number, 1 a unit, 2 a name.

    Any word of a capital and small letters counts as a name, since a sentence may begin with
    one; both sides are treated alike.
    """
    out = F.regexp_replace(plain, "(?<![^ ])[^ 0-9]*[0-9][^ ]*", "0")
    out = F.regexp_replace(out, f"(?<![^ ])0 (?:{UNITS})(?![^ ])", "0 1")
    return F.lower(F.regexp_replace(out, "(?<![^ ])\\p{Lu}\\p{Ll}[^ ]*", "2"))


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once per row, not at every element of an inner loop."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _windows(words: Column, seed: int) -> Column:
    """Hashes of all windows in order; null for a text of fewer words."""
    def hashes(words: Column) -> Column:
        last = F.size(words) - WINDOW + 1
        return F.when(last > 0, F.transform(F.sequence(F.lit(1), F.greatest(last, F.lit(1))),
                                            lambda i: F.xxhash64(F.slice(words, i, WINDOW), F.lit(seed))))
    return _once(F.split(words, " "), hashes)


def _both_windows(plain: Column) -> Column:
    """Per place, the hashes of the window of template words and of that of plain words in lower case."""
    return F.arrays_zip(_windows(_template(plain), TEMPLATE).alias("template"), _windows(F.lower(plain), WORDS).alias("words"))


def _blank_windows() -> Column:
    """Hashes of the windows that hold placeholders only: 3^WINDOW constants."""
    rows = [[]]
    for _ in range(WINDOW):
        rows = [[*row, mark] for row in rows for mark in "012"]
    return F.array(*[F.xxhash64(F.array(*map(F.lit, row)), F.lit(TEMPLATE)) for row in rows])


def contaminated(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """(id, item, ``coverage``, ``changed``) for every document that holds a benchmark item.

    ``coverage`` is the share of the item's windows found, 0.8 or more; ``changed`` counts the
    item's numbers, units and names that have another value in the document.  Null and empty
    texts, items of fewer than five words or of placeholders only, and rows without an id give
    no row.  Repeated rows count once.
    """
    items = (benchmark.where(F.col(item_col).isNotNull())
             .select(F.col(item_col).alias("item"), _plain(F.col(item_text_col)).alias("plain")).distinct()
             .withColumn("version", F.xxhash64("plain")))
    blank = items.sparkSession.range(1).select(F.explode(_blank_windows()).alias("hash"))
    places = stage(items.select("item", "version", F.posexplode(_both_windows(F.col("plain"))).alias("place", "both"))
                   .select("item", "version", "place", F.col("both.template").alias("hash"), F.col("both.words").alias("words"))
                   .join(F.broadcast(blank), "hash", "left_anti"))
    sought = places.select("item", "version", "place", F.explode(F.array(
        F.struct("hash", F.lit(False).alias("exact")), F.struct(F.col("words").alias("hash"), F.lit(True).alias("exact")))).alias("one")
    ).select("item", "version", "place", "one.*")
    sizes = places.groupBy("item", "version").agg(F.count("*").alias("windows"))
    small = places.count() <= MAX_BROADCAST
    sent = F.broadcast if small else (lambda table: table)

    texts = docs.where(F.col(id_col).isNotNull()).select(F.col(id_col).alias("id"), _plain(F.col(text_col)).alias("body"))
    windows = texts.select("id", F.posexplode(_both_windows(F.col("body"))).alias("at", "both")).select(
        "id", "at", F.explode(F.array("both.template", "both.words")).alias("hash"))
    hits = stage(windows.join(sent(sought), "hash").select("id", "item", "version", "place", "exact", (F.col("at") - F.col("place")).alias("shift")))
    covered = (hits.groupBy("id", "item", "version").agg(F.count_distinct("place").alias("found"))
               .join(sent(sizes), ["item", "version"]).where(F.col("found") >= COVERAGE * F.col("windows"))
               .select("id", "item", "version", "windows"))

    # Each run of windows at one distance is compared word by word with the item, but for exact windows.
    runs = (hits.join(covered, ["id", "item", "version"])
            .groupBy("id", "item", "version", "shift", "windows")
            .agg(F.collect_set(F.when(F.col("exact"), F.col("place"))).alias("exact"), F.collect_set("place").alias("places"))
            .withColumn("places", F.array_except("places", "exact")))
    asked = items.select("item", "version", F.split(F.lower("plain"), " ").alias("asked"),
                         F.split(_template(F.col("plain")), " ").alias("form"))
    slots = F.filter(F.sequence(F.lit(0), F.size("form") - 1), lambda i: F.element_at("form", i + 1).isin("0", "1", "2")
                     & F.exists("places", lambda p: (p <= i) & (i < p + WINDOW)))
    pairs = _once(F.split(F.lower("body"), " "), lambda words: F.array_distinct(F.transform(slots, lambda i: F.struct(
        F.element_at("asked", i + 1).alias("asked"), F.element_at(words, F.col("shift") + i + 1).alias("given")))))
    matched = (texts.join(runs, "id").join(sent(asked), ["item", "version"])
               .select("id", "item", "version", "windows", "exact", "places", pairs.alias("pairs"))
               .withColumn("places", F.when(F.size("pairs") == F.size(F.array_distinct(F.col("pairs.asked"))),
                                            F.concat("exact", "places")).otherwise(F.col("exact"))))
    differ = F.filter("pairs", lambda p: p["asked"] != p["given"])
    return (matched.where(F.size("places") > 0).groupBy("id", "item", "version", "windows")
            .agg(F.size(F.array_distinct(F.flatten(F.collect_set("places")))).alias("found"),
                 F.min(F.size(F.array_distinct(F.transform(differ, lambda p: p["asked"])))).alias("changed"))
            .where(F.col("found") >= COVERAGE * F.col("windows"))
            .groupBy(F.col("id").alias(id_col), F.col("item").alias(item_col))
            .agg(F.max(F.col("found") / F.col("windows")).alias("coverage"), F.min("changed").alias("changed")))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """``docs`` without the documents that hold a benchmark item; all columns stay."""
    gone = (contaminated(docs, benchmark, id_col, text_col, item_col, item_text_col)
            .select(F.col(id_col).alias("_gone")).distinct())
    return docs.join(gone, docs[id_col] == gone["_gone"], "left_anti")
