"""URL filter by association rules.

Frequent combinations of URL words that go with unwanted pages are mined from labelled URLs.
Rules of enough support and confidence are filed under their rarest word, and a URL is
blocked if it holds all words of a rule.  Fixed rules for hosts and paths come first.
Everything is built from DataFrame functions and Spark's FP-growth.
"""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from simlake.llm.staging import stage

# A rule rests on this many labelled pages, however many there are.
MIN_PAGES = 20
MIN_CONFIDENCE = 0.8
ALLOW, BLOCK = "allow", "block"
UNWANTED = "label:unwanted"

_CAPITALS, _SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_of(url: Column) -> Column:
    """The part after the first ``://``, A-Z in lower case; empty without one."""
    return F.translate(F.coalesce(F.regexp_extract(url, "(?s)^.*?://([^/?#]*)", 1), F.lit("")), _CAPITALS, _SMALL)


def path_of(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``."""
    return F.coalesce(F.regexp_extract(url, "(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def words_of(url: Column) -> Column:
    """Distinct words of the host and of the path; numbers carry no meaning and are left out."""
    def words(part: Column, kind: str) -> Column:
        plain = F.filter(F.split(F.lower(part), "[^\\p{L}\\p{N}]+"), lambda w: w.rlike("[^0-9]"))
        return F.transform(plain, lambda w: F.concat(F.lit(kind), w))
    return F.array_distinct(F.concat(words(host_of(url), "host:"), words(path_of(url), "path:")))


def mined_rules(labelled: DataFrame, url_col: str = "url", unwanted_col: str = "unwanted") -> DataFrame:
    """Rules (``items``, ``confidence``, ``support``) for unwanted pages.

    Words that occur on exactly the same labelled pages are one item, so that copies of a long URL
    don't give a rule for each combination of its words.  An item is the list of its words, and a
    rule fits a URL that holds a word of each of its items.  A rule is left out if a part of it is a
    rule too.  Null URLs count as having no words; without labelled rows there are no rules.
    """
    pages = stage(labelled.where(F.col(unwanted_col).isNotNull()).select(
        F.monotonically_increasing_id().alias("page"), F.col(unwanted_col).alias("unwanted"),
        words_of(F.col(url_col)).alias("words")))
    count = pages.count()
    # The pages of a word are told by their number and two sums of hashes.
    place = [F.sum(F.xxhash64("page", F.lit(seed)).cast("decimal(38,0)")).alias(f"sum{seed}") for seed in (0, 1)]
    words = pages.select("page", F.explode("words").alias("word")).groupBy("word").agg(F.count("*").alias("pages"), *place)
    groups = stage(words.where(F.col("pages") >= MIN_PAGES).groupBy("pages", "sum0", "sum1").agg(
        F.array_sort(F.collect_set("word")).alias("item")))
    heads = groups.select(F.col("item")[0].alias("head"))
    held = (pages.select("page", F.explode("words").alias("head")).join(heads, "head")
            .groupBy("page").agg(F.collect_set("head").alias("heads")))
    none = F.array().cast("array<string>")
    baskets = pages.join(held, "page", "left").select(F.concat(
        F.coalesce("heads", none), F.when(F.col("unwanted"), F.array(F.lit(UNWANTED))).otherwise(none)).alias("items"))
    support = min(1.0, (MIN_PAGES - 0.5) / max(1, count))  # rounded up to whole pages
    model = FPGrowth(itemsCol="items", minSupport=support, minConfidence=MIN_CONFIDENCE).fit(baskets)
    rules = (model.associationRules.where(F.col("consequent")[0] == UNWANTED)
             .select(F.array_sort("antecedent").alias("words"), "confidence", "support"))
    part = rules.select(F.col("words").alias("part"), F.element_at("words", 1).alias("first"))
    wider = rules.select("words", F.explode("words").alias("first")).join(part, "first").where(
        (F.size("part") < F.size("words")) & (F.size(F.array_except("part", "words")) == 0))
    least = rules.join(wider.select("words").distinct(), "words", "left_anti")
    return (least.withColumn("head", F.explode("words")).join(groups.withColumn("head", F.col("item")[0]), "head")
            .groupBy("words", "confidence", "support").agg(F.array_sort(F.collect_list("item")).alias("items"))
            .select("items", "confidence", "support"))


def fixed_rule(host: Column, path: Column, rules: list[tuple[str, str]]) -> tuple[Column, Column]:
    """The longest rule that fits and its verdict, both null if none does.

    A rule is (verdict, "host/path"); it fits its host and all subdomains where the path
    starts with the rule's.
    """
    name, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for decision, rule in sorted(rules, key=lambda x: len(x[1])):
        site, slash, start = rule.partition("/")
        fits = ((host == site) | host.endswith("." + site)) & path.startswith(slash + start)
        name, verdict = F.when(fits, F.lit(rule)).otherwise(name), F.when(fits, F.lit(decision)).otherwise(verdict)
    return name, verdict


def judged(pages: DataFrame, mined: DataFrame, fixed: list[tuple[str, str]], id_col: str = "page_id",
           url_col: str = "url") -> DataFrame:
    """(id, ``host``, ``path``, ``rule``, ``verdict``, ``matched``) for every row of ``pages``.

    ``rule`` is the fixed rule that decides, else null; then mined rules block, and what no
    rule blocks is allowed.  ``matched`` holds the first word
    of each item of one mined rule that fits.  Null URLs have an
    empty host and path and are allowed.  Repeated rows are judged alike.
    """
    urls = pages.select(F.col(id_col).alias("id"), host_of(F.col(url_col)).alias("host"),
                        path_of(F.col(url_col)).alias("path"), words_of(F.col(url_col)).alias("words"))
    held = urls.select(F.array_sort("words").alias("words")).distinct()
    # Items are told by their first word from here on.
    rules = mined.select(F.transform("items", lambda item: item[0]).alias("needed"))
    heads = mined.select(F.explode("items").alias("item")).distinct().select(
        F.col("item")[0].alias("head"), F.explode("item").alias("word"))
    items = held.select("words", F.explode("words").alias("word")).join(heads, "word").groupBy("words").agg(
        F.collect_set("head").alias("items"))
    uses = items.select(F.explode("items").alias("head")).groupBy("head").agg(F.count("*").alias("uses"))
    rarest = (rules.select("needed", F.explode("needed").alias("head")).join(uses, "head")
              .groupBy("needed").agg(F.min_by("head", F.struct("uses", "head")).alias("head")))
    matches = (items.select("words", "items", F.explode("items").alias("head")).join(rarest, "head")
               .where(F.size(F.array_except("needed", "items")) == 0)
               .groupBy("words").agg(F.min("needed").alias("matched")))
    name, verdict = fixed_rule(F.col("host"), F.col("path"), fixed)
    return (urls.withColumn("words", F.array_sort("words")).join(matches, "words", "left")
            .select(F.col("id").alias(id_col), "host", "path", name.alias("rule"),
                    F.coalesce(verdict, F.when(F.col("matched").isNotNull(), BLOCK).otherwise(ALLOW)).alias("verdict"),
                    "matched"))
