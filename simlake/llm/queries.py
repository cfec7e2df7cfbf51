"""Each operator applied to the delivered tables: functions of a session and the tables' folder."""

from __future__ import annotations

import os
import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from simlake.llm import (alignment, byte_pairs, centroids, contamination, exact_dedup, html_text, language, pieces,
                         pseudonyms, quality, simhash, token_files, url_filter)

# Session setting that holds the secret key of the pseudonyms.
KEY_CONF = "simlake.pseudonym.key"
# Hosts and paths whose verdict is fixed.
URL_RULES = [("allow", "com/"), ("block", "example.com/en/"), ("allow", "www.example.com/en/"),
             ("block", "net/es/"), ("block", "net/fr/")]


def _table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def exact_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """For every document, the one of equal text that stays and the size of the group."""
    return exact_dedup.exact_duplicates(_table(spark, sf_dir, "documents"))


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """For every document its SimHash fingerprint and the component of near-duplicates."""
    return simhash.near_duplicates(_table(spark, sf_dir, "documents"), shingle=3, radius=2)


def quality_sample(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The documents that importance resampling towards good text keeps, with their log importance."""
    return quality.drawn(_table(spark, sf_dir, "documents"), _table(spark, sf_dir, "labels"))


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, possibly with other numbers and names."""
    return contamination.contaminated(_table(spark, sf_dir, "documents"), _table(spark, sf_dir, "benchmark"))


def piece_ids(spark: SparkSession, sf_dir: str) -> DataFrame:
    """SentencePiece ids of every document, their number, and whether they decode to the text."""
    docs = _table(spark, sf_dir, "documents")
    coded = docs.select("doc_id", pieces.encoded(spark, F.col("text"), pieces.read_model()).alias("coded"))
    return coded.select("doc_id", "coded.ids", F.size("coded.ids").alias("n_ids"), "coded.restored")


def private_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document with its personal data under pseudonyms, and how many values were replaced.

    Runs that shall give equal pseudonyms need the same key in ``simlake.pseudonym.key``;
    without it each call makes a new one.
    """
    key = spark.conf.get(KEY_CONF, None) or secrets.token_hex(16)
    docs = _table(spark, sf_dir, "documents")
    done = docs.select("doc_id", pseudonyms.pseudonymised(F.col("text"), key.encode()).alias("done"))
    return done.select("doc_id", "done.text", "done.replaced")


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The main text of every page and its length."""
    pages = _table(spark, sf_dir, "pages")
    return (pages.select("page_id", "url", html_text.extracted(F.col("html")).alias("text"))
            .withColumn("n_chars", F.length("text").cast("long")))


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Whether each page's URL is allowed or blocked, and the fixed rule that decides it.

    The number that ends a page's path is that of the document taken from the page, so the
    document's labels are the page's: low quality or toxic text is unwanted.
    """
    pages = _table(spark, sf_dir, "pages")
    labels = _table(spark, sf_dir, "labels").select("doc_id", (
        (F.coalesce("quality", F.lit(1)) == 0) | (F.coalesce("toxic", F.lit(0)) == 1)).alias("unwanted"))
    number = F.regexp_extract(url_filter.path_of(F.col("url")), "/([0-9]{1,18})(?:[.][a-z]+)?/?$", 1)
    labelled = pages.select("url", F.when(number != "", number).cast("long").alias("doc_id")).join(labels, "doc_id")
    return url_filter.judged(pages, url_filter.mined_rules(labelled), URL_RULES)


def token_checksums(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Place, number and checksum of every document's token ids, read back from the token files."""
    return token_files.token_index(_table(spark, sf_dir, "documents"), _tokenizer("word_bpe_49k.json"), end_id=1)


def languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The predicted language of every document; a fifth of them is held out from learning."""
    docs = _table(spark, sf_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    samples = language.dictionaries(docs.where(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), language.predicted(F.col("text"), samples).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score", "found.rejected")


def embedding_clusters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The cluster of every embedding of 64 components, its distance, and the centroid's checksum."""
    vectors = centroids.lattice_vectors(_table(spark, sf_dir, "embeddings"), dimensions=64, scale=1024)
    # A fixed shuffle of the ids picks the first centroids.
    found = centroids.clustered(vectors, k=8, rounds=10, order=lambda vec_id: F.sha2(
        F.concat(F.lit("3:"), F.coalesce(vec_id.cast("string"), F.lit(""))), 256))
    return found.select("vec_id", "cluster", "distance", "cluster_inertia", "inertia",
                        F.sha2(F.array_join("centroid", ","), 256).alias("centroid_sha256"))


def token_links(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How the tokens of two tokenizers align in every document, and how well the corpus supports the links."""
    rows = alignment.aligned(_table(spark, sf_dir, "documents"), _tokenizer("byte_bpe_50k.json"),
                             _tokenizer("piece_bpe_32k.model"))
    digest = F.when(F.col("groups") != "", F.sha2("groups", 256)).otherwise("")
    rows = alignment.with_support(rows.withColumn("groups_sha256", digest).drop("groups"))
    return rows.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def byte_pair_ids(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Number and checksum of every document's byte-pair ids, and the checksum of the text they decode to."""
    coded = byte_pairs.coded(spark, F.col("text"), _tokenizer("byte_bpe_50k.json"))
    rows = _table(spark, sf_dir, "documents").select("doc_id", coded.alias("coded"))
    return rows.select("doc_id", F.size("coded.ids").cast("long").alias("n_tokens"),
                       F.sha2(F.array_join("coded.ids", ","), 256).alias("ids_sha256"),
                       F.sha2("coded.decoded", 256).alias("decoded_sha256"))
