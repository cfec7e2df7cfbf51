"""The document pipeline on a small folder, and models against brute force and held-out documents.

All texts are made up for the tests.
"""

import collections
import os

import numpy as np
from pyspark.sql import functions as F

import corpus_pipeline
from simlake.llm import language, pieces, quality, queries

WORDS = "river stone garden window letter morning bridge winter market voice paper music silver forest harbour story".split()


def _text(number, size=40):
    return " ".join(np.random.default_rng(number).choice(WORDS, size)) + f" number {number}"


def test_pipeline_on_odd_rows(spark, scratch):
    item = "How many silver letters does the old keeper of the harbour find under the bridge on a winter morning?"
    texts = {i: _text(i) for i in range(40)} | {40: _text(3), 41: _text(4).replace(" ", "  "), 42: f"{_text(42)} {item} {_text(43)}",
                                                 43: None, 44: "", 45: _text(45, 20_000)}
    rows = [(i, text, "en", None, None if text is None else len(text)) for i, text in texts.items()]
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    spark.createDataFrame([*rows, rows[7]], schema).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(i, 1, 0) for i in range(30)], "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    spark.createDataFrame([(1, item), (2, None)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    kept = corpus_pipeline.run(spark, scratch)
    assert kept.columns == ["doc_id", "text", "lang", "source", "n_chars", "ids"]
    found = {row.doc_id: row for row in kept.collect()}
    # The copies 40 and 41, the benchmark item in 42, and the second of two empty texts go.
    assert sorted(found) == [*range(40), 43, 45] and kept.where("doc_id = 7").count() == 1
    own = pieces.Transducer(pieces.read_model())
    assert all(row.ids == np.frombuffer(own.encode(row.text), "<i4").tolist() for row in found.values())


def test_pipeline_on_empty_tables(spark, scratch):
    for name, schema in (("documents", "doc_id long, text string, lang string, source string, n_chars long"),
                         ("labels", "doc_id long, quality int, toxic int"), ("benchmark", "item_id long, text string")):
        spark.createDataFrame([], schema).write.parquet(f"{scratch}/{name}.parquet")
    assert corpus_pipeline.run(spark, scratch).count() == 0


def test_importance_matches_brute_force(spark):
    texts = [_text(i, 60) for i in range(12)] + ["BUY BUY BUY NOW!!! " * 12] * 4 + [None, "", "x"]
    good = [i < 10 for i in range(len(texts))]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(x)) for i, x in enumerate(good)], "doc_id long, quality int")

    def events(text):
        data, words = (text or "").encode(), (text or "").split()
        return [int.from_bytes(data[i:i + 4], "little") * 2654435761 % (1 << 32) >> 16 for i in range(len(data) - 3)], [
            a == b for a, b in zip(words, words[1:])]
    logs = []
    for kind, size in ((0, 1 << 16), (1, 2)):
        raw = collections.Counter(x for text in texts for x in events(text)[kind])
        target = collections.Counter(x for text, fine in zip(texts, good) if fine for x in events(text)[kind])
        logs.append(lambda x, r=raw, t=target, n=size: round(1000 * (
            np.log((t[x] + 1) / (t.total() + n)) - np.log((r[x] + 1) / (r.total() + n)))))
    want = {i: sum(log(x) for log, part in zip(logs, events(text)) for x in part) * 200 // max(200, len(text or ""))
            for i, text in enumerate(texts)}
    got = {row.doc_id: round(row.log_importance * 1000) for row in quality.drawn(docs, labels, share=1.0).collect()}
    assert got == want


def test_languages_of_held_out_documents(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    known = spark.read.parquet(f"{folder}/documents.parquet").where("lang is not null").select("doc_id", "lang")
    right = queries.languages(spark, folder).where("held_out and lang_pred <> 'und'").join(known, "doc_id").agg(
        F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert right > 0.95


def test_language_samples_of_a_repeated_document(spark):
    rows = spark.createDataFrame([(1, "one text", "en")] * 500 + [(2, "ein Text", "de")], "doc_id long, text string, lang string")
    assert language.dictionaries(rows, documents=3) == {"de": b"ein text", "en": b"one text one text one text"}
