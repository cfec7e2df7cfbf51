"""Byte-pair encoding, token alignment and clustering on small rows built here, against the libraries
and brute force.  All texts are made up for the tests."""

import collections
import itertools
import os
import random

import pytest
from pyspark.sql import functions as F

from simlake.llm import alignment, byte_pairs, centroids

TEXTS = [None, "", " ", "One two\tthree", "One two\tthree", "  \n x\r\n\n y  ", "don't 12,345 <|endoftext|> </s>", "日本 é\n🙂",
         "▁ a", "ab" * 3000, "x" * 257 + " end", "a longer text about nothing at all. " * 300]
ODD = ["a", "ab", "aab-", "  \n", "é日🙂a", " \t\r\n a'sre", "0123 ", "_- ", "▁ a\x1c\x85\u3000\0"]


def tokenizer_file(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, x, "clash") for i, x in enumerate(TEXTS)] + [(3, TEXTS[3], None), (None, "no id", None)]
    return spark.createDataFrame(rows, "doc_id long, text string, pairs string")


@pytest.fixture(scope="module")
def library():
    from tokenizers import Tokenizer
    return Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))


def test_byte_pairs_match_the_library(library):
    with open(tokenizer_file("byte_bpe_50k.json"), encoding="utf-8") as file:
        tokenizer = byte_pairs.BytePairs(file.read())
    rng = random.Random(1)
    texts = [x or "" for x in TEXTS] + ["".join(rng.choices(rng.choice(ODD), k=rng.choice([3, 20, 300]))) for _ in range(2000)]
    texts += ["".join(rng.choices(x, k=5000)) for x in ("ab", "abcdefgh", "=")]
    for text, ids in zip(texts, tokenizer.encode_all(texts)):
        want = library.encode(text, add_special_tokens=False).ids
        assert ids.tolist() == want, repr(text)
        assert tokenizer.decode(ids) == library.decode(want, skip_special_tokens=False)


def test_byte_pair_column(spark, docs, library):
    got = docs.select("text", byte_pairs.coded(spark, F.col("text"), tokenizer_file("byte_bpe_50k.json")).alias("c")).collect()
    for row in got:
        assert row.c.ids == library.encode(row.text or "", add_special_tokens=False).ids and row.c.decoded == (row.text or "")


def brute_alignment(text, library):
    """Token spans of both sides compared pair by pair."""
    import sentencepiece
    b = sentencepiece.SentencePieceProcessor(model_file=tokenizer_file("piece_bpe_32k.model"))
    library.encode_special_tokens = True
    try:
        a_ids = library.encode(" " + text, add_special_tokens=False).ids
        a_bytes = [library.decode([x]).encode() for x in a_ids]  # the texts below are ASCII
    finally:
        library.encode_special_tokens = False
    b_ids = b.encode(text)
    b_bytes = [bytes([int(p[3:5], 16)]) if b.is_byte(x) else p.replace("▁", " ").encode()
               for x in b_ids for p in [b.id_to_piece(x)]]
    spans = [[(end - len(x), end) for x, end in zip(side, itertools.accumulate(map(len, side)))] for side in (a_bytes, b_bytes)]
    links = [(x, y) for x, (s, e) in zip(a_ids, spans[0]) for y, (t, f) in zip(b_ids, spans[1]) if s < f and t < e]
    groups, start = [], 0
    for end in sorted({e for _, e in spans[0]} & {e for _, e in spans[1]}):
        groups.append("|".join(",".join(str(x) for x, (s, e) in zip(ids, side) if start <= s and e <= end)
                               for ids, side in zip((a_ids, b_ids), spans)))
        start = end
    return links, ";".join(groups)


@pytest.mark.parametrize("shared", [1 << 20, 20, 0])
def test_alignment_matches_brute_force(spark, library, monkeypatch, shared):
    monkeypatch.setattr(alignment, "SHARED_PAIRS", shared)
    rng = random.Random(2)
    texts = ["".join(rng.choices(["ab", "Zürich"[0], " ", "\n", "tion", ".", "the ", "<|endoftext|>", "7"], k=rng.choice([1, 9, 40])))
             for _ in range(60)] + ["same text"] * 3
    want = [brute_alignment(x, library) for x in texts]
    held = collections.Counter(pair for links, _ in want for pair in set(links))
    most = collections.Counter()
    for (a, _), count in held.items():
        most[a] = max(most[a], count)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = alignment.with_support(alignment.aligned(docs, tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model")))
    for row in rows.collect():
        links, groups = want[row.doc_id]
        assert (row.groups, row.n_groups, row.n_links) == (groups, groups.count(";") + 1, len(links)), texts[row.doc_id]
        assert row.count_sum == sum(held[x] for x in links)
        assert row.n_best == sum(held[x] == most[x[0]] for x in links)


def test_alignment_of_odd_rows(docs):
    args = tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model")
    rows = alignment.with_support(alignment.aligned(docs, *args)).collect()
    assert len(rows) == docs.count()
    # Null, empty, and a text whose mark the second tokenizer turns into a space.
    assert {r.doc_id for r in rows if r.n_a == 0} == {0, 1, 8}
    assert all((r.n_b, r.n_links, r.n_best, r.count_sum, r.groups) == (0, 0, 0, 0, "") for r in rows if r.n_a == 0)
    assert alignment.with_support(alignment.aligned(docs.limit(0), *args)).count() == 0


def brute_clusters(vectors, k, rounds):
    def assign(places):
        return [min((sum((x - y) ** 2 for x, y in zip(v, c)), i) for i, c in enumerate(places)) for v in vectors]
    places = [list(v) for v in vectors[:k]]
    for _ in range(rounds):
        found = assign(places)
        for i in range(len(places)):
            members = [v for v, (_, c) in zip(vectors, found) if c == i]
            if members:
                places[i] = [sum(x) // len(members) for x in zip(*members)]
    return [(c, d, places[c]) for d, c in assign(places)]


@pytest.mark.parametrize("size", [3, 1 << 26])  # small numbers give many ties, large ones exceed doubles
def test_clusters_match_brute_force(spark, size):
    rng = random.Random(size)
    vectors = [[rng.randint(-size, size) for _ in range(4)] for _ in range(200)]
    vectors += vectors[:20]
    rows = spark.createDataFrame([(i, [x / 8 for x in v], "clash") for i, v in enumerate(vectors)],
                                 "vec_id long, embedding array<double>, cluster string")
    lattice = centroids.lattice_vectors(rows, 4, 8)
    got = sorted(centroids.clustered(lattice, 5, 4, lambda i: i).collect())
    want = brute_clusters(vectors, 5, 4)
    assert [(r.cluster, r.distance, r.centroid) for r in got] == want
    assert {r.inertia for r in got} == {sum(d for _, d, _ in want)}
    assert all(r.cluster_inertia == sum(d for c, d, _ in want if c == r.cluster) for r in got)


def test_vectors_left_out_and_few_vectors(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(1, [0.5, -0.125]), (2, None), (3, []), (4, [1.0]), (5, [1.0, None]), (6, [nan, 1.0]), (7, [1.0, inf]), (1, [0.5, -0.125]),
            (None, [9.0, 9.0])]
    lattice = centroids.lattice_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>"), 2, 10)
    assert sorted(map(tuple, lattice.where("vec_id = 1").collect())) == [(1, [5, -2])] * 2 and lattice.count() == 3
    got = centroids.clustered(lattice, 8, 2, lambda i: i)
    assert sorted((r.distance, r.inertia) for r in got.collect()) == [(0, 0)] * 3
    assert centroids.clustered(lattice.limit(0), 8, 2, lambda i: i).count() == 0
