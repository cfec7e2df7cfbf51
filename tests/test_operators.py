"""Operators checked against brute force on small rows built here, including odd rows."""

import datetime as dt
import random

from pyspark.sql import functions as F

from simlake.functions.text import parse_started_at, same_name
from simlake.operators.mutate import delete_where, replace_by_key, update_where, upsert
from simlake.operators.ranking import consecutive_rank
from simlake.plans.export import previous_ids
from simlake.streaming.arrival import greatest_below, previous_smaller


def test_parse_started_at(spark):
    cases = [("2026-12-01 01:02:03", dt.datetime(2026, 12, 1, 1, 2, 3)),
             ("  2026-12-01T01:02:03 ", dt.datetime(2026, 12, 1, 1, 2, 3)),
             ("2026-12-01", dt.datetime(2026, 12, 1)),
             ("\t2026-12-02\n", dt.datetime(2026, 12, 2)),
             ("01/12/2026 08:14", None), ("2026-02-30 10:00:00", None), ("2026-12-01 24:00:00", None),
             ("n/a", None), ("", None), (None, None)]
    df = spark.createDataFrame([(c,) for c, _ in cases], "s string")
    got = [r[0] for r in df.select(parse_started_at("s")).collect()]
    assert got == [e for _, e in cases]


def test_same_name_ignores_case_accents_and_trailing_space(spark):
    df = spark.createDataFrame([("star-A",), ("STÁR-a  ",), (" star-a",), ("stars-a",)], "name string")
    got = [r[0] for r in df.select(same_name("name") == F.lit("Star-a")).collect()]
    assert got == [True, True, False, False]


def test_consecutive_rank_matches_sort(spark):
    rng = random.Random(7)
    ids = rng.sample(range(10**9), 500)
    df = spark.createDataFrame([(i,) for i in ids], "k long").repartition(7)
    got = {r.k: r.rank for r in consecutive_rank(df, ["k"], "rank", 10).collect()}
    assert got == {k: 10 + i + 1 for i, k in enumerate(sorted(ids))}


def test_previous_ids_and_greatest_below(spark):
    rng = random.Random(3)
    ids = sorted(rng.sample(range(1, 5000), 300))
    got = {r.run_id: r.previous_id for r in previous_ids(
        spark.createDataFrame([(i,) for i in ids], "run_id long"), width_bits=3).collect()}
    assert got == {k: (ids[i - 1] if i else None) for i, k in enumerate(ids)}
    known = ids[::3]
    queries = [q for q in range(1, 5000, 37) if q not in known]
    got = {r.run_id: r.prev_key for r in greatest_below(
        spark.createDataFrame([(q,) for q in queries], "run_id long"),
        spark.createDataFrame([(k,) for k in known], "run_id long"), width_bits=4).collect()}
    assert got == {q: max([k for k in known if k < q], default=None) for q in queries}


def test_previous_smaller_matches_brute_force(spark):
    rng = random.Random(11)
    # Close keys, and keys spread over all 64 bits.
    keys = rng.sample(range(1, 10**6), 150) + [rng.getrandbits(64) - 2**63 for _ in range(150)]
    seqs = list(range(1001, 1301))
    rng.shuffle(seqs)
    rows = list(zip(keys, seqs))
    df = spark.createDataFrame(rows, "run_id long, seq long")
    want = {k: max([k2 for k2, s2 in rows if k2 < k and s2 < s], default=None) for k, s in rows}
    assert {r.run_id: r.prev_key for r in previous_smaller(df).collect()} == want
    assert previous_smaller(df.limit(1)).first().prev_key is None
    assert previous_smaller(df.limit(0)).count() == 0


def test_upsert_update_delete_replace(spark):
    target = spark.createDataFrame([(1, "a", 1), (2, "b", 2), (3, None, 3)], "k long, v string, n long")
    source = spark.createDataFrame([(2, "B", 20), (4, "d", 40)], "k long, v string, n long")
    up = {r.k: (r.v, r.n) for r in upsert(target, source, ["k"],
                                         on_update={"n": lambda old, new: old + new}).collect()}
    assert up == {1: ("a", 1), 2: ("b", 22), 3: (None, 3), 4: ("d", 40)}
    upd = {r.k: r.v for r in update_where(target, F.col("v") == "a", {"v": F.lit("z")}).collect()}
    assert upd == {1: "z", 2: "b", 3: None}  # the null condition of key 3 changes nothing
    kept = {r.k for r in delete_where(target, F.col("v") == "b").collect()}
    assert kept == {1, 3}  # unknown condition keeps the row
    gone = {r.k for r in delete_where(target, using=source, keys=["k"]).collect()}
    assert gone == {1, 3}
    rep = sorted((r.k, r.v) for r in replace_by_key(target, source, ["k"]).collect())
    assert rep == [(1, "a"), (2, "B"), (3, None), (4, "d")]


def test_greatest_marked_below_within_groups(spark):
    from simlake.operators.ordering import greatest_marked_below
    rng = random.Random(5)
    rows = [(g, k, rng.random() < 0.5) for g in range(4) for k in rng.sample(range(-3000, 3000), 150)]
    df = spark.createDataFrame(rows, "g long, k long, m boolean")
    got = {(r.g, r.k): r.below for r in greatest_marked_below(df, "k", F.col("m"), ["g"], width_bits=3).collect()}
    want = {(g, k): max([k2 for g2, k2, m2 in rows if g2 == g and m2 and k2 < k], default=None)
            for g, k, _ in rows}
    assert got == want


def test_row_changes_match_dictionary_semantics(spark):
    rng = random.Random(13)
    for trial in range(3):
        target = {k: (rng.choice(["a", "b", None]), rng.randint(0, 9)) for k in rng.sample(range(60), 25)}
        source = {k: (rng.choice(["x", None]), rng.randint(0, 9)) for k in rng.sample(range(60), 25)}
        t = spark.createDataFrame([(k, v, n) for k, (v, n) in target.items()], "k long, v string, n long")
        s = spark.createDataFrame([(k, v, n) for k, (v, n) in source.items()], "k long, v string, n long")
        got = {r.k: (r.v, r.n) for r in upsert(t, s, ["k"], on_update={"n": lambda o, w: o * 10 + w}).collect()}
        want = dict(target)
        for k, (v, n) in source.items():
            want[k] = (target[k][0], target[k][1] * 10 + n) if k in target else (v, n)
        assert got == want
        got = sorted((r.k, r.v, r.n) for r in replace_by_key(t, s, ["k"]).collect())
        want = sorted([(k, v, n) for k, (v, n) in target.items() if k not in source]
                      + [(k, v, n) for k, (v, n) in source.items()])
        assert got == want
        kept = {r.k for r in delete_where(t, F.col("v") == "a").collect()}
        assert kept == {k for k, (v, _) in target.items() if v != "a"}  # v null: unknown, kept


def test_a_directory_is_written_by_one_task(spark, scratch):
    import glob
    from simlake.sources.warehouse import Warehouse
    rows = spark.range(0, 4000, 1, 8).selectExpr("id", "id % 20 as part")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # as with rows for many tasks
    try:
        batch = Warehouse(spark, scratch).begin("b", "test")
        got = batch.stage("t", rows, compact=True, partition_by=["part"])
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert got.count() == 4000
    assert len(glob.glob(f"{scratch}/tables/t/*/part=*/*.parquet")) == 20
