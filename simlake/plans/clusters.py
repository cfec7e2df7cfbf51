"""Bodies that belong together: groups at one step, and mergers along a run."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from simlake.functions import physics
from simlake.functions.text import same_name
from simlake.operators.components import components, follow
from simlake.sources.lineage import cut_lineage
from simlake.sources.store import Store, one_copy

# Bodies of one step among which a task seeks the nearest one.
BLOCK = 4096


def _apart(x1: Column, y1: Column, x2: Column, y2: Column) -> Column:
    return F.sqrt((x1 - x2) * (x1 - x2) + (y1 - y2) * (y1 - y2))


def _square(position: str, side: float) -> Column:
    """Centre of the grid square that holds the position, along one axis.

    So far out that rounding would blur the squares, each position is a square of its own.
    """
    if not side:
        return F.col(position)
    centre = (F.floor(F.col(position) / side) + F.lit(0.5)) * side
    return F.when(F.abs(position) < side * 2.0 ** 40, centre).otherwise(F.col(position))


def _square_links(squares: DataFrame, bodies: DataFrame, distance: float) -> DataFrame:
    """Links (a, b) between squares, named by their least body, that hold bodies close to each other.

    Most links show on the outermost bodies of two squares.  For the other pairs of squares,
    those bodies are compared that are close enough to the other square.
    """
    # A square's neighbours begin within 1.7 distances, so they lie in at most two regions along each axis.
    # Of two squares, the one that begins at the lesser x seeks the other: it never looks back along x.
    region = 5 * distance

    def regions(axis: str) -> Column:
        low = F.col("low_x") if axis == "x" else F.col("low_y") - 1.75 * distance
        high = F.col(f"high_{axis}") + 1.05 * distance
        return F.array_distinct(F.array(F.floor(low / region), F.floor(high / region)))

    seekers = squares.withColumn("region_x", F.explode(regions("x"))).withColumn("region_y", F.explode(regions("y")))
    homes = squares.withColumns({f"region_{axis}": F.floor(F.col(f"low_{axis}") / region) for axis in "xy"})
    zero = F.lit(0.0)

    def gap(axis: str) -> Column:
        return F.greatest(F.col(f"s.low_{axis}") - F.col(f"t.high_{axis}"),
                          F.col(f"t.low_{axis}") - F.col(f"s.high_{axis}"), zero)

    pairs = seekers.alias("s").join(homes.alias("t"), [
        *[F.col(f"s.{k}") == F.col(f"t.{k}") for k in ("run_id", "step", "region_x", "region_y")],
        (F.col("s.low_x") < F.col("t.low_x"))
        | ((F.col("s.low_x") == F.col("t.low_x")) & (F.col("s.square") < F.col("t.square"))), _apart(gap("x"), gap("y"), zero, zero) <= distance])
    seen = F.exists("s.outermost", lambda p: F.exists("t.outermost", lambda q: _apart(p.x, p.y, q.x, q.y) <= distance))
    box = ["low_x", "high_x", "low_y", "high_y"]
    pairs = cut_lineage(pairs.select(F.col("s.square").alias("a"), F.col("t.square").alias("b"), seen.alias("seen"),
                                     F.struct(*[f"s.{c}" for c in box]).alias("box_a"),
                                     F.struct(*[f"t.{c}" for c in box]).alias("box_b")))

    def near(side: str, box: str) -> DataFrame:
        """Bodies of the square ``side`` that are close enough to the other one's box."""
        dx = F.greatest(F.col(f"{box}.low_x") - F.col("pos_x"), F.col("pos_x") - F.col(f"{box}.high_x"), zero)
        dy = F.greatest(F.col(f"{box}.low_y") - F.col("pos_y"), F.col("pos_y") - F.col(f"{box}.high_y"), zero)
        return (pairs.where("not seen").join(bodies.withColumnRenamed("square", side), side)
                .where(_apart(dx, dy, zero, zero) <= distance).select("a", "b", "pos_x", "pos_y"))

    one, other = near("a", "box_b").alias("p"), near("b", "box_a").alias("q")
    found = one.join(other, [F.col("p.a") == F.col("q.a"), F.col("p.b") == F.col("q.b"), _apart(
        F.col("p.pos_x"), F.col("p.pos_y"), F.col("q.pos_x"), F.col("q.pos_y")) <= distance], "left_semi")
    return pairs.where("seen").select("a", "b").union(found.select("a", "b").distinct())


def body_groups(store: Store, link_distance: float = 1e10) -> DataFrame:
    """Groups of bodies of one run and step that hang together by links of at most ``link_distance`` metres.

    ``group_id`` is the lowest body id of a group and ``extent`` the greatest distance of a member
    from the heaviest one (ties: lowest id).  Bodies without a link are in no group; those without
    a positive finite mass or a finite position are left out.

    Bodies that share a grid square with a diagonal below the distance are linked without being
    compared, so a dense group costs one row per square instead of one per pair.
    """
    if not 0 <= link_distance < float("inf"):
        raise ValueError("link_distance must be 0 or more, and finite")
    usable = F.lit(True)
    for column in ("mass", "pos_x", "pos_y"):
        usable = usable & F.coalesce(physics.finite(column), F.lit(False))
    keys = ["run_id", "step", "square_x", "square_y"]
    # Without their names, which play no part; written once, as both squares and members are made of them.
    rows = store.body_states.select("run_id", "step", "body_id", "mass", "pos_x", "pos_y")
    bodies = (cut_lineage((rows if store.unique else one_copy(rows)).where(usable & (F.col("mass") > 0))).withColumns(
        {f"square_{axis}": _square(f"pos_{axis}", 0.7 * link_distance) for axis in "xy"}))
    place = F.struct(F.col("pos_x").alias("x"), F.col("pos_y").alias("y"))
    squares = cut_lineage(bodies.groupBy(*keys).agg(
        F.min("body_id").alias("square"), F.count("*").alias("n"),
        F.min("pos_x").alias("low_x"), F.max("pos_x").alias("high_x"),
        F.min("pos_y").alias("low_y"), F.max("pos_y").alias("high_y"),
        F.array_distinct(F.array(F.min_by(place, "pos_x"), F.max_by(place, "pos_x"),
                                 F.min_by(place, "pos_y"), F.max_by(place, "pos_y"))).alias("outermost")))
    placed = cut_lineage(bodies.join(squares.select(*keys, "square", "n"), keys).drop("square_x", "square_y"))
    if link_distance:
        roots = components(_square_links(squares, placed.select("square", "pos_x", "pos_y"), link_distance))
        placed = placed.join(roots.withColumnRenamed("node", "square"), "square", "left")
    else:
        placed = placed.withColumn("root", F.lit(None).cast("long"))
    members = placed.where("n > 1 or root is not null").withColumn("group_id", F.coalesce("root", "square"))
    groups = members.groupBy("run_id", "step", "group_id").agg(
        F.count("*").alias("member_count"), F.sum("mass").alias("total_mass"),
        F.max(F.struct("mass", (-F.col("body_id")).alias("order"), "pos_x", "pos_y")).alias("top"))
    extents = members.join(groups.select("group_id", "top"), "group_id").groupBy("group_id").agg(F.max(_apart(
        F.col("pos_x"), F.col("pos_y"), F.col("top.pos_x"), F.col("top.pos_y"))).alias("extent"))
    return groups.join(extents, "group_id").select(
        "run_id", "step", "group_id", "member_count", "total_mass", (-F.col("top.order")).alias("heaviest_id"), "extent")


def merger_tree(store: Store, block: int = BLOCK) -> DataFrame:
    """Every body that vanishes before its run's greatest step, the body that probably absorbed it,
    and the one that survives after further mergers.

    Rows of a run show one body when their names are equal ignoring case, accents and trailing
    spaces; the lowest body id stands for a name that occurs twice at a step.  The absorber is the
    nearest body at the vanished one's last step that is still there later (ties: lowest id).
    Bodies without a finite position there neither have nor are absorbers.

    Vanished bodies are looked up in blocks of about ``block`` bodies, so that a step of any size
    is spread over many tasks; only the nearest of each block is shuffled.
    """
    last = store.body_states.groupBy("run_id").agg(F.max("step").alias("run_end"))
    body = F.struct("body_id", "name", "pos_x", "pos_y")
    seen = cut_lineage(store.body_states.groupBy("run_id", "step", same_name("name").alias("same"))
                       .agg(F.min_by(body, "body_id").alias("body")))
    ends = cut_lineage(seen.groupBy("run_id", "same").agg(
        F.max("step").alias("end_step"), F.max_by("body", "step").alias("end")).join(last, "run_id"))
    vanished = ends.where("end_step < run_end").select(
        "run_id", F.col("end_step").alias("step"), "end.*")
    placed = F.coalesce(physics.finite("pos_x") & physics.finite("pos_y"), F.lit(False))
    # Only steps at which a body vanishes are searched.
    later = (seen.join(vanished.select("run_id", "step").distinct(), ["run_id", "step"])
             .join(ends.select("run_id", "same", "end_step", F.col("end.body_id").alias("end_id")), ["run_id", "same"])
             .where("end_step > step").select("run_id", "step", "end_id", "body.*").where(placed))
    blocks = later.groupBy("run_id", "step").agg(F.ceil(F.count("*") / block).cast("int").alias("blocks"))
    dealt = later.join(blocks, ["run_id", "step"]).withColumn("block", F.pmod(F.xxhash64("body_id"), "blocks").cast("int"))
    asked = vanished.where(placed).join(blocks, ["run_id", "step"]).withColumn(
        "block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    v, c = asked.alias("v"), dealt.alias("c")
    nearest = v.join(c, [F.col(f"v.{k}") == F.col(f"c.{k}") for k in ("run_id", "step", "block")]).groupBy(
        F.col("v.body_id").alias("body_id")).agg(F.min(F.struct(
            _apart(F.col("v.pos_x"), F.col("v.pos_y"), F.col("c.pos_x"), F.col("c.pos_y")).alias("distance"),
            F.col("c.body_id").alias("absorber_id"), F.col("c.end_id").alias("end_id"))).alias("to"))
    nearest = cut_lineage(nearest.select("body_id", "to.*"))
    chains = follow(nearest.select(F.col("body_id").alias("node"), F.col("end_id").alias("parent")))
    return (vanished.join(nearest, "body_id", "left").join(chains.withColumnRenamed("node", "body_id"), "body_id", "left")
            .select("run_id", "body_id", "name", F.col("step").alias("end_step"), "absorber_id", "distance",
                    F.col("root").alias("survivor_id"), F.coalesce("hops", F.lit(0)).alias("merger_count")))


BODY_GROUPS_SQL = """
WITH RECURSIVE b AS (SELECT DISTINCT run_id, step, body_id, mass, pos_x, pos_y FROM body_states
      WHERE mass > 0 AND isfinite(mass) AND isfinite(pos_x) AND isfinite(pos_y)),
e AS (SELECT a.body_id AS a, b.body_id AS b FROM b a JOIN b USING (run_id, step)
      WHERE a.body_id <> b.body_id AND sqrt((a.pos_x - b.pos_x)**2 + (a.pos_y - b.pos_y)**2) <= 1e10),
r AS (SELECT a, b FROM e UNION SELECT r.a, e.b FROM r JOIN e ON r.b = e.a),
m AS (SELECT a AS body_id, min(b) AS group_id FROM r GROUP BY a),
g AS (SELECT b.*, group_id, first_value(body_id) OVER w AS heaviest_id, first_value(pos_x) OVER w AS x,
             first_value(pos_y) OVER w AS y
      FROM b JOIN m USING (body_id) WINDOW w AS (PARTITION BY group_id ORDER BY mass DESC, body_id))
SELECT run_id, step, group_id, count(*) AS member_count, sum(mass) AS total_mass, heaviest_id,
       max(sqrt((pos_x - x)**2 + (pos_y - y)**2)) AS extent
FROM g GROUP BY run_id, step, group_id, heaviest_id
"""

MERGER_TREE_SQL = """
WITH RECURSIVE d AS (SELECT *, replace(strip_accents(lower(rtrim(name))), 'ß', 'ss') AS same FROM body_states),
s AS (SELECT DISTINCT ON (run_id, step, same) * FROM d ORDER BY run_id, step, same, body_id),
t AS (SELECT *, max(step) OVER (PARTITION BY run_id, same) AS own_end, max(step) OVER (PARTITION BY run_id) AS run_end,
             last_value(body_id) OVER (PARTITION BY run_id, same ORDER BY step
                                       ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS end_id FROM s),
v AS (SELECT * FROM t WHERE step = own_end AND own_end < run_end),
n AS (SELECT v.body_id, c.body_id AS absorber_id, c.end_id, sqrt((v.pos_x - c.pos_x)**2 + (v.pos_y - c.pos_y)**2) AS distance
      FROM v JOIN t c ON v.run_id = c.run_id AND v.step = c.step AND c.own_end > c.step
      WHERE isfinite(v.pos_x) AND isfinite(v.pos_y) AND isfinite(c.pos_x) AND isfinite(c.pos_y)
      QUALIFY row_number() OVER (PARTITION BY v.body_id ORDER BY distance, c.body_id) = 1),
w AS (SELECT body_id, end_id AS reached, 1 AS hops FROM n
      UNION ALL SELECT w.body_id, n.end_id, hops + 1 FROM w JOIN n ON w.reached = n.body_id),
l AS (SELECT body_id, arg_max(reached, hops) AS survivor_id, max(hops) AS merger_count FROM w GROUP BY body_id)
SELECT run_id, body_id, name, own_end AS end_step, absorber_id, distance, survivor_id, coalesce(merger_count, 0) AS merger_count
FROM v LEFT JOIN n USING (body_id) LEFT JOIN l USING (body_id)
"""
