"""Graph operators over edge tables: circles of three, components, communities."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import compact_partitions, ensure_checkpoint_dir, materialize


def cycles_of_three(leads: DataFrame) -> DataFrame:
    """(a, b, c, ab, bc, ca): all trios in which a leads b, b leads c and c leads a.

    ``leads`` has one row per pair, ``x``, ``y`` and ``lead``, which is negative if y leads
    x and never 0.  ``a`` is the smallest of its trio.  Every pair points to the node with more
    partners, and a node only matches its outgoing pairs with each other, so a node with very
    many partners matches few of them.
    """
    both = leads.select("x", "y", "lead").union(leads.select("y", "x", -F.col("lead")))
    degree = both.groupBy("x").agg(F.count(F.lit(1)).alias("n"))
    size = F.struct("n", "x")
    pairs = (both.join(degree, "x").withColumn("from", size)
             .join(degree.select(F.col("x").alias("y"), F.struct("n", "x").alias("to")), "y")
             .filter(F.col("from") < F.col("to")).select("x", "y", "lead", "to").transform(materialize))
    second = pairs.select("x", F.col("y").alias("z"), F.col("lead").alias("lead_z"), F.col("to").alias("to_z"))
    # In a circle the first node leads one of the others and trails the other.
    forks = pairs.join(second, "x").filter((F.col("to") < F.col("to_z")) & (F.col("lead") * F.col("lead_z") < 0))
    closing = pairs.select(F.col("x").alias("y"), F.col("y").alias("z"), F.col("lead").alias("lead_yz"))
    trios = forks.join(closing, ["y", "z"]).filter(F.col("lead") * F.col("lead_yz") > 0)
    # x leads y leads z leads x, or all the other way round.
    def circle(*steps: tuple[str, Column]) -> Column:
        return F.array(*[F.struct(F.col(node).alias("node"), by.alias("by")) for node, by in steps])

    xy, yz, xz = F.col("lead"), F.col("lead_yz"), F.col("lead_z")
    steps = F.when(xy > 0, circle(("x", xy), ("y", yz), ("z", -xz))).otherwise(circle(("x", xz), ("z", -yz), ("y", -xy)))
    first = F.array_position(F.transform("steps", lambda s: s["node"]), F.least("x", "y", "z")).cast("int") - 1
    turned = trios.withColumn("steps", steps).withColumn("first", first)
    place = [F.get("steps", (F.col("first") + i) % 3) for i in range(3)]
    return turned.select(*[p["node"].alias(c) for p, c in zip(place, "abc")],
                         *[p["by"].alias(c) for p, c in zip(place, ("ab", "bc", "ca"))])


def components(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """(node, component): the smallest node that a chain of ``edges`` (a, b) links each node with.

    Both directions of an edge are given.  Labels spread by one edge a round, which suits
    graphs in which all chains are short.
    """
    labels = nodes.select("node", F.col("node").alias("component")).transform(materialize)
    while True:
        near = (edges.join(labels.withColumnRenamed("node", "b"), "b")
                .groupBy(F.col("a").alias("node")).agg(F.min("component").alias("near")))
        spread = labels.join(near, "node", "left").select(
            "node", F.least("component", "near").alias("component"), (F.col("near") < F.col("component")).alias("moved")
        ).transform(materialize)
        labels = spread.drop("moved")
        if spread.filter("moved").isEmpty():
            return labels


def communities(edges: DataFrame, start: DataFrame, tolerance: float = 5e-6) -> DataFrame:
    """(node, community): a grouping whose modularity no single move raises by over ``tolerance``.

    ``edges`` (a, b, weight) holds both directions with whole weights; ``start`` (node, community)
    is where the search begins.  In every round each node names the neighbouring or new community
    that would gain most from it.  A share of these moves is tried at once, and kept if modularity rises;
    otherwise a smaller share is, down to the best single move, which always helps.
    Gains are compared as whole numbers, and shares are drawn by hash, so reruns agree.
    A community is named by its smallest node.
    """
    spark = edges.sparkSession
    ensure_checkpoint_dir(spark)
    degrees = edges.groupBy(F.col("a").alias("node")).agg(F.sum("weight").alias("k"))
    state = start.join(degrees, "node", "left").select("node", "community", F.coalesce("k", F.lit(0)).alias("k"))
    state = state.transform(materialize)
    parts = compact_partitions(spark, state.count())
    total = state.agg(F.sum("k")).first()[0] or 0

    def joined(state: DataFrame) -> DataFrame:
        one, other = (state.select(F.col("node").alias(n), F.col("community").alias(c)) for n, c in (("a", "own"), ("b", "to")))
        return edges.join(other, "b").join(one, "a")

    def quality(state: DataFrame) -> int:
        """Modularity times the square of ``total``."""
        inside = joined(state).filter("own = to").agg(F.sum("weight")).first()[0] or 0
        squares = state.groupBy("community").agg(F.sum("k").cast("decimal(19,0)").alias("k")).agg(
            F.sum(F.col("k") * F.col("k"))).first()[0] or 0
        return total * inside - int(squares)

    def best_moves(state: DataFrame) -> DataFrame:
        held = state.groupBy("community").agg(F.sum("k").alias("held"))
        ties = joined(state).groupBy(F.col("a").alias("node"), "own", "to").agg(F.sum("weight").alias("w"))
        own = ties.filter("own = to").select("node", F.col("w").alias("w_own"))
        apart = state.select("node", F.col("community").alias("own"), (-1 - F.col("node")).alias("to"), F.lit(0).alias("w"))
        choices = (ties.filter("own != to").union(apart).join(own, "node", "left").join(state.select("node", "k"), "node")
                   .join(held.withColumnsRenamed({"community": "own", "held": "held_own"}), "own")
                   .join(held.withColumnsRenamed({"community": "to", "held": "held_to"}), "to", "left"))
        whole = {c: F.coalesce(c, F.lit(0)).cast("decimal(19,0)") for c in ("w", "w_own", "k", "held_own", "held_to")}
        gain = (F.lit(total).cast("decimal(19,0)") * (whole["w"] - whole["w_own"])
                - whole["k"] * (whole["held_to"] - whole["held_own"] + whole["k"]))
        best = choices.groupBy("node").agg(F.max(F.struct(gain.alias("gain"), (-F.col("to")).alias("to"))).alias("best"))
        return best.select("node", F.col("best.gain").alias("gain"), (-F.col("best.to")).alias("to")).filter(
            F.col("gain") > int(tolerance * total * total / 2))

    reached, share, turn = quality(state), 2, 0
    while True:
        moves = best_moves(state).repartition(parts, "node").transform(materialize)
        n = moves.count()
        if not n:
            return state.select("node", "community")
        while True:
            turn += 1
            some = moves.filter(F.pmod(F.xxhash64("node", F.lit(turn)), F.lit(share)) == 0)
            if share > n:
                some = moves.orderBy(F.desc("gain"), "node").limit(1)
            moved = state.join(some.select("node", "to"), "node", "left").select(
                "node", F.coalesce("to", "community").alias("community"), "k")
            names = moved.groupBy("community").agg(F.min("node").alias("name"))
            moved = (moved.join(names, "community").select("node", F.col("name").alias("community"), "k")
                     .repartition(parts, "node").transform(materialize))
            now = quality(moved)
            if now > reached:
                state, reached, share = moved, now, max(2, share // 2)
                break
            share *= 2
