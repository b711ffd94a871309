"""Connected components of links between numbered nodes, at any number of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chronoseq.session import scratch_dir

#: Parts that the nodes of one component are dealt over when they get its name.
SALTS = 64


def connected_components(links: DataFrame) -> DataFrame:
    """Per linked node the smallest node of its component: columns ``node`` and ``group``.

    ``links`` has two long columns, ``src`` and ``dst``; direction, repeats and self-links don't matter.
    Each round hangs the larger neighbours of every node under its smallest neighbour, then the
    smaller ones. Both keep components whole, and the links of a component turn into a star around
    its smallest node after a number of rounds that grows with the logarithm of its size. A round
    only aggregates minima by node, and its links are stored in the checkpoint folder.
    """
    scratch_dir(links.sparkSession)
    edges = _canonical(links).checkpoint(eager=True)
    state = _state(edges)
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _canonical(_hang(both, F.col("b") > F.col("a")))
        edges = _canonical(_hang(large, F.lit(True), own=True)).checkpoint(eager=True)
        before, state = state, _state(edges)
        if state == before:
            break
    stars = edges.select(F.col("a").alias("node"), F.col("b").alias("group"))
    return stars.unionByName(edges.select(F.col("b").alias("node"), F.col("b").alias("group")).distinct())


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first())


def _canonical(links: DataFrame) -> DataFrame:
    """Distinct links from the larger node ``a`` to the smaller node ``b``."""
    x, y = links.columns
    return (links.where(F.col(x) != F.col(y))
            .select(F.greatest(x, y).alias("a"), F.least(x, y).alias("b")).distinct())


def _hang(links: DataFrame, which, own: bool = False) -> DataFrame:
    """Link each chosen neighbour ``b`` of ``a`` to the smallest of ``a`` and its neighbours."""
    least = links.groupBy("a").agg(F.min("b").alias("m")).withColumn("m", F.least("a", "m"))
    hung = links.join(least, "a").where(which)
    out = hung.select("b", "m")
    return out.unionByName(least.select(F.col("a").alias("b"), "m")) if own else out


def component_ids(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Per node the least value of its component: columns ``node`` and ``component_id``.

    ``nodes`` has ``node``, unique, and ``least``; ``links`` as in ``connected_components``. A component may
    hold most nodes, so its least value is handed out in ``SALTS`` copies and its nodes are dealt over them.
    """
    grouped = nodes.join(connected_components(links), "node", "left").checkpoint(eager=True)
    linked = grouped.where("group IS NOT NULL")
    least = linked.groupBy("group").agg(F.min("least").alias("component_id"))
    copies = least.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    salted = linked.withColumn("salt", F.pmod(F.xxhash64("node"), F.lit(SALTS)).cast("int"))
    return (salted.join(copies, ["group", "salt"]).select("node", "component_id")
            .unionByName(grouped.where("group IS NULL").select("node", F.col("least").alias("component_id"))))
