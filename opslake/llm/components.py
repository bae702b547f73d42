"""Connected components of a distributed list of links."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from opslake.llm.staging import stage


def _ranked(node: str) -> Column:
    """A node in an order that does not follow its number, so that chains of rising numbers shrink quickly, too."""
    return F.struct(F.xxhash64(node).alias("rank"), F.col(node).alias("node"))


def _moved(rows: DataFrame, column: str, moves: DataFrame) -> DataFrame:
    """``rows`` with the nodes in ``column`` replaced where they have moved."""
    to = moves.select(F.col("node").alias(column), "next")
    return rows.join(to, column, "left").withColumn(column, F.coalesce("next", column)).drop("next")


def connected(links: DataFrame) -> DataFrame:
    """``node, component`` (its smallest node) for every node of ``links`` (a, b).

    In every round each node moves to the first one, in a random order, among itself
    and its neighbours.  Nodes that meet become one, and links inside it vanish; each
    round leaves a fraction of the nodes, and a star needs one round.  Rounds are
    written tables, so joins can split the links of a node that has very many.
    """
    edges = stage(links.select("a", "b").where("a != b").distinct(), "links")
    rounds = []
    while edges.take(1):
        ends = edges.select(F.explode(F.array(F.struct(F.col("a").alias("node"), F.col("b").alias("other")),
                                              F.struct(F.col("b").alias("node"), F.col("a").alias("other")))).alias("end"))
        moves = stage(ends.select("end.*").groupBy("node").agg(F.min(_ranked("other")).alias("first"))
                      .select("node", F.least("first", _ranked("node"))["node"].alias("next")), "moves")
        rounds.append(moves)
        edges = stage(_moved(_moved(edges, "a", moves), "b", moves).where("a != b").select("a", "b").distinct(), "links")
    if not rounds:
        return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    met = rounds[0].select("node", F.col("next").alias("met"))
    for moves in rounds[1:]:
        met = _moved(met, "met", moves)
    met = stage(met, "met") if len(rounds) > 1 else met
    smallest = stage(met.groupBy("met").agg(F.min("node").alias("component")), "components")
    return met.join(smallest, "met").select("node", "component")
