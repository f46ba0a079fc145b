"""Connected components by alternating star contraction.

Each round hangs every node's larger neighbours on the smallest node it sees
(large star), then does the same with the smaller ones (small star).  Trees
flatten in a number of rounds that grows with the logarithm of their size, so
long chains need few rounds and there is no round limit.  Only node ids travel:
callers give nodes comparable ids, and nodes without a link stay out.

Rounds are written through the shared work folder, so the plan stays small and
a lost executor costs one round at most.  A node with very many links is one
key of a join between two shuffled tables, which adaptive execution splits;
nothing gathers a node's neighbours in a list.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sightline.operators.materialize import write_through


def component_roots(edges: DataFrame) -> DataFrame:
    """``edges`` (src, dst) are undirected links.  Returns (node, root) for
    every linked node but the roots themselves; root is the smallest node of
    the component.  Loops and repeated links do no harm; rows with a null end
    are no links."""
    pairs = edges.where("src <> dst").select(F.greatest("src", "dst").alias("u"), F.least("src", "dst").alias("v"))
    stars, mark = _stored(pairs)
    while mark[0]:
        contracted, new_mark = _stored(_small_star(_large_star(stars)))
        if new_mark == mark:
            break
        stars, mark = contracted, new_mark
    return stars.select(F.col("u").alias("node"), F.col("v").alias("root"))


def _stored(pairs: DataFrame):
    """The distinct pairs as a stored table, and a mark that tells two apart."""
    table = write_through(pairs.distinct(), "stars")
    return table, tuple(table.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first())


def _large_star(pairs: DataFrame) -> DataFrame:
    both = pairs.select("u", "v").unionByName(pairs.select(F.col("v").alias("u"), F.col("u").alias("v")))
    smallest = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    return both.where("v > u").join(smallest, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()


def _small_star(pairs: DataFrame) -> DataFrame:
    smallest = pairs.groupBy("u").agg(F.min("v").alias("m"))
    moved = pairs.join(smallest, "u").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return moved.unionByName(smallest.select("u", F.col("m").alias("v")))
