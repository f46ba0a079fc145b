"""Deals documents into shards of near-equal bytes by a k-d tree over metadata.

The tree is split from the top: every node takes the metadata dimension that
is widest there and cuts it at the weighted median, so that the bytes on both
sides stand in the ratio of the shards they will hold.  Documents that are
near each other in size, age or source thus tend to share a shard.

All nodes of a level are split together.  Medians come from histograms that
Spark sums and that close in on the cut; the driver sees at most ``BINS`` rows
per node and round, never rows of documents.  Where one value of a dimension
holds more bytes than a side may get, a hash of the id splits its rows.  The
finished tree is one expression over the metadata, so rows aren't moved to
find their shard.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sightline.operators.materialize import write_through

SHARDS = 40
OVERHEAD_BYTES = 16
BINS = 256
#: A cut may miss its aim by this share of a shard's bytes.
TOLERANCE = 0.002
ROWS_PER_BLOCK = 1_000_000


@dataclass
class Node:
    name: int
    shards: range
    dimension: str | None = None
    cut: float | None = None
    tie_cut: float = -1.0
    sides: list[Node] = field(default_factory=list)
    # while its cut is searched: the column looked at, its bounds, and bytes
    column: str = ""
    low: float = 0.0
    high: float = 0.0
    below: float = 0.0
    aim: float = 0.0


def chosen(node: Node, at_leaf) -> Column:
    """An expression that leads a row down the tree to ``at_leaf(node)``."""
    if not node.sides:
        return at_leaf(node)
    value = F.col(node.dimension)
    left = (value < node.cut) | ((value == node.cut) & (F.col("tie") <= node.tie_cut))
    return F.when(left, chosen(node.sides[0], at_leaf)).otherwise(chosen(node.sides[1], at_leaf))


def histogram(rows: DataFrame, root: Node, open_nodes: list[Node]) -> dict[int, list]:
    """Bytes and bounds per bin of each open node's column, within its bounds."""
    names = {n.name for n in open_nodes}

    def binned(n: Node) -> Column:
        if n.name not in names:
            return F.lit(None)
        value = F.col(n.column)
        inside = value.between(n.low, n.high)
        if n.column == "tie":
            inside = inside & (F.col(n.dimension) == n.cut)
        span = (n.high - n.low) or 1.0
        place = F.least(F.floor((value - n.low) / span * BINS), F.lit(BINS - 1))
        return F.when(inside, F.struct(F.lit(n.name).alias("node"), place.cast("int").alias("bin"), value.alias("value")))

    binned_rows = rows.select(chosen(root, binned).alias("at"), "size").where("at is not null")
    found = binned_rows.groupBy("at.node", "at.bin").agg(F.sum("size").alias("size"), F.min("at.value").alias("low"), F.max("at.value").alias("high"))
    bins: dict[int, list] = {}
    for r in sorted(found.collect(), key=lambda r: (r.node, r.bin)):
        bins.setdefault(r.node, []).append(r)
    return bins


def narrowed(node: Node, bins: list, slack: float) -> bool:
    """Moves the node's bounds to the bin that the aim falls in; true once cut."""
    for b in bins:
        if node.below + b["size"] >= node.aim or b is bins[-1]:
            break
        node.below += b["size"]
    single = b["low"] == b["high"]
    if not single and b["size"] > slack:
        node.low, node.high = b["low"], b["high"]
        return False
    takes = node.below + b["size"] - node.aim < node.aim - node.below  # the nearer of the bin's two ends
    if node.column == "tie":
        node.tie_cut = b["high"] if takes else b["low"] - 1
        return True
    node.cut = b["high"] if takes or single else b["low"]
    if single and b["size"] > slack:  # its rows have to be told apart by another column
        node.column, node.low, node.high = "tie", 0.0, float(2**31)
        return False
    node.tie_cut = float(2**31) if takes else -1.0
    return True


def grow_tree(rows: DataFrame, dimensions: list[str], shards: int, tolerance: float = TOLERANCE) -> Node:
    """``rows``: size, tie (an evenly spread number below 2**31) and the
    dimensions as doubles that are neither null nor NaN."""
    root = Node(0, range(shards))
    leaves, count, widths = [root], 1, {}
    while splitting := [n for n in leaves if len(n.shards) > 1]:
        names = {n.name for n in splitting}
        where = chosen(root, lambda n: F.lit(n.name if n.name in names else None).cast("int"))
        bounds = [f(d).alias(f"{k}_{d}") for d in dimensions for k, f in (("low", F.min), ("high", F.max))]
        found = {r["node"]: r for r in rows.groupBy(where.alias("node")).agg(F.sum("size").alias("size"), *bounds).collect()}
        for n in splitting:
            r = found.get(n.name)
            if r is None:  # no rows left here
                n.dimension, n.cut = dimensions[0], 0.0
                continue
            width = {d: r[f"high_{d}"] - r[f"low_{d}"] for d in dimensions}
            widths = widths or width
            n.dimension = n.column = max(dimensions, key=lambda d: width[d] / (widths[d] or 1.0))
            n.low, n.high = r[f"low_{n.dimension}"], r[f"high_{n.dimension}"]
            n.aim, n.below = r["size"] * (len(n.shards) // 2) / len(n.shards), 0.0
        total = sum(r["size"] for r in found.values())
        slack = tolerance * total / shards
        searching = [n for n in splitting if n.name in found]
        while searching:
            bins = histogram(rows, root, searching)
            searching = [n for n in searching if not narrowed(n, bins[n.name], slack)]
        for n in splitting:
            half = len(n.shards) // 2
            n.sides = [Node(count, n.shards[:half]), Node(count + 1, n.shards[half:])]
            count += 2
        leaves = [s for n in splitting for s in n.sides] + [n for n in leaves if n not in splitting]
    return root


def assign_shards(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text, lang, source, any more):
    doc_id, size, text_crc32, shard, and slot, its place in the shard.

    A null text has no bytes, and null metadata count as empty or as zero.
    Rows may repeat; each gets a slot.  An empty table gives no rows."""
    text = F.coalesce(docs["text"], F.lit("")).cast("binary")
    number = lambda c: F.coalesce(c.cast("double"), F.lit(0.0))
    code = lambda c: F.crc32(F.coalesce(c.cast("string"), F.lit("")).cast("binary")).cast("double")
    size = F.octet_length(text).cast("long") + OVERHEAD_BYTES
    rows = write_through(
        docs.select(
            docs["doc_id"], size.alias("size"), F.crc32(text).alias("text_crc32"),
            number(docs["doc_id"]).alias("age"), F.log2(size.cast("double")).alias("length"), code(docs["source"]).alias("origin"), code(docs["lang"]).alias("language"),
            F.pmod(F.xxhash64(docs["doc_id"]), F.lit(2**31)).cast("double").alias("tie"),
        ),
        "shard-metadata",
    )
    tree = grow_tree(rows, ["length", "age", "origin", "language"], shards)
    placed = rows.withColumn("shard", chosen(tree, lambda n: F.lit(n.shards[0])).cast("int"))
    # slots: rows are numbered within hashed blocks of a shard, after the rows of the blocks before
    blocks = rows.count() // (shards * ROWS_PER_BLOCK) + 1
    placed = placed.withColumn("block", F.pmod(F.col("tie"), F.lit(float(blocks))).cast("long"))
    before = Window.partitionBy("shard").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = placed.groupBy("shard", "block").count().select("shard", "block", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("offset"))
    place = F.row_number().over(Window.partitionBy("shard", "block").orderBy("tie", "doc_id"))
    return (
        placed.withColumn("place", place)
        .join(offsets, ["shard", "block"])
        .select("doc_id", "size", "text_crc32", "shard", (F.col("offset") + F.col("place") - 1).cast("long").alias("slot"))
    )


def corpus_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The shard and slot of every document of the corpus; shards have near-equal bytes."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text", "lang", "source")
    return assign_shards(docs).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
