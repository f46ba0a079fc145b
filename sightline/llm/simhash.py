"""Near-duplicate documents by 64-bit SimHash fingerprints.

Fingerprints that differ in at most ``max_bits`` bits are linked, and linked
documents form groups.  The search is exact.  Each fingerprint is cut in four
quarters of 16 bits; two fingerprints within ``max_bits`` agree within
``max_bits // 4`` bits in at least one quarter.  So there is one vantage-point
tree per quarter: every node holds a vantage value and a radius, values within
the radius go to one branch and the rest to the other, and the triangle bound
tells which branches a search has to enter.  A value near a radius is sent to
both branches, so each pair meets in a leaf of some tree.

The trees are built from the counts of the 65,536 values a quarter can take,
a table of fixed size however large the corpus.  Leaves are shards: Spark
brings their fingerprints together, and inside a leaf the distances to one
more vantage point bound which pairs are compared.  Equal fingerprints are one
row beforehand, a leaf beyond ``LEAF_ROWS`` is compared part by part, and a
leaf gives a link per fingerprint, not per pair.
"""

from __future__ import annotations

from itertools import repeat

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from sightline.llm.texts import map_texts
from sightline.operators.materialize import write_through
from sightline.operators.stars import component_roots

SHINGLE_WORDS = 3
MAX_BITS = 3
SEED = 42
QUARTERS, QUARTER_VALUES = 4, 1 << 16
LEAF_AIM = 2_000
LEAF_ROWS = 8_000
COMPARED_ROWS = 256


def fingerprint(text: bytes, words: int) -> int:
    """A bit is set if it is set in over half of the hashes of the word shingles."""
    import xxhash

    tokens = text.lower().split()
    if not tokens:
        return 0
    parts = [b" ".join(tokens)] if len(tokens) <= words else map(b" ".join, zip(*[tokens[k:] for k in range(words)], strict=False))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, parts, repeat(SEED)), np.uint64)
    ones = np.zeros(64, np.int64)
    for k in range(0, len(hashes), 1 << 16):
        part = hashes[k : k + (1 << 16)]
        ones += np.unpackbits(part.view(np.uint8), bitorder="little").reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > len(hashes), bitorder="little").view(np.int64)[0])


def fingerprints(docs: DataFrame, words: int) -> DataFrame:
    """(doc_id, fingerprint) with the 64 bits as a signed long."""
    result = StructType([StructField("fingerprint", LongType())])
    start = lambda: lambda texts: ((fingerprint(t, words),) for t in texts)
    return map_texts(docs.select("doc_id", "text"), result, start).select("document.doc_id", "fingerprint")


def tree_leaves(values: np.ndarray, weights: np.ndarray, reach: int) -> list[np.ndarray]:
    """Splits 16-bit ``values`` until a leaf's ``weights`` sum to ``LEAF_AIM``
    at most.  Values within ``reach`` of a radius are in both branches."""
    leaves, nodes = [], [np.arange(len(values))]
    while nodes:
        at = nodes.pop()
        if len(at) < 2 or weights[at].sum() <= LEAF_AIM:
            leaves.append(values[at])
            continue
        best = None
        for vantage in values[at[:: max(1, len(at) // 5)]]:
            distance = np.bitwise_count(values[at] ^ vantage).astype(np.int64)
            held = np.cumsum(np.bincount(distance, weights[at], 17))
            radius = int(np.abs(held[:-1] - held[-1] / 2).argmin())
            unevenness = abs(held[radius] - held[-1] / 2)
            if best is None or unevenness < best[0]:
                best = (unevenness, distance, radius)
        _, distance, radius = best
        inner, outer = at[distance <= radius + reach], at[distance > radius - reach]
        if max(len(inner), len(outer)) == len(at):  # no split makes it smaller
            leaves.append(values[at])
        else:
            nodes += [inner, outer]
    return leaves


def linked(fingerprints: np.ndarray, max_bits: int) -> np.ndarray:
    """For each fingerprint the position of the first one it is connected to."""
    vantage = np.bitwise_count(fingerprints ^ fingerprints[0]).astype(np.int64)
    order = np.argsort(vantage, kind="stable")
    rows, ring = fingerprints[order], vantage[order]
    group = np.arange(len(rows))
    for k in range(0, len(rows), COMPARED_ROWS):
        part = rows[k : k + COMPARED_ROWS]
        last = np.searchsorted(ring, ring[min(k + COMPARED_ROWS, len(rows)) - 1] + max_bits, "right")
        near = np.bitwise_count(part[:, None] ^ rows[None, k:last]) <= max_bits
        for i in np.flatnonzero(near.sum(axis=1) > 1):
            groups = np.unique(group[k:last][near[i]])
            if len(groups) > 1:
                group[np.isin(group, groups[1:])] = groups[0]
    first = np.empty(len(rows), np.int64)
    first[order] = order[group]
    return first


def fingerprint_links(distinct: DataFrame, max_bits: int) -> DataFrame:
    """``distinct`` (fingerprint, node), one row each.  Returns (src, dst)
    links between nodes that connect all pairs within ``max_bits``."""
    spark = distinct.sparkSession
    quarter = lambda k: F.shiftrightunsigned("fingerprint", 16 * k).bitwiseAND(F.lit(QUARTER_VALUES - 1)).cast("int")
    quarters = F.explode(F.array(*[F.struct(F.lit(k).alias("tree"), quarter(k).alias("value")) for k in range(QUARTERS)]))
    rows = distinct.select("fingerprint", "node", quarters.alias("q")).select("fingerprint", "node", "q.*")
    counts = rows.groupBy("tree", "value").count().toPandas()
    routes, leaf = [], 0
    for tree, held in counts.groupby("tree"):
        for values in tree_leaves(held["value"].to_numpy(), held["count"].to_numpy(), max_bits // QUARTERS):
            size = int(held.loc[held["value"].isin(values), "count"].sum()) if len(values) < 64 else LEAF_AIM
            routes.append(pd.DataFrame({"tree": tree, "value": values, "leaf": leaf, "parts": -(-size // LEAF_ROWS)}))
            leaf += 1
    if not routes:
        return distinct.select(F.col("node").alias("src"), F.col("node").alias("dst"))
    routed = rows.join(F.broadcast(spark.createDataFrame(pd.concat(routes))), ["tree", "value"])  # at most 65,536 values a tree
    part = F.pmod(F.xxhash64("fingerprint"), F.col("parts"))
    met = routed.withColumn("part", part).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts").cast("int") - 1)))

    def compare(leaf_rows: pd.DataFrame) -> pd.DataFrame:
        nodes = leaf_rows["node"].to_numpy()
        first = linked(leaf_rows["fingerprint"].to_numpy().view(np.uint64), max_bits)
        moved = first != np.arange(len(first))
        return pd.DataFrame({"src": nodes[moved], "dst": nodes[first[moved]]})

    return (
        met.select("leaf", F.least("part", "other").alias("a"), F.greatest("part", "other").alias("b"), "fingerprint", "node")
        .groupBy("leaf", "a", "b")
        .applyInPandas(compare, "src long, dst long")
    )


def near_duplicates(docs: DataFrame, words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text, any more): doc_id,
    fingerprint and component_id, the smallest doc_id in the document's group.

    Texts without words, null ones too, have the fingerprint zero and are
    linked like any other.  Rows may repeat.  Rows without an id belong to the
    group of equal fingerprints but make no links; alone, they have no group id."""
    marked = write_through(fingerprints(docs, words), "fingerprints")
    distinct = write_through(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("node")), "distinct-fingerprints")
    roots = component_roots(fingerprint_links(distinct.where("node is not null"), max_bits))
    groups = distinct.join(roots, "node", "left").select("fingerprint", F.coalesce("root", "node").alias("component_id"))
    return marked.join(groups, "fingerprint").select("doc_id", "fingerprint", "component_id")


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fingerprint and near-duplicate group of every document of the corpus."""
    found = near_duplicates(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
