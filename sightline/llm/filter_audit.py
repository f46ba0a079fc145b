"""How document filters overlap, and what each order of applying them removes.

A filter chain is hard to judge from its totals: a filter late in the chain may
look idle because earlier ones took its documents.  The audit gives, for every
order of the filters, what each step removes and what it only repeats.

Documents are first counted by the set of filters that they fail, so that the
rest depends on the number of filters alone.  The step at which such a set is
removed in an order is a product of two matrices in min-plus algebra: costs of
the sets (zero for a filter they fail, else infinite) and positions of the
filters in the orders (the inverse permutations).  Counts are then scattered,
weighted, to the steps.
"""

from __future__ import annotations

from itertools import permutations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, IntegerType, LongType, StringType, StructField, StructType

from sightline.llm.texts import map_texts

FEWEST_WORDS = 100
LEAST_DISTINCT_PERCENT = 80
MOST_CAPITALS_PERCENT = 10
CODE_SIGNS = b"#$%&*|"
CAPITALS = bytes(range(ord("A"), ord("Z") + 1))
#: The bytes that go on a character begun before.
CONTINUED = bytes(range(0x80, 0xC0))

#: The text filters, in the order of their bits; copies of earlier documents are the last bit.
FILTERS = "ABCDE"
COPY = 1 << 4

TEXT_FAULTS = StructType([StructField("faults", IntegerType()), StructField("digest", BinaryType())])
COUNTS = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]
AUDIT = StructType(
    [StructField("part", StringType()), StructField("filter_order", StringType()), StructField("step", IntegerType())]
    + [StructField(name, LongType()) for name in COUNTS]
)


def text_faults(text: bytes) -> int:
    """Bits of the filters that a text fails: few words, repetitive, shouting, code signs."""
    words = text.split()  # at the space and the control characters from tab to carriage return
    few = len(words) < FEWEST_WORDS
    repetitive = 100 * len(set(words)) < LEAST_DISTINCT_PERCENT * len(words)
    shouting = 100 * (len(text) - len(text.translate(None, CAPITALS))) > MOST_CAPITALS_PERCENT * len(text.translate(None, CONTINUED))
    code = len(text.translate(None, CODE_SIGNS)) < len(text)
    return few | repetitive << 1 | shouting << 2 | code << 3


def removal_steps(faults: np.ndarray, orders: list[tuple[int, ...]]) -> np.ndarray:
    """For each set of failed filters (bits) and each order the step, from 0,
    that removes it; infinite where no filter fails."""
    positions = np.argsort(np.array(orders), axis=1)
    costs = np.where(faults[:, None] >> np.arange(positions.shape[1]) & 1, 0, np.inf)
    return (costs[:, None, :] + positions).min(axis=2)


def audit_part(counts: pd.DataFrame, filters: str = FILTERS) -> pd.DataFrame:
    """The audit of one part, from its documents counted by ``faults``: columns
    n, n_good and n_toxic."""
    orders = list(permutations(range(len(filters))))
    faults, n = counts["faults"].to_numpy(), counts["n"].to_numpy()
    steps = removal_steps(faults, orders)
    removed, good, toxic = (np.zeros((len(orders), len(filters)), np.int64) for _ in range(3))
    group, order = np.nonzero(np.isfinite(steps))
    at = order, steps[group, order].astype(int)
    for out, weights in ((removed, n), (good, counts["n_good"].to_numpy()), (toxic, counts["n_toxic"].to_numpy())):
        np.add.at(out, at, weights[group])
    failing = np.array([n[faults >> f & 1 == 1].sum() for f in range(len(filters))])
    alone = np.array([n[faults == 1 << f].sum() for f in range(len(filters))])
    shares = np.zeros(len(filters), np.int64)
    np.add.at(shares, np.array(orders), removed)
    by = np.array(orders)
    columns = [n.sum() - removed.cumsum(axis=1), removed, failing[by] - removed, alone[by], good, toxic, shares[by]]
    names = np.repeat(["".join(filters[f] for f in o) for o in orders], len(filters))
    table = {"part": counts["part"].iloc[0], "filter_order": names, "step": np.tile(np.arange(1, len(filters) + 1), len(orders))}
    return pd.DataFrame(table | {name: c.ravel() for name, c in zip(COUNTS, columns, strict=True)})


def document_faults(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents counted by part (their ``lang``) and the filters they fail:
    part, faults, n, n_good and n_toxic, the last two by ``labels``.

    A copy is a document whose text one with a smaller id has too.  Rows
    without an id come after all others and are no copies of each other, nor
    are rows that share an id.  Equal texts are narrowed to one row per part
    and label before they meet."""
    marks = labels.groupBy("doc_id").agg(*[F.coalesce(F.max(F.col(c) == 1), F.lit(False)).alias(c) for c in ("quality", "toxic")])
    read = map_texts(docs.select("doc_id", "text", F.coalesce("lang", F.lit("")).alias("part")), TEXT_FAULTS, lambda: judged)
    rows = read.select("document.doc_id", "document.part", "faults", "digest").join(marks, "doc_id", "left").na.fill(False)
    kind = ["digest", "faults", "part", "quality", "toxic"]
    order = F.struct(F.col("doc_id").isNull().alias("last"), "doc_id")
    by_id = rows.groupBy(*kind, "doc_id").agg(F.count("*").alias("n"))
    by_kind = by_id.groupBy(*kind).agg(F.sum("n").alias("n"), F.min(F.struct(order.alias("id"), "n")).alias("first"))
    # at most one row per part and label has a text now
    first = F.min("first.id").over(Window.partitionBy("digest"))
    originals = F.when(F.col("first.id") == first, F.col("first.n")).otherwise(0)
    split = by_kind.withColumn("originals", originals).select(*kind, F.explode(F.array(
        F.struct(F.lit(0).alias("copy"), F.col("originals").alias("n")),
        F.struct(F.lit(COPY).alias("copy"), (F.col("n") - F.col("originals")).alias("n")))).alias("x")).where("x.n > 0")
    counts = [F.sum("x.n").alias("n"), *[F.sum(F.when(F.col(c), F.col("x.n")).otherwise(0)).alias(f"n_{name}") for c, name in (("quality", "good"), ("toxic", "toxic"))]]
    return split.groupBy("part", F.col("faults").bitwiseOR(F.col("x.copy")).alias("faults")).agg(*counts)


def judged(texts: list[bytes]):
    from hashlib import sha256

    return ((text_faults(text), sha256(text).digest()) for text in texts)


def audit_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per part of ``docs`` (doc_id, text, lang), order of the five
    filters and step: what the step leaves and removes, what it would have
    removed had no earlier step done so, how many documents fail its filter
    alone, how many good and toxic ones (by ``labels``: doc_id, quality, toxic)
    it removes, and what its filter removes over all orders together.

    A null text is empty, a null lang the part ''.  No documents, no rows."""
    return document_faults(docs, labels).groupBy("part").applyInPandas(lambda counts: audit_part(counts), AUDIT)


def corpus_filter_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The filter audit over every document of the corpus."""
    docs, labels = (spark.read.parquet(f"{tables_dir}/{name}.parquet") for name in ("documents", "labels"))
    return audit_filters(docs, labels)
