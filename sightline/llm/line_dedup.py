"""Removes lines that repeat across documents, keeping one copy.

Lines are compared by a key: the line without the ASCII white space at its
ends and with A-Z lower-cased.  A key of at least ``min_chars`` characters
found in at least ``min_docs`` documents loses all its lines except those in
the document with the largest id.

Hashes of the keys live in *runs*, stored tables sorted by hash with one row
per key: how many documents hold it and the largest id among them.  Documents
come in batches, largest ids first.  Each batch is anti-joined with the runs:
keys not seen before enter with their holder, known keys only add to the
count.  The batch then becomes a run of its own, and when ``fan_in`` runs of a
level have gathered they are compacted into one run of the next level.

A line that a large share of documents holds is first reduced to one row per
key and task; the only join on single occurrences is between two shuffled
tables, which adaptive execution splits where a key is frequent.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sightline.operators.materialize import write_through

MIN_CHARS = 20
MIN_DOCS = 3
BATCHES = 4
FAN_IN = 3

WHITE_SPACE = " \t\n\x0b\x0c\r"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: The id under which documents without an id are compared.
NO_ID = -(2**63)

KEY = ["key_a", "key_b"]
#: What tells one text from another: its document and, where ids are shared or missing, a digest.
TEXT = ["doc", "version"]


def line_key(line: Column) -> Column:
    return F.translate(F.btrim(line, F.lit(WHITE_SPACE)), UPPER, LOWER)


def keyed_lines(docs: DataFrame, min_chars: int) -> DataFrame:
    """(key_a, key_b, doc, version, places): where each text holds each key."""
    lines = docs.select(*TEXT, F.posexplode("lines").alias("place", "line")).select(*TEXT, "place", line_key(F.col("line")).alias("key"))
    return (
        lines.where(F.length("key") >= min_chars)
        .select(F.xxhash64("key").alias("key_a"), F.xxhash64(F.lit(1), "key").alias("key_b"), *TEXT, "place")
        .groupBy(*KEY, *TEXT)
        .agg(F.collect_set("place").alias("places"))
    )


def merged(runs: list[DataFrame]) -> DataFrame:
    rows = reduce(DataFrame.unionByName, runs)
    return rows.groupBy(*KEY).agg(F.sum("n_docs").alias("n_docs"), F.max("holder").alias("holder"))


def line_runs(keyed: DataFrame, batches: int, fan_in: int = FAN_IN) -> DataFrame:
    """(key_a, key_b, n_docs, holder) of every key; ``keyed`` has a column
    ``batch``, 0 for the largest ids."""
    levels: list[list[DataFrame]] = [[]]
    for batch in range(batches):
        run = keyed.where(F.col("batch") == batch).groupBy(*KEY).agg(F.count("*").alias("n_docs"), F.max("doc").alias("holder"))
        if older := [r for level in levels for r in level]:
            known = reduce(DataFrame.unionByName, older).select(*KEY)
            first_seen = run.join(known, KEY, "left_anti")
            seen_again = run.join(known, KEY, "left_semi").withColumn("holder", F.lit(None).cast("long"))
            run = first_seen.unionByName(seen_again)
        levels[0].append(write_through(run.sortWithinPartitions(*KEY), "line-run"))
        for k, level in enumerate(levels):
            if len(level) >= fan_in:
                compacted = write_through(merged(level).sortWithinPartitions(*KEY), "line-run")
                levels[k] = []
                levels[k + 1 : k + 2] = [[*(levels[k + 1] if k + 1 < len(levels) else []), compacted]]
    return merged([r for level in levels for r in level])


def batch_of(docs: DataFrame, batches: int) -> Column:
    """Splits the ids into ranges of about equal numbers of documents."""
    shares = [k / batches for k in range(1, batches)]
    cuts = (docs.agg(F.percentile_approx("doc", shares, 1000)).first()[0] or []) if shares else []
    return reduce(lambda n, cut: n + F.when(F.col("doc") <= cut, 1).otherwise(0), cuts, F.lit(0))


def without_places(lines: Column, places: Column) -> Column:
    """``lines`` less those at the ascending ``places``: the stretches between
    them, so that the work follows the number of lines."""
    starts = F.concat(F.array(F.lit(0)), F.transform(places, lambda p: p + 1))
    ends = F.concat(places, F.array(F.size(lines)))
    gaps = F.arrays_zip(starts.alias("start"), ends.alias("end"))
    return F.flatten(F.transform(gaps, lambda g: F.slice(lines, g["start"] + 1, g["end"] - g["start"])))


def drop_repeated_lines(docs: DataFrame, min_chars: int = MIN_CHARS, min_docs: int = MIN_DOCS, batches: int = BATCHES) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text, any more): ``document``, the
    row itself as a struct, ``kept_text``, ``n_lines`` and ``n_dropped``.

    A null or empty text is one empty line.  Rows without an id count as one
    document with the smallest id, and so do rows that share an id; each loses
    its own lines only.  Column names in ``docs`` don't matter otherwise."""
    doc = F.coalesce(docs["doc_id"], F.lit(NO_ID))
    one_text_each = docs.select(doc.alias("doc")).groupBy("doc").count().where("count > 1").isEmpty()
    rows = docs.select(
        F.struct(*[docs[c] for c in docs.columns]).alias("document"),
        doc.alias("doc"),
        (F.lit("") if one_text_each else F.md5(F.coalesce(docs["text"], F.lit("")).cast("binary"))).alias("version"),
        F.split(F.coalesce(docs["text"], F.lit("")), "\n", -1).alias("lines"),
    )
    ids = rows.select("doc")
    keyed = keyed_lines(rows.select(*TEXT, "lines"), min_chars).withColumn("batch", batch_of(ids, batches))
    keyed = write_through(keyed, "line-keys")
    holding = keyed if one_text_each else keyed.select(*KEY, "doc", "batch").distinct()
    repeated = line_runs(holding, batches).where(F.col("n_docs") >= min_docs).select(*KEY, "holder")
    dropped = (
        keyed.join(repeated, KEY)
        .where("doc <> holder")
        .groupBy(*TEXT)
        .agg(F.sort_array(F.flatten(F.collect_list("places"))).alias("places"))
    )
    none = F.col("places").isNull()
    return rows.join(dropped, TEXT, "left").select(
        "document",
        F.when(none, F.coalesce("document.text", F.lit(""))).otherwise(F.array_join(without_places(F.col("lines"), F.col("places")), "\n")).alias("kept_text"),
        F.size("lines").cast("long").alias("n_lines"),
        F.when(none, 0).otherwise(F.size("places")).cast("long").alias("n_dropped"),
    )


def documents_without_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many lines each document of the corpus loses, and a digest of what stays."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    return drop_repeated_lines(docs).select(
        "document.doc_id", "n_lines", "n_dropped", F.sha2(F.col("kept_text").cast("binary"), 256).alias("kept_sha256")
    )
