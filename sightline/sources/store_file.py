"""The one JSON file that the account service starts from.

``users.json`` is a single object mapping each email to its record, ``{email:
{"email", "password", "username"}}``.  Spark's writers make folders of part
files, so the entries are rendered and sorted as such parts first; one task then
streams them into a file beside the target and renames it.  An existing
file is thus replaced only by a complete one.  That task copies bytes in chunks
and holds no more than one chunk.

Reading splits the file between entries, so its parts are read in parallel
however long it is.
"""

from __future__ import annotations

import json
import re
import uuid

import pyarrow as pa
import pyarrow.fs
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sightline.operators.scan import Agg, prefix_scan
from sightline.session import new_work_dir

STORE_FILE = "users.json"
RECORD = ["email", "password", "username"]
BETWEEN = ", "  # stands between entries
CHUNK_BYTES = 1 << 20


def _entries(batches):
    for batch in batches:
        rows = batch.select(RECORD).to_pylist()
        yield pa.RecordBatch.from_arrays([pa.array([f"{json.dumps(r['email'])}: {json.dumps(r)}" for r in rows], pa.string())], names=["value"])


def write_store_file(accounts: DataFrame, order: list[str | Column], target_dir: str) -> str:
    """Write ``accounts`` (email, password, username, none null) sorted by
    ``order`` as ``users.json`` in ``target_dir``; returns the file's path.

    No accounts give ``{}``.  A task that is lost half-way leaves a hidden
    unfinished file behind and starts again."""
    spark = accounts.sparkSession
    parts_dir = new_work_dir(spark, "store-entries")
    accounts.orderBy(*order).mapInArrow(_entries, "value string").write.option("lineSep", BETWEEN).text(parts_dir)
    parts = sorted(spark.read.text(parts_dir).inputFiles(), key=lambda path: int(re.search(r"part-(\d+)[^/]*$", path)[1]))

    def join_parts(batches):
        for batch in batches:
            if not batch.num_rows:
                continue
            store, root = pyarrow.fs.FileSystem.from_uri(target_dir)
            store.create_dir(root, recursive=True)
            unfinished = f"{root}/.{STORE_FILE}.{uuid.uuid4().hex}"
            with store.open_output_stream(unfinished) as out:
                out.write(b"{")
                held = b""  # the last bytes read, which no entry may follow
                for part in parts:
                    source, path = pyarrow.fs.FileSystem.from_uri(part)
                    with source.open_input_stream(path) as file:
                        while chunk := file.read(CHUNK_BYTES):
                            held += chunk
                            out.write(held[: -len(BETWEEN)])
                            held = held[-len(BETWEEN) :]
                out.write(b"}")
            store.move(unfinished, f"{root}/{STORE_FILE}")
            yield batch

    spark.range(1, numPartitions=1).mapInArrow(join_parts, "id long").collect()
    return f"{target_dir.rstrip('/')}/{STORE_FILE}"


#: What stands between entries, up to the next email: how the file is split.
SPLIT = f'}}{BETWEEN}"'
#: An entry's text up to its closing brace ends with its username.
ENDS_WITH_USERNAME = r'"username": "(?:[^"\\]|\\.)*+"\z'


def read_store_file(spark: SparkSession, path: str) -> DataFrame:
    """The entries of a file that :func:`write_store_file` wrote: ``position``
    (from 0), ``entry`` (its text, from the email's opening quote to the closing
    brace), email, password and username.

    Raises ``ValueError`` if there is no such file."""
    try:
        text = spark.read.option("lineSep", SPLIT).text(path)
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            raise ValueError("File not found") from error
        raise
    value = F.col("value")
    pieces = text.select(
        "value", F.lit(0).alias("file"), F.col("_metadata.file_block_start").alias("start"), F.monotonically_increasing_id().alias("piece")
    )
    # a value may end with "}, " itself, which its closing quote then follows; nothing is left of the entry if that was the username
    whole = ((value == "") | value.rlike(ENDS_WITH_USERNAME)).cast("long")
    numbered = prefix_scan(pieces, ["file"], "start", [Agg("position", "sum", whole, inclusive=False)], block=F.col("start"), tie_breakers=["piece"])
    in_order = F.array_sort(F.collect_list(F.struct("start", "piece", "value")))
    joined = numbered.groupBy("position").agg(F.array_join(F.transform(in_order, lambda p: p["value"]), SPLIT).alias("value"))
    # the first entry still has the file's opening brace, the last one both closing braces
    started = F.when(F.col("position") == 0, F.expr("substring(value, 2)")).otherwise(F.concat(F.lit('"'), value))
    entry = F.when(value.rlike(ENDS_WITH_USERNAME), F.concat(started, F.lit("}"))).otherwise(F.expr("left(started, length(started) - 1)"))
    entries = joined.where(value != "{}").withColumn("started", started).select("position", entry.alias("entry"))
    record = F.map_values(F.from_json(F.concat(F.lit("{"), "entry", F.lit("}")), "map<string, struct<email: string, password: string, username: string>>"))[0]
    return entries.withColumn("record", record).select("position", "entry", *[F.col(f"record.{c}").alias(c) for c in RECORD])
