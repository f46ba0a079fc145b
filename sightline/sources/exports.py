"""Review CSV files: rendering collected reviews as the files the collectors
write, and reading earlier files back.

The collectors write ``reviews_<source>.csv``: UTF-8 with a byte order mark,
a header, and one line per review.  Diningcode and kakaomap files have
``rating,date,content`` and LF line ends; navermap files add
``visit_time,reservation,wait_time`` and end lines with CRLF.  A field is
quoted (inner quotes doubled) exactly when it holds a comma, quote, CR or LF.

Rendering is Spark expressions; one body per (source, place) is gathered
with ``collect_list``, which is bounded by the collection rules (a row target
or a single capture per place).  Reading back parses each file body in a
task with a small CSV record reader that keeps only records whose line end
is present, so a truncated file yields its complete records and is reported.
"""

from __future__ import annotations

import hashlib
import re

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sightline.operators.materialize import write_through
from sightline.sources.tables import read_table

BOM = "\ufeff"  # byte order mark the collectors put first
SHORT_COLUMNS = ["rating", "date", "content"]
NAVERMAP_COLUMNS = ["rating", "date", "content", "visit_time", "reservation", "wait_time"]
ALL_COLUMNS = NAVERMAP_COLUMNS


def csv_field(c: Column) -> Column:
    text = F.coalesce(c.cast("string"), F.lit(""))
    quoted = F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.when(text.rlike('[,"\\r\\n]'), quoted).otherwise(text)


def csv_file_name(source: Column) -> Column:
    return F.concat(F.lit("reviews_"), source, F.lit(".csv"))


def csv_start(source: Column) -> Column:
    """Byte order mark and header line of a source's file."""
    header = F.when(source == "navermap", F.lit(",".join(NAVERMAP_COLUMNS) + "\r\n")).otherwise(
        F.lit(",".join(SHORT_COLUMNS) + "\n")
    )
    return F.concat(F.lit(BOM), header)


def render_csv_bodies(reviews: DataFrame, order=("snapshot_seq", "item_pos")) -> DataFrame:
    """One CSV body per (source, place_id) from review rows (source,
    place_id, rating as text, date, content, the navermap visit columns, and
    the columns of ``order``, by which a file's lines are sorted)."""
    is_naver = F.col("source") == "navermap"
    short_line = F.concat_ws(",", *[csv_field(F.col(c)) for c in SHORT_COLUMNS])
    long_line = F.concat_ws(",", *[csv_field(F.col(c)) for c in NAVERMAP_COLUMNS])
    line = F.when(is_naver, F.concat(long_line, F.lit("\r\n"))).otherwise(F.concat(short_line, F.lit("\n")))
    lines = reviews.select("source", "place_id", F.struct(*order, line.alias("line")).alias("l"))
    grouped = lines.groupBy("source", "place_id").agg(
        F.count(F.lit(1)).alias("n_rows"), F.array_sort(F.collect_list("l")).alias("ls")
    )
    body = F.concat(csv_start(F.col("source")), F.array_join(F.transform("ls", lambda x: x["line"]), ""))
    return grouped.select(
        "source", "place_id", csv_file_name(F.col("source")).alias("file_name"),
        F.col("n_rows").cast("bigint").alias("n_rows"), body.alias("body"),
    )


SAVED_FILES = "source string, place_id string, file_name string, n_rows long, n_bytes long, sha256 string"
_UNSAFE_IN_PATHS = re.compile(r"""[\x00-\x1f"#%'*/:=?\\\x7f{\[\]^]""")


def place_folder(source: str, place_id: str) -> str:
    """Folder of a place's file below the folder of all review files."""
    safe = _UNSAFE_IN_PATHS.sub(lambda m: f"%{ord(m[0]):02X}", place_id)
    return f"source={source}/place_id={safe}"


def write_review_files(bodies: DataFrame, target_dir: str) -> DataFrame:
    """Save each body (source, place_id, file_name, body) under its own name
    in its place's folder below ``target_dir``, and list the files as read back:
    data records, bytes and SHA-256.

    Spark's own writers choose file names themselves, so the tasks write
    through Arrow's file systems (local or shared folders, HDFS, object stores).
    A file is written whole; a task that runs again writes the same bytes."""

    def save(batches):
        store, root = pyarrow.fs.FileSystem.from_uri(target_dir)
        for batch in batches:
            saved = []
            for row in batch.to_pylist():
                folder = f"{root}/{place_folder(row['source'], row['place_id'])}"
                path = f"{folder}/{row['file_name']}"
                store.create_dir(folder, recursive=True)
                with store.open_output_stream(path) as out:
                    out.write(row["body"].encode("utf-8"))
                with store.open_input_stream(path) as file:
                    data = file.read()
                records, _ = parse_csv_records(data.decode("utf-8").removeprefix(BOM))
                saved.append((row["source"], row["place_id"], row["file_name"], len(records) - 1, len(data), hashlib.sha256(data).hexdigest()))
            columns = list(zip(*saved)) or [()] * 6
            types = [pa.string(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.string()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, types)],
                names=["source", "place_id", "file_name", "n_rows", "n_bytes", "sha256"],
            )

    files = bodies.select("source", "place_id", "file_name", "body").mapInArrow(save, SAVED_FILES)
    return write_through(files, "review-files")


# --- reading back ----------------------------------------------------------------

_FIELD = re.compile(r'"((?:[^"]|"")*)"|([^,\r\n"]*)')


def parse_csv_records(text: str) -> tuple[list, bool]:
    """Complete records of a CSV text and whether it ended cleanly.  A record
    counts only when its line end is present."""
    records = []
    pos = 0
    n = len(text)
    while pos < n:
        fields = []
        while True:
            m = _FIELD.match(text, pos)
            if m.group(1) is not None:
                fields.append(m.group(1).replace('""', '"'))
            else:
                fields.append(m.group(2))
            pos = m.end()
            if pos >= n:
                return records, False
            ch = text[pos]
            if ch == ",":
                pos += 1
                continue
            if ch == "\n":
                pos += 1
                break
            if ch == "\r" and pos + 1 < n and text[pos + 1] == "\n":
                pos += 2
                break
            return records, False  # malformed: stop reading here
        records.append(fields)
    return records, True


EXPORT_ROWS = T.StructType(
    [
        T.StructField("export_id", T.LongType()),
        T.StructField("source", T.StringType()),
        T.StructField("place_id", T.StringType()),
        T.StructField("exported_at", T.TimestampType()),
        T.StructField("status", T.StringType()),  # null, null_body, truncated
        T.StructField("row_no", T.IntegerType()),
    ]
    + [T.StructField(c, T.StringType()) for c in ALL_COLUMNS]
)


def _export_batches(batches):
    for batch in batches:
        bodies = batch.column("body").to_pylist()
        take, status, row_no = [], [], []
        values = {c: [] for c in ALL_COLUMNS}

        def emit(row, st, no, rec=None, header=None):
            take.append(row)
            status.append(st)
            row_no.append(no)
            for c in ALL_COLUMNS:
                if rec is None or header is None or c not in header:
                    values[c].append(None)
                else:
                    i = header[c]
                    values[c].append(rec[i] if i < len(rec) else None)

        for row, body in enumerate(bodies):
            if body is None:
                emit(row, "null_body", None)
                continue
            text = body[1:] if body.startswith(BOM) else body
            records, clean = parse_csv_records(text)
            if not records:
                emit(row, None if clean else "truncated", None)
                continue
            header = {name: i for i, name in enumerate(records[0])}
            if not clean:
                emit(row, "truncated", None)
            for no, rec in enumerate(records[1:], start=1):
                emit(row, None, no, rec, header)
        idx = pa.array(take, pa.int64())
        arrays = [batch.column(n).take(idx) for n in ("export_id", "source", "place_id", "exported_at")]
        arrays += [pa.array(status, pa.string()), pa.array(row_no, pa.int32())]
        arrays += [pa.array(values[c], pa.string()) for c in ALL_COLUMNS]
        yield pa.RecordBatch.from_arrays(arrays, names=EXPORT_ROWS.names)


def parse_exports(exports: DataFrame) -> DataFrame:
    """One row per complete data record of each export (``row_no`` from 1),
    plus one row with ``row_no`` null for a null or truncated export."""
    cols = exports.select("export_id", "source", "place_id", "exported_at", "body")
    return cols.mapInArrow(_export_batches, EXPORT_ROWS)


def load_review_exports(spark: SparkSession, tables_dir: str) -> DataFrame:
    parsed = parse_exports(read_table(spark, tables_dir, "review_exports"))
    return parsed.where(F.col("row_no").isNotNull()).select("export_id", "source", "place_id", "row_no", *ALL_COLUMNS)


def export_problems(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Null and truncated exports with their reason."""
    parsed = parse_exports(read_table(spark, tables_dir, "review_exports"))
    return parsed.where(F.col("status").isNotNull()).select("export_id", "source", "place_id", F.col("status").alias("reason"))


def latest_exports(spark: SparkSession, tables_dir: str, source: str) -> DataFrame:
    """export_id of each place's latest export with a body (largest
    exported_at, ties larger export_id)."""
    exports = read_table(spark, tables_dir, "review_exports").where(
        (F.col("source") == source) & F.col("body").isNotNull()
    )
    return exports.groupBy("place_id").agg(
        F.max_by("export_id", F.struct("exported_at", "export_id")).alias("export_id")
    )


def latest_export_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each place's latest export with a body: its id and its text's SHA-256."""
    exports = read_table(spark, tables_dir, "review_exports").where(F.col("body").isNotNull())
    digests = exports.select("source", "place_id", "exported_at", "export_id", F.sha2("body", 256).alias("sha256"))
    latest = F.max(F.struct("exported_at", "export_id", "sha256")).alias("latest")
    return digests.groupBy("source", "place_id").agg(latest).select(
        "source", "place_id", F.col("latest.export_id").alias("last_export_id"), F.col("latest.sha256").alias("last_sha256")
    )
