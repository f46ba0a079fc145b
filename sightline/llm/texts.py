"""Runs a Python function over the texts of a table in Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

#: Takes the UTF-8 bytes of some texts, gives one tuple of results for each.
TextWork = Callable[[list[bytes]], Iterator[tuple]]


def map_texts(docs: DataFrame, results: StructType, start: Callable[[], TextWork], keep_text: bool = False) -> DataFrame:
    """One row per row of ``docs``: ``document``, the row itself as a struct
    (without its text unless ``keep_text``), and the fields of ``results``.

    ``start`` is called once per task.  A null text is given as empty."""
    kept = [f for f in docs.schema.fields if keep_text or f.name != "text"]
    schema = StructType([StructField("document", StructType(kept), False), *results.fields])
    target = to_arrow_schema(schema)
    documents = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("document"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        work = start()
        for batch in batches:
            rows = batch.column(0)
            texts = [t or b"" for t in rows.field("text").cast(pa.binary()).to_pylist()]
            document = pa.StructArray.from_arrays([rows.field(f.name) for f in kept], fields=list(target.field(0).type))
            columns = list(zip(*work(texts), strict=True)) or [()] * len(results)
            yield pa.RecordBatch.from_arrays([document, *(pa.array(c, target.field(k + 1).type) for k, c in enumerate(columns))], schema=target)

    return documents.mapInArrow(run, schema)
