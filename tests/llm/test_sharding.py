"""Shards hold near-equal bytes, every row has a slot, and slots have no gaps."""

import os
import zlib
from collections import defaultdict

import pytest

from sightline.llm.sharding import assign_shards, corpus_shards

SCHEMA = "doc_id long, text string, lang string, source string"


def loads(rows):
    shards = defaultdict(list)
    for r in rows:
        shards[r.shard].append(r)
    for held in shards.values():
        assert sorted(r.slot for r in held) == list(range(len(held)))
    return {k: sum(r.size for r in v) for k, v in shards.items()}


@pytest.mark.parametrize("shards", [1, 5, 8])
def test_even_bytes_with_hot_values(spark, shards):
    # a third of the rows are copies that share every dimension but the id
    docs = [(k, "copy " * 20 if k % 3 == 0 else "x" * (k % 400), "en", "hot" if k % 3 == 0 else f"s{k % 7}") for k in range(4000)]
    rows = assign_shards(spark.createDataFrame(docs, SCHEMA), shards).collect()
    assert {r.doc_id: (r.size, r.text_crc32) for r in rows} == {k: (len(t) + 16, zlib.crc32(t.encode())) for k, t, *_ in docs}
    sizes = loads(rows)
    mean = sum(sizes.values()) / shards
    assert len(sizes) == shards and all(abs(s - mean) < 500 + 0.03 * mean for s in sizes.values())


def test_odd_tables(spark):
    assert assign_shards(spark.createDataFrame([], SCHEMA)).collect() == []
    odd = [(1, None, None, None), (1, None, None, None), (None, "é", "fr", "a"), (2, "", "en", "b")]
    rows = assign_shards(spark.createDataFrame(odd, SCHEMA), 3).collect()
    assert sorted(r.size for r in rows) == [16, 16, 16, 18]
    loads(rows)


def test_whole_corpus(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    rows = corpus_shards(spark, folder).collect()
    sizes = loads(rows)
    assert set(sizes) == set(range(40)) and {r.law for r in rows} == {"bytes"}
    assert len(rows) == spark.read.parquet(f"{folder}/documents.parquet").count()
    mean, longest = sum(sizes.values()) / 40, max(r.size for r in rows)
    assert max(sizes.values()) - mean <= longest and mean - min(sizes.values()) <= longest
