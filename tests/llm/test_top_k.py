"""The search against all inner products."""

import math
import os

import pytest

from sightline.llm import top_k
from sightline.llm.top_k import nearest_vectors, search


def expected(queries, candidates, k):
    out = set()
    for q, v in queries:
        scored = sorted((-sum(a * b for a, b in zip(v, w, strict=False)), c) for c, w in candidates if c != q)
        out |= {(q, n + 1, c, -s) for n, (s, c) in enumerate(scored[:k])}
    return out


@pytest.mark.parametrize("block", [1000, 7])
def test_ties_and_blocks(spark, monkeypatch, block):
    for name in ("QUERY_BLOCK", "CANDIDATE_BLOCK", "STRIP"):
        monkeypatch.setattr(top_k, name, block)
    vectors = [(k, [k % 3 - 1, k * k % 5 - 2, 0]) for k in range(60)] + [(100, []), (101, [1])]
    df = spark.createDataFrame(vectors, "vec_id long, vector array<long>")
    queries = df.where("vec_id % 4 = 0")
    found = {tuple(r) for r in search(queries, df, 5).collect()}
    assert found == expected([v for v in vectors if v[0] % 4 == 0], vectors, 5)


def test_odd_tables(spark):
    df = spark.createDataFrame([(0, [1]), (None, [5])], "vec_id long, vector array<long>")
    assert search(df, df).collect() == [] and search(df.limit(0), df.limit(0)).collect() == []


def test_whole_table(spark, data_dir, tmp_path):
    rows = spark.read.parquet(os.path.join(data_dir, "sf0.01", "embeddings.parquet")).collect()
    whole = [(r.vec_id, [math.floor(64 * x) for x in r.embedding]) for r in rows]
    odd = [(10**6, None, 1), (10**6 + 20, [None] * 64, 1), (10**6 + 40, [math.nan] * 64, 1), (10**6 + 60, [math.inf] * 64, 1)]
    table = spark.createDataFrame([tuple(r) for r in rows] + odd, "vec_id long, embedding array<float>, label int")
    table.write.parquet(str(tmp_path / "embeddings.parquet"))
    assert {tuple(r) for r in nearest_vectors(spark, str(tmp_path)).collect()} == expected([v for v in whole if v[0] % 20 == 0], whole, 20)
