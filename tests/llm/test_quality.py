"""The classifier on held-out labels, and the estimate on made-up votes."""

import os

import numpy as np
from pyspark.sql import functions as F

from sightline.llm.quality import ABSTAINS, estimate, judge, judged_documents, learn


def test_estimate_finds_reliable_labellers():
    rng = np.random.default_rng(1)
    truth = rng.random(20_000) < 0.2
    sees = lambda hit, false: np.where(truth, rng.random(20_000) < hit, rng.random(20_000) < false).astype(int)
    votes = np.stack([np.where(rng.random(20_000) < 0.9, ABSTAINS, truth), sees(0.9, 0.02), sees(0.85, 0.05), sees(0.3, 0.3)], axis=1)
    patterns, at, counts = np.unique(votes, axis=0, return_inverse=True, return_counts=True)
    assert ((estimate(patterns, counts.astype(float))[at] > 0.5) == truth).mean() > 0.95


def test_heuristics_count_beside_people():
    patterns = np.array([(p, a, b) for p in (ABSTAINS, 0, 1) for a in (0, 1) for b in (0, 1)])
    agreed = patterns[:, 1] == patterns[:, 2]
    faulty = dict(zip(map(tuple, patterns.tolist()), estimate(patterns, np.where(agreed, 500.0, 20.0)), strict=True))
    for people in (0, 1):
        assert faulty[people, 0, 0] < faulty[people, 1, 1]
    assert faulty[0, 0, 0] < 0.02 and faulty[1, 1, 1] > 0.98


def test_unlabelled_documents_count_beside_many_labels(spark):
    # made-up texts: people have only seen clean ones, more of them than the sample holds
    clean = "It was the best part of the day for us and that is how it went with number {}."
    junk = "### | $$$ | *** | >>> | %%% | ### | {} | $$$ | *** | >>> | %%% | ###"
    docs = spark.createDataFrame([(k, (junk if k >= 600 else clean).format(k)) for k in range(800)], "doc_id long, text string")
    labels = spark.createDataFrame([(k, 1, 0) for k in range(500)], "doc_id long, quality int, toxic int")
    rows = judge(docs, learn(docs, labels, sample=300)).collect()
    assert all(r.keep == (r.document.doc_id < 600) for r in rows)


def test_held_out_accuracy(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.1")
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{folder}/labels.parquet").dropna()
    held_out = F.xxhash64("doc_id") % 3 == 0
    scored = judge(docs, learn(docs, labels.where(~held_out))).select("document.doc_id", "keep")
    counts = {(r.clean, r.keep): r["count"] for r in scored.join(labels.where(held_out), "doc_id").groupBy(((F.col("quality") == 1) & (F.col("toxic") == 0)).alias("clean"), "keep").count().collect()}
    clean, faulty = (sum(counts.get((c, k), 0) for k in (True, False)) for c in (True, False))
    assert clean > 500 and counts[True, True] / clean > 0.99
    assert faulty > 100 and counts[False, False] / faulty > 0.95


def test_odd_tables(spark):
    schema = "doc_id long, text string, keep string, junk int"
    odd = spark.createDataFrame([(1, None, "x", 1), (None, "", "x", 2), (2, "Some plain words.", "x", 3), (2, "Some plain words.", "x", 3)], schema)
    none = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    some = spark.createDataFrame([(2, 1, 0), (2, 1, 0), (None, 1, 0), (3, None, None)], "doc_id long, quality int, toxic int")
    for labels in (none, some):
        rows = judge(odd, learn(odd, labels)).collect()
        assert len(rows) == 4 and all(r.keep for r in rows) and rows[0].document.junk == 1
    assert judge(odd.limit(0), learn(odd.limit(0), none)).collect() == []


def test_every_document_is_judged(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    assert judged_documents(spark, folder).count() == spark.read.parquet(f"{folder}/documents.parquet").count()
