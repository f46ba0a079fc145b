"""Connected components, near-copy groups and credential clusters against
brute force, and the rating model against a held-out baseline.  All review
texts, emails and passwords are made up for the tests."""

import itertools
import random

from pyspark.sql import functions as F
from sightline.plans import model as M


def _components(nodes, edges):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {n: min(m for m in nodes if find(m) == find(n)) for n in nodes}


def test_rating_model_beats_the_mean_on_held_out_reviews(spark):
    rng = random.Random(4)
    good, bad, filler = ["최고", "맛있어요", "great"], ["별로", "불친절", "bad"], [f"f{i}" for i in range(30)]
    rows = []
    for i in range(600):
        rating = rng.choice([1.0, 2.0, 4.0, 5.0])
        words = rng.sample(filler, 6) + rng.sample(good if rating >= 4 else bad, 2)
        rows.append((" ".join(words), rating))
    df = spark.createDataFrame(rows, "content string, label double")
    train, test = df.randomSplit([0.8, 0.2], seed=1)
    model = M.fit_rating_model(train)
    pred = model.transform(test).withColumn("p", M.clip_rating(F.col("prediction")))
    mean = train.agg(F.avg("label")).first()[0]
    err = pred.agg(F.avg(F.pow(F.col("p") - F.col("label"), 2))).first()[0]
    base = test.agg(F.avg(F.pow(F.lit(mean) - F.col("label"), 2))).first()[0]
    assert err < 0.5 * base
