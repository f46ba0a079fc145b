"""Rating prediction from review text.

A Spark ML pipeline learns a review's rating from its words on the collected
reviews whose rating reads as a number, and scores the reviews that show no
rating.  Training is distributed (hashed term frequencies, IDF and a
regularised linear regression fit by tree aggregation), and scoring is a
plain projection, so both grow with the data.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import IDF, HashingTF, RegexTokenizer
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sightline.operators.materialize import write_through
from sightline.plans import reports
from sightline.plans import reviews as R

NUM_FEATURES = 1 << 18
SPLIT_SEED = 42


def rating_pipeline() -> Pipeline:
    return Pipeline(
        stages=[
            RegexTokenizer(inputCol="content", outputCol="words", pattern="\\s+", toLowercase=True),
            HashingTF(inputCol="words", outputCol="tf", numFeatures=NUM_FEATURES),
            IDF(inputCol="tf", outputCol="features", minDocFreq=2),
            LinearRegression(featuresCol="features", labelCol="label", regParam=0.1, elasticNetParam=0.0, maxIter=50),
        ]
    )


def labelled_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Collected reviews with ``label`` (the numeric rating, null when the
    review shows none)."""
    rows = reports._rated(R.collect_all_reviews(spark, tables_dir))
    # model fitting passes over its input several times: compute it once
    return write_through(rows.withColumn("label", F.col("rating_value")), "labelled-reviews")


def fit_rating_model(rated: DataFrame) -> PipelineModel:
    return rating_pipeline().fit(rated.where(F.col("label").isNotNull() & (F.col("content") != "")))


def clip_rating(c):
    return F.least(F.greatest(c, F.lit(0.0)), F.lit(5.0))


def held_out_error(spark: SparkSession, tables_dir: str, fraction: float = 0.2) -> DataFrame:
    """Root mean squared error of the model on a held-out share of the rated
    reviews, next to that of always predicting the training mean."""
    rated = labelled_reviews(spark, tables_dir).where(F.col("label").isNotNull() & (F.col("content") != ""))
    train, test = rated.randomSplit([1 - fraction, fraction], seed=SPLIT_SEED)
    model = fit_rating_model(train)
    mean = train.agg(F.avg("label")).first()[0]
    scored = model.transform(test).withColumn("prediction", clip_rating(F.col("prediction")))
    return scored.agg(
        F.sqrt(F.avg(F.pow(F.col("prediction") - F.col("label"), 2))).alias("rmse"),
        F.sqrt(F.avg(F.pow(F.lit(mean) - F.col("label"), 2))).alias("baseline_rmse"),
        F.count(F.lit(1)).alias("n_test"),
    )


def review_rating_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted ratings (0 to 5) of collected reviews without a numeric
    rating, from a model trained on those with one."""
    reviews = labelled_reviews(spark, tables_dir)
    model = fit_rating_model(reviews)
    unrated = reviews.where(F.col("label").isNull() & (F.col("content") != ""))
    scored = model.transform(unrated)
    return scored.select(
        "source", "place_id", "snapshot_seq", "item_pos", "content",
        clip_rating(F.col("prediction")).alias("predicted_rating"),
    )
