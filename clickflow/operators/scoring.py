"""Bot scoring from click behaviour, learnt from reviewed labels.

Features are per-user aggregates (one hash aggregation over the events):
volume, click and zero-duration shares, page diversity, referrer share,
mean log duration and the user's dominant user-agent family, one-hot
encoded. A logistic regression from Spark MLlib is trained on labelled users
outside a held-out fold and scores every active user.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

NUMERIC_FEATURES = ("log_events", "click_share", "zero_share", "page_diversity",
                    "referrer_share", "mean_log_duration")


def user_features(events: DataFrame) -> DataFrame:
    """One row per non-null user_id with behaviour features."""
    ev = events.where(F.col("user_id").isNotNull()).select(
        "user_id", "action", "page_url", "duration_ms", "referrer",
        F.substring_index(F.coalesce("user_agent", F.lit("")), "/", 1).alias("agent"))
    per_user = (ev.groupBy("user_id")
                .agg(F.count(F.lit(1)).alias("events"),
                     F.count(F.when(F.col("action") == "click", 1)).alias("clicks"),
                     F.count(F.when(F.col("duration_ms") == 0, 1)).alias("zero"),
                     F.approx_count_distinct("page_url").alias("pages"),
                     F.count(F.when(F.length("referrer") > 0, 1)).alias("referred"),
                     F.avg(F.log1p(F.greatest(F.col("duration_ms"), F.lit(0)))).alias("mld")))
    agents = (ev.groupBy("user_id", "agent").agg(F.count(F.lit(1)).alias("n"))
              .groupBy("user_id").agg(F.max_by("agent", F.struct("n", "agent")).alias("agent")))
    return (per_user.join(agents, "user_id")
            .select("user_id", "agent",
                    F.log1p("events").alias("log_events"),
                    (F.col("clicks") / F.col("events")).alias("click_share"),
                    (F.col("zero") / F.col("events")).alias("zero_share"),
                    (F.col("pages") / F.col("events")).alias("page_diversity"),
                    (F.col("referred") / F.col("events")).alias("referrer_share"),
                    F.coalesce("mld", F.lit(0.0)).alias("mean_log_duration")))


def held_out(user_id_col, folds: int = 5):
    """Users whose id falls in fold 0 are held out from training."""
    return F.pmod(user_id_col, F.lit(folds)) == 0


def train(features: DataFrame, labels: DataFrame) -> PipelineModel:
    """Fit on labelled users outside the held-out fold; their labels only."""
    train_set = (features.join(labels.select(F.col("user_id").cast("int").alias("user_id"),
                                             F.col("is_bot").cast("double").alias("label")),
                               "user_id")
                 .where(~held_out(F.col("user_id"))))
    pipeline = Pipeline(stages=[
        StringIndexer(inputCol="agent", outputCol="agent_ix", handleInvalid="keep"),
        OneHotEncoder(inputCol="agent_ix", outputCol="agent_vec", handleInvalid="keep"),
        VectorAssembler(inputCols=list(NUMERIC_FEATURES), outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="scaled"),
        VectorAssembler(inputCols=["scaled", "agent_vec"], outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", regParam=0.01,
                           maxIter=100),
    ])
    return pipeline.fit(train_set)


def score(model: PipelineModel, features: DataFrame) -> DataFrame:
    return (model.transform(features)
            .select("user_id", vector_to_array("probability")[1].alias("bot_score")))
