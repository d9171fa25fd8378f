"""Predict at entry time whether a visit will bounce."""

from __future__ import annotations

from datetime import date

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weirhouse.functions.times import date_to_epoch_seconds
from weirhouse.plans.traffic.visits import TRAIL, label_entries
from weirhouse.sources.click_logs import decode_page_views
from weirhouse.sources.feeds import APP_LOG
from weirhouse.storage import materialize, materialize_with_metrics, create_scratch_dir

HOLDOUT_FROM = date(2024, 3, 5)

# Use only features known at entry time. JSON encoding keeps null distinct from any string.
_FEATURES = {
    "channel": "to_json(array(ch))",
    "landing_page": "to_json(array(page_id))",
    "channel_and_page": "to_json(array(ch, page_id))",
    "claims_new": "to_json(array(is_new))",
}
_PREDICTORS = ("ch", "page_id", "is_new")
_NUM_HASHED_FEATURES = 1 << 14
# L2 regularization strength, expressed as a weight in training rows.
_SHRINKAGE = 4.0


def _hash_features(entries: DataFrame) -> DataFrame:
    """Add a ``features`` vector. Hashing needs no vocabulary, so unseen values can be scored."""
    features_df = entries.withColumns(
        {name: F.expr(expr) for name, expr in _FEATURES.items()}
    )
    hasher = FeatureHasher(
        inputCols=list(_FEATURES),
        outputCol="features",
        numFeatures=_NUM_HASHED_FEATURES,
    )
    return hasher.transform(features_df)


def train_bounce_model(entries: DataFrame) -> LogisticRegressionModel:
    """Fit a logistic regression to entries, using ``bounced`` as the label.

    Entries with the same predictors and label are aggregated into one weighted row,
    so the cost of an optimizer iteration is independent of traffic volume.
    """
    counts = entries.groupBy(*_PREDICTORS, "bounced").agg(F.count("*").alias("weight"))
    # Add one pseudo-observation per class so the model is defined for any input, even if empty.
    prior = entries.sparkSession.range(0, 2, 1, 1).selectExpr(
        "id = 1 AS bounced", "1L AS weight"
    )
    training_df, metrics = materialize_with_metrics(
        counts.unionByName(prior, allowMissingColumns=True), weight=F.sum("weight")
    )
    estimator = LogisticRegression(
        weightCol="weight",
        regParam=_SHRINKAGE / metrics["weight"],
        standardization=False,
        tol=1e-4,
    )
    return estimator.fit(
        _hash_features(training_df).withColumn("label", F.col("bounced").cast("double"))
    )


def score_entries(entries: DataFrame, model: LogisticRegressionModel) -> DataFrame:
    """Add a ``risk`` column with each entry's predicted bounce probability, from 0 to 1."""
    predictions = model.transform(_hash_features(entries))
    return predictions.select(
        *entries.columns, vector_to_array("probability")[1].alias("risk")
    )


def run_bounce_risk(
    spark: SparkSession,
    logs_path: str,
    model_path: str,
    holdout_start_date: date = HOLDOUT_FROM,
) -> DataFrame:
    """Train on pre-holdout entries, save to the new directory ``model_path``, and score the holdout."""
    views = decode_page_views(APP_LOG.read(spark, logs_path), _PREDICTORS).select(
        *TRAIL, *_PREDICTORS
    )
    entries = materialize(label_entries(materialize(views)))
    is_training = F.col("ts") < date_to_epoch_seconds(holdout_start_date) * 1_000
    train_bounce_model(entries.filter(is_training)).save(model_path)
    predictions = score_entries(
        entries.filter(~is_training), LogisticRegressionModel.load(model_path)
    )
    return predictions.select("seq", "mid", "bounced", "risk")


def bounce_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the predicted bounce risk and actual outcome of each holdout entry."""
    return run_bounce_risk(
        spark, APP_LOG.path(data_dir), f"{create_scratch_dir(spark)}/model"
    )
