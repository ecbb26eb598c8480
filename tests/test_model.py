"""The win model ranks later closed opportunities better than chance."""

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from specflow.plans.opportunities import live_opportunities, opportunity_win_model


def test_win_model_quality(spark, sf001):
    scored = opportunity_win_model(spark, sf001)
    labels = live_opportunities(spark, sf001).select("Id", F.col("IsWon").cast("double").alias("label"))
    joined = scored.join(labels, "Id")
    assert joined.count() >= 200
    assert joined.where((F.col("win_probability") < 0) | (F.col("win_probability") > 1)).count() == 0
    auc = BinaryClassificationEvaluator(rawPredictionCol="win_probability", labelCol="label").evaluate(joined)
    assert auc >= 0.70
