"""Win-probability model for closed opportunities (Spark ML logistic regression).

Features come only from the opportunity and its account at creation time:
amount, lead source, type, and the account's industry, revenue and head
count.  Numbers enter as log1p with a missing-value flag; categories are
one-hot encoded with an extra slot for values unseen in training.  Stage,
probability, closing flags and later dates are never used.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

NUMERIC_FEATURES = ("Amount", "AnnualRevenue", "NumberOfEmployees")
CATEGORY_FEATURES = ("LeadSource", "Type", "industry")


def feature_frame(rows: DataFrame) -> DataFrame:
    """Model inputs: log-scaled numbers with missing flags, categories with a 'none' level."""
    numeric = []
    for name in NUMERIC_FEATURES:
        value = F.col(name).cast("double")
        numeric += [
            F.log1p(F.greatest(F.coalesce(value, F.lit(0.0)), F.lit(0.0))).alias(f"{name}_log"),
            value.isNull().cast("double").alias(f"{name}_missing"),
        ]
    categories = [F.coalesce(F.col(c), F.lit("(none)")).alias(f"{c}_level") for c in CATEGORY_FEATURES]
    return rows.select("*", *numeric, *categories)


def win_pipeline() -> Pipeline:
    """Indexing, one-hot encoding, assembly and logistic regression as one pipeline."""
    indexers = [StringIndexer(inputCol=f"{c}_level", outputCol=f"{c}_index", handleInvalid="keep") for c in CATEGORY_FEATURES]
    encoder = OneHotEncoder(
        inputCols=[f"{c}_index" for c in CATEGORY_FEATURES],
        outputCols=[f"{c}_onehot" for c in CATEGORY_FEATURES],
        handleInvalid="keep",
    )
    inputs = [f"{n}_{s}" for n in NUMERIC_FEATURES for s in ("log", "missing")] + [f"{c}_onehot" for c in CATEGORY_FEATURES]
    assembler = VectorAssembler(inputCols=inputs, outputCol="features")
    regression = LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01)
    return Pipeline(stages=[*indexers, encoder, assembler, regression])


def fit_and_score(train: DataFrame, score: DataFrame, key: str = "Id") -> DataFrame:
    """Fit on ``train`` (column ``label``) and return ``key, win_probability`` for ``score``."""
    model = win_pipeline().fit(feature_frame(train))
    scored = model.transform(feature_frame(score))
    return scored.select(key, vector_to_array("probability")[1].alias("win_probability"))
