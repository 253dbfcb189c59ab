"""A heart-disease risk model trained on the clean source table with Spark ML.

Features are the eleven other fields: categories one-hot encoded, measurements standardized,
Cholesterol 0 (not measured) replaced by an indicator plus the training median. The model is a
logistic regression, trained by Spark ML's distributed optimizer (a tree aggregation of
gradients), so training and scoring scale with the cluster.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearth.functions.parsing import flag_number
from hearth.plans.cleaning import Inbox
from hearth.schema import CATEGORY_COLUMNS, DATA_COLUMNS
from hearth.sources.tables import Tables

HOLDOUT_MODULUS = 5
NUMERIC_FEATURES = ["Age", "RestingBP", "Cholesterol", "MaxHR", "Oldpeak", "FastingBS"]


def features(df: DataFrame, cholesterol_fill: float) -> DataFrame:
    """Model inputs: numeric fields as doubles, a not-measured flag for Cholesterol, the categories."""
    chol = F.col("Cholesterol").cast("double")
    return df.select(
        "*",
        F.when(chol == 0, F.lit(1.0)).otherwise(F.lit(0.0)).alias("_chol_missing"),
        *[
            (F.when(chol == 0, F.lit(cholesterol_fill)).otherwise(chol) if c == "Cholesterol" else F.col(c).cast("double")).alias(f"_x_{c}")
            for c in NUMERIC_FEATURES
        ],
    )


def pipeline() -> Pipeline:
    indexers = [StringIndexer(inputCol=c, outputCol=f"_i_{c}", handleInvalid="keep") for c in CATEGORY_COLUMNS]
    encoder = OneHotEncoder(inputCols=[f"_i_{c}" for c in CATEGORY_COLUMNS], outputCols=[f"_o_{c}" for c in CATEGORY_COLUMNS], handleInvalid="keep")
    numeric = VectorAssembler(inputCols=[f"_x_{c}" for c in NUMERIC_FEATURES] + ["_chol_missing"], outputCol="_num", handleInvalid="keep")
    scaler = StandardScaler(inputCol="_num", outputCol="_num_scaled", withMean=True, withStd=True)
    assembled = VectorAssembler(inputCols=["_num_scaled"] + [f"_o_{c}" for c in CATEGORY_COLUMNS], outputCol="features")
    lr = LogisticRegression(featuresCol="features", labelCol="label", maxIter=100, regParam=0.01, elasticNetParam=0.0)
    return Pipeline(stages=[*indexers, encoder, numeric, scaler, assembled, lr])


class RiskModel:
    """A fitted pipeline plus the Cholesterol fill value learnt from the training rows."""

    def __init__(self, model: PipelineModel, cholesterol_fill: float):
        self.model = model
        self.cholesterol_fill = cholesterol_fill

    @classmethod
    def fit(cls, train: DataFrame) -> "RiskModel":
        """Train on rows with the twelve source fields (flags as integers) and no null."""
        measured = train.where(F.col("Cholesterol") != 0)
        fill = measured.agg(F.percentile_approx("Cholesterol", 0.5, 10_000)).first()[0]
        fill = float(fill) if fill is not None else 0.0
        labelled = features(train, fill).withColumn("label", F.col("HeartDisease").cast("double"))
        return cls(pipeline().fit(labelled), fill)

    def score(self, df: DataFrame) -> DataFrame:
        """Add `probability`: the modelled chance of heart disease, in [0, 1]."""
        scored = self.model.transform(features(df, self.cholesterol_fill))
        return scored.withColumn("probability", vector_to_array(F.col("probability"))[1])


def complete_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    master = Tables(spark, tables_dir).patient_master
    return master.dropna(how="any", subset=DATA_COLUMNS)


def heart_disease_risk_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train on source rows whose record_id is not a multiple of five; score the held-out rest."""
    rows = complete_source(spark, tables_dir)
    held_out = (F.col("record_id") % HOLDOUT_MODULUS) == 0
    model = RiskModel.fit(rows.where(~held_out))
    scored = model.score(rows.where(held_out))
    return scored.select("record_id", F.col("HeartDisease").cast("int").alias("label"), "probability")


def heart_disease_batch_scoring(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every cleaned batch row with a model trained on all complete source rows."""
    model = RiskModel.fit(complete_source(spark, tables_dir))
    cleaned = Inbox(spark, tables_dir).cleaned()
    as_source = cleaned.select(
        "*",
        *[flag_number(F.col(c)).alias(f"_flag_{c}") for c in ("FastingBS",)],
    )
    inputs = as_source.select(
        *[c for c in as_source.columns if c != "FastingBS" and not c.startswith("_flag_")],
        F.col("_flag_FastingBS").alias("FastingBS"),
        F.col("FastingBS").alias("_FastingBS_text"),
    )
    scored = model.score(inputs)
    return scored.select(
        "batch_id",
        *[F.col("_FastingBS_text").alias("FastingBS") if c == "FastingBS" else F.col(c) for c in DATA_COLUMNS],
        "probability",
    )
