"""Predict overtime classes to impute missing values instead of defaulting them to non-exempt."""

from datetime import date

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reqsync.learning.features import (
    MAX_ITERATIONS,
    TrainingResult,
    fit_and_save,
    is_training,
    iterations,
    latest_values,
    terms,
)
from reqsync.operators.shape import map_columns
from reqsync.sinks.tables import overwrite_table
from reqsync.workspace import materialize

TITLE = "requisition_title"
GRADE = "grade_code"
CATEGORIES = ("job_family", "management_level")


def requisitions(feed_b: DataFrame) -> DataFrame:
    """Return one row per requisition, with its `terms` and its overtime class if unambiguous."""
    label = F.lower("classification")
    is_exempt = F.when(label == "exempt", True).when(
        label.isin("nonexempt", "non-exempt"), False
    )
    grouped = (
        feed_b.filter(F.isnotnull("requisition_number"))
        .groupBy("requisition_number")
        .agg(
            F.when(F.min(is_exempt) == F.max(is_exempt), F.max(is_exempt)).alias(
                "known_exempt"
            ),
            F.min("export_date").alias("first_export"),
            latest_values([TITLE, GRADE, *CATEGORIES]).alias("latest"),
        )
    )
    return map_columns(
        grouped.select("*", "latest.*"),
        "requisition_number",
        "known_exempt",
        "first_export",
        terms=terms(TITLE, GRADE, CATEGORIES),
    )


def predict_exempt(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Add `exempt_probability` and `predicted_exempt` to the result of `requisitions`."""
    scored = model.transform(rows)
    is_fitted = "probability" in scored.columns
    probability = vector_to_array("probability")[1] if is_fitted else F.lit(0.0)
    return map_columns(
        scored,
        *rows.columns,
        exempt_probability=probability,
        predicted_exempt=probability >= 0.5,
    )


def learn_overtime_class(
    feed_b: DataFrame, cutoff: date, output: str
) -> TrainingResult:
    """Train on requisitions first exported before `cutoff`; save the model and its accuracy."""
    features_df = materialize(
        requisitions(feed_b).withColumn(
            "is_training", is_training("known_exempt", cutoff)
        )
    )
    training_df = map_columns(
        features_df.filter("is_training"),
        "terms",
        label=F.col("known_exempt").cast("double"),
    )
    estimator = LogisticRegression(
        regParam=0.01, maxIter=MAX_ITERATIONS, tol=1e-3, family="binomial"
    )
    model = fit_and_save(training_df, estimator, f"{output}/model")
    predictions = predict_exempt(model, features_df)
    is_correct = F.col("predicted_exempt") == F.col("known_exempt")
    report = predictions.filter(~F.col("is_training")).agg(
        F.count("known_exempt").alias("held_out"),
        F.avg(is_correct.cast("double")).alias("accuracy"),
        F.avg((~F.col("known_exempt")).cast("double")).alias("accuracy_of_default"),
        F.lit(iterations(model)).alias("iterations"),
    )
    return TrainingResult(predictions, overwrite_table(report, f"{output}/report"))
