"""Estimate the pay of requisitions whose salary text is missing or implausible."""

from collections.abc import Sequence
from datetime import date

from pyspark.ml import PipelineModel
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reqsync.functions.numbers import range_midpoint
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
from reqsync.settings import PAY_LIMITS
from reqsync.sinks.tables import overwrite_table
from reqsync.workspace import materialize

TITLE = "external_title"
GRADE = "local_pay_grade"
CATEGORIES = ("job_region",)


def requisitions(
    feed_a: DataFrame, pay_limits: Sequence[float] = PAY_LIMITS
) -> DataFrame:
    """Return one row per requisition, with its `terms` and maximum pay within `pay_limits`."""
    valid_pay = F.when(F.col("pay").between(*pay_limits), F.col("pay"))
    grouped = (
        feed_a.filter(F.isnotnull("job_req_id"))
        .withColumn("pay", range_midpoint("salary_range"))
        .groupBy("job_req_id")
        .agg(
            F.max(valid_pay).alias("known_pay"),
            F.min("export_date").alias("first_export"),
            latest_values([TITLE, GRADE, *CATEGORIES]).alias("latest"),
        )
    )
    return map_columns(
        grouped.select("*", "latest.*"),
        "job_req_id",
        "known_pay",
        "first_export",
        terms=terms(TITLE, GRADE, CATEGORIES),
    )


def predict_pay(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Add `estimated_pay` to the result of `requisitions`."""
    scored = model.transform(rows)
    pay = (
        F.exp("prediction")
        if "prediction" in scored.columns
        else F.lit(sum(PAY_LIMITS) / 2)
    )
    return map_columns(scored, *rows.columns, estimated_pay=pay)


def learn_pay(feed_a: DataFrame, cutoff: date, output: str) -> TrainingResult:
    """Train on requisitions first exported before `cutoff`; save the model and its error metrics.

    Grade, title and region affect pay multiplicatively, so the model is linear in log pay.
    """
    features_df = materialize(
        requisitions(feed_a).withColumn("is_training", is_training("known_pay", cutoff))
    )
    training_rows = features_df.filter("is_training")
    estimator = LinearRegression(
        regParam=0.001, maxIter=MAX_ITERATIONS, tol=1e-3, solver="l-bfgs"
    )
    training_df = map_columns(training_rows, "terms", label=F.log("known_pay"))
    model = fit_and_save(training_df, estimator, f"{output}/model")
    predictions = predict_pay(model, features_df)
    median = training_rows.agg(F.percentile_approx("known_pay", 0.5)).scalar()
    report = (
        predictions.filter(~F.col("is_training"))
        .withColumn("median", median)
        .agg(
            F.count("known_pay").alias("held_out"),
            F.avg(F.abs(F.col("estimated_pay") - F.col("known_pay"))).alias(
                "mean_error"
            ),
            F.avg(F.abs(F.col("median") - F.col("known_pay"))).alias(
                "mean_error_of_median"
            ),
            F.lit(iterations(model)).alias("iterations"),
        )
    )
    return TrainingResult(predictions, overwrite_table(report, f"{output}/report"))
