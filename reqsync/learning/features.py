"""Features shared by the models, and the split into training and held-out requisitions."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reqsync.functions.text import WORD

# Terms are hashed into this many features, so model size does not depend on the data.
FEATURE_COUNT = 2**14

# Training runs until convergence. Reaching this iteration limit raises ConvergenceError.
MAX_ITERATIONS = 1000


class ConvergenceError(RuntimeError):
    """Raised when training reaches its iteration limit."""


@dataclass(frozen=True)
class TrainingResult:
    """A model's predictions for all requisitions, and its saved metrics on the held-out set."""

    predictions: DataFrame
    report: DataFrame


def terms(title_col: str, grade_col: str, category_cols: Sequence[str]) -> Column:
    """Build a row's feature terms. `L12`, `012` and `12.0` all normalize to grade `12`."""
    words = F.regexp_extract_all(
        F.lower(F.coalesce(title_col, F.lit(""))), F.lit(WORD), 0
    )
    grade = F.coalesce(F.regexp_extract(grade_col, "0*([0-9]+)", 1), F.lit(""))
    category_terms = [
        F.concat_ws("=", F.lit(column), column) for column in category_cols
    ]
    return F.array_union(
        words, F.array(F.concat(F.lit("grade="), grade), *category_terms)
    )


def latest_values(columns: Sequence[str]) -> Column:
    """Build an aggregate that returns `columns` from a requisition's latest export as a struct."""
    return F.max(F.struct("export_date", *columns))


def is_training(label_col: str, cutoff: date) -> Column:
    """Flag labelled requisitions first exported before `cutoff`. Later ones are held out."""
    return F.col(label_col).isNotNull() & (F.col("first_export") < cutoff)


def fit_and_save(
    training_df: DataFrame, estimator: Estimator, path: str
) -> PipelineModel:
    """Fit and save a model that predicts `label` from `terms`.

    If `training_df` is empty, the pipeline only hashes terms and outputs no predictions.
    """
    hashing_tf = HashingTF(
        inputCol="terms", outputCol="features", numFeatures=FEATURE_COUNT
    )
    model = Pipeline(
        stages=[hashing_tf] if training_df.isEmpty() else [hashing_tf, estimator]
    ).fit(training_df)
    if iterations(model) >= estimator.getMaxIter():
        raise ConvergenceError(
            f"{type(estimator).__name__} took over {iterations(model)} iterations"
        )
    model.write().overwrite().save(path)
    return model


def iterations(model: PipelineModel) -> int:
    """Return the number of training iterations of a newly fitted model."""
    return model.stages[-1].summary.totalIterations if len(model.stages) > 1 else 0
