"""Backfill an incremental job by replaying an archived table in arrival order."""

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reqsync.streaming.job import StreamJob

DEFAULT_NUM_BATCHES = 3


def split_by_arrival(
    df: DataFrame, arrival_col: str, num_batches: int = DEFAULT_NUM_BATCHES
) -> Iterator[DataFrame]:
    """Split `df` into batches of similar size by arrival time, keeping ties in the same batch."""
    quantiles = [batch_no / num_batches for batch_no in range(1, num_batches + 1)]
    bounds = df.agg(
        F.percentile_approx(arrival_col, quantiles, 100).cast("array<string>")
    ).first()[0]
    remaining = df
    for bound in (bounds or [])[:-1]:
        upper_bound = F.lit(bound).cast(df.schema[arrival_col].dataType)
        yield remaining.filter(F.col(arrival_col) <= upper_bound)
        remaining = df.filter(
            (F.col(arrival_col) > upper_bound) | F.isnull(arrival_col)
        )
    yield remaining


def replay(
    df: DataFrame,
    arrival_col: str,
    job: StreamJob,
    num_batches: int = DEFAULT_NUM_BATCHES,
) -> DataFrame:
    """Replay `df` through the job's inbox one batch at a time and return the job's output.

    The job stops after each batch and resumes from its checkpoint for the next.
    """
    inbox = f"{job.output}/inbox"
    for batch_df in split_by_arrival(df, arrival_col, num_batches):
        batch_df.to(StructType.fromDDL(job.input_schema)).write.mode("append").parquet(
            inbox
        )
        job.catch_up(job.read_inbox(inbox))
    return job.read()
