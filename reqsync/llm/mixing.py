"""Mix data sources to target weights with a per-source epoch cap, using DataFrame operations.

The budget is allocated in proportion to the weights. A source that would exceed the epoch cap is
clamped to it, and the excess is redistributed by weight until no source is over the cap. Each
document is then repeated once per full epoch of its source, plus once if it is sampled into the
remaining partial epoch. The partial epoch is selected by cumulative size in a seeded order rather
than by independent sampling, so a source misses its target by at most half a document.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reqsync.llm.columns import spare_name, text_or_empty
from reqsync.llm.skew import salted_lookup
from reqsync.operators.joins import lookup_join
from reqsync.operators.ranking import add_row_numbers
from reqsync.workspace import materialize

SAMPLING_HASH_DIGITS = 15


def word_count(text: str) -> Column:
    """Count the words delimited by ASCII whitespace. Null text counts as 0."""
    return F.regexp_count(text_or_empty(text), F.lit(r"[^\x20\x09-\x0D]+")).cast("long")


def assign_round_robin_weights(
    docs: DataFrame, weights: Sequence[float], source: str = "source"
) -> DataFrame:
    """Assign each source a `weight` by cycling through `weights` in name order, nulls last."""
    sources = docs.select(F.col(source).alias("name"), F.lit(0).alias("all")).distinct()
    numbered = add_row_numbers(sources, "all", "place", [F.asc_nulls_last("name")])
    weight_index = ((F.col("place") - 1) % len(weights)).cast("int")
    return numbered.select(
        F.col("name").alias(source), F.lit(list(weights))[weight_index].alias("weight")
    )


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_epochs: float = 3,
    seed: int = 2024,
    size: str = "size",
    source: str = "source",
    doc_id: str = "doc_id",
) -> DataFrame:
    """Add each row's repeat count in the mix (`repeats`) and the size it contributes (`taken`).

    The budget is `share` times the sum of `size`, which may count words or tokens. Also adds the
    `source_size` and `target` of the row's source, with the target capped at `max_epochs` times the
    source size. If every source hits its cap, the mix is under budget. Documents are never truncated.

    `weights` has the columns `source` and `weight`. Null is treated as a regular source. A source
    without a positive weight gets no budget, and one with several weights uses the maximum. Null or
    negative sizes count as 0. Rows of a source with the same id and size, including null ids, are
    sampled together as one document. Results depend on the rows and the seed, not on partitioning.
    Existing columns with the output names are overwritten, and empty input gives empty output.

    The three input columns are scanned several times, so `size` should be materialized. `docs` is
    not shuffled as long as the per-source table is small enough for Spark to broadcast.
    """
    if share < 0 or max_epochs <= 0:
        raise ValueError("share must not be negative, and max_epochs must be above 0")
    source_key = F.struct(F.col(source).cast("string").alias("name"))
    doc_size = F.greatest(F.col(size).cast("long"), F.lit(0))
    digest = F.sha2(F.concat_ws(":", F.lit(seed), text_or_empty(doc_id), doc_size), 256)
    sample_hash = F.conv(F.substring(digest, 1, SAMPLING_HASH_DIGITS), 16, 10).cast(
        "long"
    )
    hashed_docs = docs.select(
        source_key.alias("source"), doc_size.alias("size"), sample_hash.alias("draw")
    )
    source_sizes = hashed_docs.groupBy("source").agg(
        F.count("*").alias("rows"), F.sum("size").alias("size")
    )
    source_weights = weights.groupBy(source_key.alias("source")).agg(
        F.max("weight").alias("weight")
    )
    # Use decimals because, unlike doubles, their sum does not depend on the order of addition.
    weight = F.greatest(F.col("weight").cast("decimal(38,18)"), F.lit(0))
    sources = materialize(
        source_sizes.join(source_weights, "source", "left").withColumn("weight", weight)
    )
    total_size, max_source_rows = sources.agg(F.sum("size"), F.max("rows")).first()
    sources = _with_epochs(
        _with_targets(sources, share * (total_size or 0), max_epochs)
    )
    cutoffs = _partial_epoch_cutoffs(hashed_docs, sources, max_source_rows or 1)
    join_key = spare_name("source")
    row_count_col = spare_name("rows")
    plan_col = spare_name("plan")
    source_plans = sources.join(cutoffs, "source", "left").select(
        "source", "rows", F.struct("size", "target", "whole", "cutoff")
    )
    source_plans = materialize(source_plans.toDF(join_key, row_count_col, plan_col))
    repeats = F.col(plan_col).whole + F.when(
        sample_hash <= F.col(plan_col).cutoff, 1
    ).otherwise(0)
    output_columns = {
        "source_size": F.col(plan_col).size,
        "target": F.col(plan_col).target,
        "repeats": repeats,
        "taken": repeats * doc_size,
    }
    planned_docs = salted_lookup(
        docs.withColumn(join_key, source_key),
        source_plans,
        join_key,
        row_count_col,
        sample_hash,
    )
    return planned_docs.withColumns(output_columns).drop(join_key, plan_col)


def repeat_documents(planned_docs: DataFrame) -> DataFrame:
    """Explode the output of `plan_mix` into one row per repeat, with a 1-based `epoch`."""
    epochs = F.explode(F.sequence(F.lit(1), "repeats"))
    return planned_docs.filter(F.col("repeats") > 0).withColumn("epoch", epochs)


def _with_targets(sources: DataFrame, budget: float, max_epochs: float) -> DataFrame:
    """Add `target`, raising the allocation per unit of weight until no more sources get capped."""
    weight = F.col("weight")
    cap = F.col("size") * float(max_epochs)
    size_per_weight, prev_capped_count = 0.0, -1
    while True:
        exceeds_cap = weight * size_per_weight > cap
        capped_count, capped_size, uncapped_weight = sources.agg(
            F.count_if(exceeds_cap),
            F.zeroifnull(F.sum(F.when(exceeds_cap, F.col("size")))),
            F.sum(F.when(~exceeds_cap, weight)),
        ).first()
        if capped_count <= prev_capped_count or not uncapped_weight:
            return sources.withColumn("target", F.least(weight * size_per_weight, cap))
        prev_capped_count = capped_count
        size_per_weight = (budget - capped_size * max_epochs) / float(uncapped_weight)


def _with_epochs(sources: DataFrame) -> DataFrame:
    """Split each target into a number of full epochs (`whole`) and a remainder (`rest`)."""
    full_epochs = F.zeroifnull(F.floor(F.try_divide("target", "size")))
    return sources.withColumns(
        {"whole": full_epochs, "rest": F.col("target") - full_epochs * F.col("size")}
    )


def _partial_epoch_cutoffs(
    hashed_docs: DataFrame, sources: DataFrame, max_source_rows: int
) -> DataFrame:
    """Return each source's hash `cutoff`, selecting documents whose midpoint falls within `rest`.

    Sizes are first aggregated by hash bucket, and only the bucket where the remainder runs out is
    searched. Each window therefore processes about the square root of the largest source's row count.
    """
    shift = 4 * SAMPLING_HASH_DIGITS - math.isqrt(max_source_rows).bit_length()
    hashed_docs = hashed_docs.withColumn("slot", F.shiftright("draw", shift))
    size, remainder = F.col("size"), F.col("rest")

    def cumulative_size_before(order_col: str) -> Column:
        return F.sum(size).over(Window.partitionBy("source").orderBy(order_col)) - size

    buckets = hashed_docs.groupBy("source", "slot").agg(F.sum(size).alias("size"))
    cutoff_buckets = materialize(
        buckets.join(sources.select("source", "rest"), "source")
        .withColumn("rest", remainder - cumulative_size_before("slot"))
        .filter((remainder > 0) & (remainder <= size))
        .drop("size")
    )
    return (
        lookup_join(hashed_docs, cutoff_buckets, ["source", "slot"], "inner")
        .groupBy("source", "rest", "draw")
        .agg(F.sum(size).alias("size"))
        .withColumn(
            "taken_draw",
            F.when(
                cumulative_size_before("draw") + size / 2 < remainder, F.col("draw")
            ),
        )
        .groupBy("source")
        .agg(F.coalesce(F.max("taken_draw"), F.min("draw") - 1).alias("cutoff"))
    )
