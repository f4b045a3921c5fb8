"""Compare each document's fingerprint with that of the next document, or of an edited version."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reqsync.llm.columns import count_below, spare_name
from reqsync.llm.fingerprints import (
    fingerprint,
    fingerprint_documents,
    fingerprint_similarity,
)
from reqsync.operators.joins import lookup_join
from reqsync.workspace import materialize

RANGES_PER_PARTITION = 8


def compare_with_next(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Add `fingerprint`, `next_text` and `near_next`, the similarity (0 to 1) to the next document.

    The next document is the one with the next lower ID, wrapping from the lowest to the highest,
    so a single document is compared with itself. Rows with a duplicate ID share the same next
    document and are represented by their minimum text. A row with a null ID is never used as a
    next document and is compared with an empty text. Null text is treated as empty. Added columns
    overwrite those of the same name. Empty input gives empty output.

    Shuffles the full texts once and uses no Python UDFs.
    """
    next_col = spare_name("next")
    paired = _with_next(
        fingerprint_documents(docs, text), doc_id, [text, "fingerprint"], next_col
    )
    next_fingerprint = F.coalesce(F.col(next_col).fingerprint, fingerprint(F.lit("")))
    new_columns = {
        "next_text": F.coalesce(F.col(next_col)[text], F.lit("")),
        "near_next": fingerprint_similarity(F.col("fingerprint"), next_fingerprint),
    }
    return paired.withColumns(new_columns).drop(next_col)


def compare_with_edit(docs: DataFrame, edited: str = "edited") -> DataFrame:
    """Add `edited_fingerprint` for the `edited` text and its similarity score `near_edited`.

    `docs` must have a `fingerprint` column. Null text is treated as empty. Requires no shuffle.
    """
    hashed = docs.withColumn("edited_fingerprint", fingerprint(F.col(edited)))
    return hashed.withColumn(
        "near_edited",
        fingerprint_similarity(hashed.fingerprint, hashed.edited_fingerprint),
    )


def _with_next(
    docs: DataFrame, doc_id: str, columns: Sequence[str], output_col: str
) -> DataFrame:
    """Add the next document's `columns` as a struct, handling null and duplicate IDs separately."""
    key_col = spare_name("key")
    is_representative_col = spare_name("stands_in")
    keyed = docs.withColumn(key_col, F.col(doc_id).cast("long"))
    key_counts = keyed.groupBy(key_col).count()
    null_or_dup_keys = materialize(
        key_counts.filter((F.col("count") > 1) | F.isnull(key_col)).select(key_col)
    )
    if null_or_dup_keys.isEmpty():
        return _circular_lag(keyed, key_col, columns, output_col).drop(key_col)
    non_null_rows = keyed.filter(F.isnotnull(key_col))
    duplicates = lookup_join(non_null_rows, null_or_dup_keys, key_col, "left_semi")
    min_per_key = duplicates.groupBy(key_col).agg(
        F.min(F.struct(*columns)).alias("least")
    )
    representatives = min_per_key.select(
        key_col, "least.*", F.lit(True).alias(is_representative_col)
    )
    deduplicated = lookup_join(
        non_null_rows, null_or_dup_keys, key_col, "left_anti"
    ).unionByName(representatives, allowMissingColumns=True)
    lagged = materialize(_circular_lag(deduplicated, key_col, columns, output_col))
    null_or_dup_rows = duplicates.unionByName(keyed.filter(F.isnull(key_col)))
    rejoined = lookup_join(
        null_or_dup_rows,
        lagged.filter(is_representative_col).select(key_col, output_col),
        key_col,
    )
    return (
        lagged.filter(F.isnull(is_representative_col))
        .drop(key_col, is_representative_col)
        .unionByName(rejoined.drop(key_col))
    )


def _circular_lag(
    df: DataFrame, key_col: str, columns: Sequence[str], output_col: str
) -> DataFrame:
    """Add the `columns` of the row with the next lower key, wrapping around. Keys must be unique.

    Keys are range-partitioned by quantile, with a few ranges per shuffle partition. The last row
    of each range is replicated to the start of the next, so ranges can be processed independently.
    """
    upper_bounds = _range_upper_bounds(df, key_col)
    bounds_array = F.split(F.lit(",".join(map(str, upper_bounds))), ",").cast(
        "array<long>"
    )
    source_range_col, is_replica_col, target_range_col = map(
        spare_name, ("home", "guest", "range")
    )
    is_last = F.get(bounds_array, F.col(source_range_col)) == F.col(key_col)
    replica_flags = F.when(is_last, F.array(F.lit(False), F.lit(True))).otherwise(
        F.array(F.lit(False))
    )
    window = Window.partitionBy(target_range_col).orderBy(
        F.desc(is_replica_col), key_col
    )
    return (
        df.withColumn(source_range_col, count_below(bounds_array, F.col(key_col)))
        .withColumn(is_replica_col, F.explode(replica_flags))
        .withColumn(
            target_range_col,
            (F.col(source_range_col) + F.col(is_replica_col).cast("int"))
            % len(upper_bounds),
        )
        .withColumn(
            output_col, F.struct(*(F.lag(c).over(window).alias(c) for c in columns))
        )
        .filter(~F.col(is_replica_col))
        .drop(source_range_col, is_replica_col, target_range_col)
    )


def _range_upper_bounds(df: DataFrame, key_col: str) -> list[int]:
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_ranges = n_partitions * RANGES_PER_PARTITION
    quantiles_expr = F.percentile_approx(
        key_col, [n / n_ranges for n in range(1, n_ranges)], 4 * n_ranges
    )
    quantiles, max_key = df.agg(quantiles_expr, F.max(key_col)).first()
    return sorted({*(quantiles or ()), max_key or 0})
