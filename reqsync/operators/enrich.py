"""Enrich rows with pay bands, site rules and coaches from manually maintained lookup sheets.

The sheets have duplicate and missing keys. A duplicate key fans out the matching rows, which makes
the conflict visible in review; a row with no matching key is kept with nulls.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reqsync.functions.classify import first_matching_label
from reqsync.functions.keys import strict_number
from reqsync.functions.numbers import annualize, round_half_even
from reqsync.functions.text import recode
from reqsync.operators.joins import lookup_join
from reqsync.operators.shape import add_constants, map_columns, apply_overrides
from reqsync.settings import Site

HOURLY_EXEMPT = "EXEMPT"
HOURLY_NON_EXEMPT = "NON-EXEMPT"


def apply_site_overrides(df: DataFrame, sites: Iterable[Site]) -> DataFrame:
    """Set the site-specific `project`, `regional_area` and `pay_grade` by `business_unit`."""
    rules = [
        (
            F.col("business_unit") == site.business_unit,
            {
                "project": site.name,
                "regional_area": F.coalesce(F.lit(site.regional_area), "regional_area"),
                "pay_grade": F.concat(
                    recode("pay_grade", site.grade_aliases), F.lit(site.name)
                ),
            },
        )
        for site in sites
    ]
    return apply_overrides(
        add_constants(df, {"project": None, "regional_area": None}), rules
    )


def _annual_band() -> Column:
    """Build the advertised salary range: from the band's minimum to its midpoint, not maximum."""
    return F.struct(
        "band_order",
        round_half_even("min_pay").alias("salary_low"),
        round_half_even("mid_pay").alias("salary_high"),
    )


def lookup_band(df: DataFrame, bands: DataFrame) -> DataFrame:
    """Add `exact_band`, with one output row per band whose grade equals `pay_grade`."""
    return lookup_join(
        df, map_columns(bands, pay_grade="sg", exact_band=_annual_band()), "pay_grade"
    )


def lookup_band_numeric(df: DataFrame, bands: DataFrame) -> DataFrame:
    """Add `numeric_band`: the first band with a numerically equal grade, so `3` matches `03`."""
    first_band = bands.groupBy(strict_number("sg").alias("grade_number")).agg(
        F.min(_annual_band()).alias("numeric_band")
    )
    keyed_df = df.withColumn("grade_number", strict_number("pay_grade"))
    return lookup_join(keyed_df, first_band, "grade_number").drop("grade_number")


def add_pay_by_grade(df: DataFrame, bands: DataFrame) -> DataFrame:
    """Add `matched_by`, `band_order`, `salary_low` and `salary_high` from annual bands."""
    matched_df = lookup_band_numeric(lookup_band(df, bands), bands)
    match_types = {
        "exact": F.col("exact_band").isNotNull(),
        "numeric": F.col("numeric_band").isNotNull(),
    }
    return matched_df.withColumn(
        "band", F.coalesce("exact_band", "numeric_band")
    ).select(
        *df.columns,
        first_matching_label(match_types, "none").alias("matched_by"),
        "band.*",
    )


def lookup_composite(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    value_cols: Sequence[str],
) -> DataFrame:
    """Add `value_cols`, with one output row per `lookup_df` row that matches on all `join_keys`."""
    return lookup_join(df, lookup_df.select(*join_keys, *value_cols), join_keys)


def lookup_fallback(
    df: DataFrame, lookup_df: DataFrame, join_key: str, value_col: str, order_col: str
) -> DataFrame:
    """Fill nulls in `value_col` from the first `lookup_df` row that matches on `join_key` alone."""
    fallback_df = lookup_df.groupBy(join_key).agg(
        F.min_by(value_col, order_col).alias("fallback")
    )
    filled_df = lookup_join(df, fallback_df, join_key).withColumn(
        value_col, F.coalesce(value_col, "fallback")
    )
    return filled_df.drop("fallback")


def add_pay_by_grade_and_class(
    df: DataFrame, bands: DataFrame, non_exempt_classes: Iterable[str] = ()
) -> DataFrame:
    """Add `band_order`, `rate_source`, annual `salary_high` and `flsa` from hourly bands."""
    matched_df = lookup_composite(
        df,
        bands,
        ["compensation_grade", "job_class_id"],
        ["band_order", "mid_rate", "flsa"],
    ).withColumn("has_band_rate", F.col("mid_rate").isNotNull())
    filled_df = lookup_fallback(
        matched_df, bands, "compensation_grade", "mid_rate", "band_order"
    )
    rate_sources = {
        "band": F.col("has_band_rate"),
        "grade": F.col("mid_rate").isNotNull(),
    }
    force_non_exempt = F.col("flsa").isNull() | F.col("job_class_id").isin(
        list(non_exempt_classes)
    )
    return map_columns(
        filled_df,
        *df.columns,
        "band_order",
        rate_source=first_matching_label(rate_sources, "none"),
        salary_high=annualize("mid_rate"),
        flsa=F.when(force_non_exempt, HOURLY_NON_EXEMPT).otherwise(F.col("flsa")),
    )


def lookup_mapping(
    df: DataFrame, mapping: DataFrame, left_key: str, right_key: str, value_col: str
) -> DataFrame:
    """Add `value_col`, with one output row per `mapping` row whose `right_key` equals `left_key`."""
    return lookup_join(
        df, mapping.select(F.col(right_key).alias(left_key), value_col), left_key
    )
