"""Match hiring managers to CRM contacts and create contacts for unmatched names."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reqsync.functions.classify import first_matching_label
from reqsync.functions.text import ColumnLike, token_at
from reqsync.operators.joins import lookup_join
from reqsync.operators.shape import map_columns, filter_not_null

CREATED = "created"

# New contact ids start above this value to avoid collisions with ids assigned by the CRM.
RESERVED_ID_COUNT = 10**12

# Names are hashed into this many buckets, each with its own independent id sequence.
ID_SERIES = 2**16


def match_contacts(
    df: DataFrame, contacts: DataFrame, name_col: ColumnLike
) -> DataFrame:
    """Return one row per lowercased name (`name_key`) with its `outcome` and `contact_id`.

    A matched name is `found` and gets the lowest matching id. Otherwise the outcome is `created`
    if the name has at least two words, and `failed` if not. New contacts keep the full name so
    that longer names match on the next run. New ids are greater than every id in `contacts` and
    are deterministic regardless of partitioning.
    """
    join_key = F.lower("full_name").alias("name_key")
    names = (
        filter_not_null(map_columns(df, full_name=name_col))
        .groupBy(join_key)
        .agg(F.count("*").alias("mentions"), F.min("full_name").alias("full_name"))
    )
    # When there are few names, the semi-join lets Spark skip unrelated contacts during the scan.
    existing = (
        contacts.groupBy(join_key)
        .agg(F.min("contact_id").alias("existing_id"))
        .join(names, "name_key", "left_semi")
    )
    first_name = token_at("full_name", 1)
    last_name = token_at("full_name", 2)
    has_two_words = (first_name != "") & (last_name != "")
    outcomes = {"found": F.isnotnull("existing_id"), CREATED: has_two_words}
    bucket = F.pmod(F.xxhash64("name_key"), F.lit(ID_SERIES))
    row_num = (
        F.row_number().over(Window.partitionBy(bucket).orderBy("name_key")).cast("long")
    )
    base_id = F.greatest(
        contacts.agg(F.max("contact_id")).scalar(), F.lit(RESERVED_ID_COUNT)
    )
    new_id = base_id + row_num * ID_SERIES + bucket
    return map_columns(
        names.join(existing, "name_key", "left"),
        *names.columns,
        first_name=first_name,
        last_name=last_name,
        outcome=first_matching_label(outcomes, "failed"),
        contact_id=F.coalesce("existing_id", F.when(has_two_words, new_id)),
    )


def link_contacts(df: DataFrame, matches: DataFrame, name_col: ColumnLike) -> DataFrame:
    """Add `contact_id` by joining to the `match_contacts` output on the lowercased `name_col`."""
    keyed_df = df.withColumn("name_key", F.lower(name_col))
    return lookup_join(
        keyed_df, matches.select("name_key", "contact_id"), "name_key"
    ).drop("name_key")
