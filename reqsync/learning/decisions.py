"""Learn to resolve typed names to users from a log of manual match decisions.

Decisions generalise beyond their exact spelling. A nickname applies to every user with that given
name, and a former surname combines with every variant of that user's given name. An alias for one
name part is learned only if the other part matches the user, which filters out mislabelled rows.

Each user therefore has several name *forms*, to which typed names are joined exactly or within an
edit distance of two. The precision of each match type is estimated from the same log, including
decisions that matched no user. Users who share a form are aggregated first to avoid join fan-out.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reqsync.functions.text import ColumnLike, as_column, empty_to_null
from reqsync.learning.features import TrainingResult
from reqsync.learning.owners import apply_aliases, normalize_name
from reqsync.operators.joins import anti_join_unique_keys, lookup_join
from reqsync.operators.shape import union_by_name, map_columns, filter_not_null
from reqsync.operators.spelling import MAX_EDITS, fuzzy_match_names
from reqsync.sinks.tables import overwrite_table
from reqsync.workspace import materialize

OWN_NAME = "own_name"
SHORTENED = "shortened"
NICKNAME = "nickname"
FORMER_SURNAME = "former_surname"

# An alias must account for at least 1 / ALIAS_RARITY of the alternative names observed for a given
# name or user. Rarer ones are treated as typos. This also caps the aliases per user and kind.
ALIAS_RARITY = 10

MIN_PROBABILITY = 0.9


@dataclass(frozen=True)
class NameModel:
    """The most likely user for each known name form, and the precision of each match type."""

    forms: DataFrame
    precisions: DataFrame


def _split_given_and_surname(name_col: str) -> tuple[Column, Column]:
    """Split a name into its first word and the rest. A single word is treated as a surname."""
    given = F.when(F.col(name_col).contains(" "), F.substring_index(name_col, " ", 1))
    return given, F.regexp_replace(name_col, r"\A[^ ]* ", "")


def _prepare_users(users: DataFrame) -> DataFrame:
    given, surname = _split_given_and_surname("name")
    normalized = filter_not_null(
        users.withColumn("name", normalize_name("full_name")), "name"
    )
    return map_columns(
        normalized, "user_id", "full_name", "is_active", given=given, surname=surname
    )


def _count_decisions(decisions: DataFrame) -> DataFrame:
    """Count decisions as `times` per normalized `name` and `user_id`, including null users."""
    normalized = map_columns(decisions, "user_id", name=normalize_name("typed_name"))
    counts = normalized.groupBy("name", "user_id").agg(F.count("*").alias("times"))
    return materialize(filter_not_null(counts, "name"))


def _filter_frequent_aliases(
    observations: DataFrame, group_col: str, alias_col: str
) -> DataFrame:
    counts = observations.groupBy(group_col, alias_col).agg(
        F.sum("times").alias("support")
    )
    totals = counts.groupBy(group_col).agg(F.sum("support").alias("total"))
    is_frequent = F.col("support") * ALIAS_RARITY >= F.col("total")
    return lookup_join(counts, totals, group_col).filter(is_frequent).drop("total")


def _derive_aliases(decision_counts: DataFrame, users: DataFrame) -> DataFrame:
    name_parts = dict(
        zip(("typed_given", "typed_surname"), _split_given_and_surname("name"))
    )
    observed = materialize(
        lookup_join(decision_counts, users, "user_id", "inner").withColumns(name_parts)
    )
    given_matches = F.startswith("given", "typed_given")
    surname_matches = F.col("typed_surname") == F.col("surname")
    nicknames = materialize(
        _filter_frequent_aliases(
            observed.filter(surname_matches & ~given_matches), "given", "typed_given"
        )
    )
    surname_changes = lookup_join(
        observed.filter(F.levenshtein("typed_surname", "surname", MAX_EDITS) < 0),
        nicknames,
        ["given", "typed_given"],
    ).filter(given_matches | F.isnotnull("support"))
    surnames = _filter_frequent_aliases(surname_changes, "user_id", "typed_surname")
    return union_by_name(
        [
            map_columns(nicknames, "*", kind=F.lit(NICKNAME), alias="typed_given"),
            map_columns(
                surnames, "*", kind=F.lit(FORMER_SURNAME), alias="typed_surname"
            ),
        ]
    ).select("kind", "given", "user_id", "alias", "support")


def build_alias_lists(decisions: DataFrame, users: DataFrame) -> DataFrame:
    """Return the nicknames of each `given` name and the former surnames of each `user_id`.

    `decisions` has a `typed_name` and the selected `user_id`. `support` is the number of decisions
    that support an `alias`. Decisions without a name or a known user are ignored.
    """
    return _derive_aliases(_count_decisions(decisions), _prepare_users(users))


def _name_part_variant(
    text: ColumnLike, kind: str | None = None, support_col: str | None = None
) -> Column:
    """Build a struct describing one variant of a given name or surname."""
    support = F.lit(None) if support_col is None else F.col(support_col)
    return F.struct(
        as_column(text).alias("text"),
        F.lit(kind).cast("string").alias("kind"),
        support.cast("long").alias("support"),
    )


def _build_name_forms(
    decision_counts: DataFrame, users: DataFrame, aliases: DataFrame
) -> DataFrame:
    """Return one row per `form` with its top user, their `weight`, and the `total` over all users.

    A user's own name ranks above any alias. Ties go to the most frequently selected user.
    """
    selection_counts = decision_counts.groupBy("user_id").agg(
        F.sum("times").alias("picks")
    )
    users = lookup_join(users, selection_counts, "user_id")
    for kind, join_key in ((NICKNAME, "given"), (FORMER_SURNAME, "user_id")):
        variants = F.collect_list(_name_part_variant("alias", kind, "support")).alias(
            kind
        )
        alias_lists = (
            aliases.filter(F.col("kind") == kind).groupBy(join_key).agg(variants)
        )
        users = lookup_join(users, alias_lists, join_key).withColumn(
            kind, F.coalesce(kind, F.array())
        )
    prefix_lengths = F.when(
        F.length("given") > 2, F.sequence(F.lit(2), F.length("given") - 1)
    )
    prefixes = F.transform(
        prefix_lengths, lambda n: _name_part_variant(F.left("given", n), SHORTENED)
    )
    given_variants = F.concat(
        F.array(_name_part_variant("given")), F.coalesce(prefixes, F.array()), NICKNAME
    )
    surname_variants = F.concat(F.array(_name_part_variant("surname")), FORMER_SURNAME)
    variation = empty_to_null(F.concat_ws("+", "first.kind", "last.kind"))
    weight = F.zeroifnull("picks") + 1
    user = F.struct(
        "user_id",
        "full_name",
        "is_active",
        F.coalesce(variation, F.lit(OWN_NAME)).alias("variation"),
        F.coalesce("last.support", "first.support").alias("support"),
        weight.alias("weight"),
    )
    sort_key = F.struct(
        variation.isNotNull(), -weight, ~F.col("is_active"), user.alias("user")
    )
    return (
        users.withColumn("first", F.explode(given_variants))
        .withColumn("last", F.explode(surname_variants))
        .groupBy(F.concat_ws(" ", "first.text", "last.text").alias("form"))
        .agg(F.min(sort_key).alias("best"), F.sum(weight).alias("total"))
        .select("form", "best.user.*", "total")
    )


def _find_nearest_users(names: DataFrame, forms: DataFrame) -> DataFrame:
    """Return the nearest form's user per `name`, with their weight `share` at that distance."""
    exact = map_columns(names, "name", form="name", edit_distance=F.lit(0))
    unmatched = materialize(anti_join_unique_keys(exact, forms, "form").select("name"))
    full_forms = forms.filter(~F.col("variation").startswith(SHORTENED))
    candidates = union_by_name(
        [exact, fuzzy_match_names(unmatched, "name", full_forms, "form")]
    )
    is_alias = F.col("variation") != OWN_NAME
    sort_key = F.struct(
        -F.col("weight"), is_alias, F.struct(*forms.columns).alias("match")
    )
    # Avoid double counting when all matching forms belong to the same user.
    total = F.when(F.min("user_id") == F.max("user_id"), F.max("total")).otherwise(
        F.sum("total")
    )
    return (
        lookup_join(candidates, forms, "form", "inner")
        .groupBy("name", "edit_distance")
        .agg(F.min(sort_key)["match"].alias("match"), total.alias("total"))
        .withColumn("share", F.col("match.weight") / F.col("total"))
        .groupBy("name")
        .agg(F.min(F.struct("edit_distance", "share", "match")).alias("nearest"))
        .select("name", "nearest.edit_distance", "nearest.share", "nearest.match.*")
    )


def _compute_precisions(decision_counts: DataFrame, forms: DataFrame) -> DataFrame:
    """Count how often reviewers agreed with each match type, using only unambiguous matches.

    A decision that is the only support for an alias is excluded to avoid label leakage.
    """
    nearest = _find_nearest_users(
        decision_counts.select("name").distinct(), forms
    ).filter("share = 1")
    labelled = lookup_join(
        decision_counts.withColumnRenamed("user_id", "picked"), nearest, "name", "inner"
    )
    is_correct = F.col("picked").eqNullSafe(F.col("user_id"))
    is_sole_support = (
        is_correct & F.col("support").eqNullSafe(1) & (F.col("edit_distance") == 0)
    )
    return (
        labelled.filter(~is_sole_support)
        .groupBy("variation", "edit_distance")
        .agg(
            F.sum("times").alias("judged"),
            F.sum(F.when(is_correct, F.col("times")).otherwise(0)).alias("agreed"),
        )
    )


def learn_names(decisions: DataFrame, users: DataFrame, output: str) -> NameModel:
    """Train on all `decisions` and write `aliases`, `forms` and `precisions` under `output`."""
    decision_counts = _count_decisions(decisions)
    prepared_users = materialize(_prepare_users(users))
    aliases = overwrite_table(
        _derive_aliases(decision_counts, prepared_users), f"{output}/aliases"
    )
    forms = overwrite_table(
        _build_name_forms(decision_counts, prepared_users, aliases), f"{output}/forms"
    )
    return NameModel(
        forms,
        overwrite_table(
            _compute_precisions(decision_counts, forms), f"{output}/precisions"
        ),
    )


def read_name_model(spark: SparkSession, path: str) -> NameModel:
    """Load the model that `learn_names` wrote to `path`."""
    return NameModel(
        *(spark.read.parquet(f"{path}/{table}") for table in ("forms", "precisions"))
    )


def match_names(
    df: DataFrame, model: NameModel, min_probability: float = MIN_PROBABILITY
) -> DataFrame:
    """Return the most likely user for each distinct non-null `typed_name` in `df`.

    `probability` is the match type's precision times the user's share among equally close matches.
    A match type with no labelled examples has precision 0.5. A name that matches no form gets a
    null user and probability 0. `is_match` flags matches confident enough to apply without review.
    """
    spellings = filter_not_null(df.select("typed_name")).distinct()
    spellings = materialize(spellings.withColumn("name", normalize_name("typed_name")))
    nearest = _find_nearest_users(
        filter_not_null(spellings.select("name")).distinct(), model.forms
    )
    nearest = lookup_join(nearest, model.precisions, ["variation", "edit_distance"])
    precision = (F.zeroifnull("agreed") + 1) / (F.zeroifnull("judged") + 2)
    probability = F.zeroifnull(precision * F.col("share"))
    return map_columns(
        lookup_join(spellings, nearest, "name"),
        "typed_name",
        "user_id",
        "full_name",
        "is_active",
        "variation",
        "edit_distance",
        probability=probability,
        is_match=probability >= min_probability,
    )


def correct_names(
    df: DataFrame, columns: Sequence[str], users: DataFrame, model: NameModel
) -> DataFrame:
    """Replace names in `columns` that confidently match an active user with that user's full name.

    Run this before a load. A name that already equals a user's full name is left unchanged, even if
    that user was added after the model was trained.
    """
    typed_names = df.select(F.explode(F.array(*columns)).alias("typed_name")).distinct()
    unmatched = anti_join_unique_keys(
        typed_names, map_columns(users, typed_name="full_name"), "typed_name"
    )
    active_users = users.filter("is_active").select("user_id", "full_name")
    matches = match_names(unmatched, model).drop("full_name")
    matches = materialize(lookup_join(matches, active_users, "user_id", "inner"))
    return reduce(lambda acc, column: apply_aliases(acc, matches, column), columns, df)


def backtest_names(
    decisions: DataFrame, users: DataFrame, cutoff: date, output: str
) -> TrainingResult:
    """Train on the decisions before `cutoff` and predict the user for each held-out decision.

    The saved report contains the precision and recall of confident matches against the reviewers'
    selections, and the baseline recall of exact matching on users' own names.
    """
    is_training = F.coalesce(F.to_date("decided_at") < cutoff, F.lit(False))
    model = learn_names(decisions.filter(is_training), users, output)
    held_out = map_columns(
        decisions.filter(~is_training),
        "review_id",
        "typed_name",
        picked_user_id="user_id",
    )
    predictions = lookup_join(held_out, match_names(held_out, model), "typed_name")
    predictions = materialize(
        predictions.fillna({"probability": 0.0, "is_match": False})
    )
    is_correct = F.col("user_id") == F.col("picked_user_id")
    positives = F.count("picked_user_id")
    is_own_name = (F.col("variation") == OWN_NAME) & (F.col("edit_distance") == 0)
    true_positives = F.count_if(F.col("is_match") & is_correct)
    report = predictions.agg(
        F.count("*").alias("held_out"),
        F.try_divide(true_positives, F.count_if("is_match")).alias("precision"),
        F.try_divide(true_positives, positives).alias("recall"),
        F.try_divide(F.count_if(is_own_name & is_correct), positives).alias(
            "recall_of_own_names"
        ),
    )
    return TrainingResult(predictions, overwrite_table(report, f"{output}/report"))
