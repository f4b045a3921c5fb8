"""Resolve typed owner names to users without labels or a manually maintained alias list.

Each typed name is modelled as either an unknown person's name or a *variation* of a user's name,
such as a nickname or a typo. Likelihoods are estimated from the data: users with more activity are
mentioned more often, and matching a rare given name is stronger evidence than matching a common
one. Each variation's frequency, and how often its names recur across requisitions, is learned by
expectation maximisation (EM), as in Winkler, "Using the EM Algorithm for Weight Computation in the
Fellegi-Sunter Model of Record Linkage" (1988).

Users who share a join key are aggregated before the join to avoid fan-out on common surnames.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reqsync.functions.classify import first_matching_label
from reqsync.functions.text import empty_to_null, join_fields, trailing_word
from reqsync.learning.features import MAX_ITERATIONS, ConvergenceError
from reqsync.operators.joins import lookup_join
from reqsync.operators.shape import union_by_name, map_columns, filter_not_null
from reqsync.operators.spelling import fuzzy_match_names
from reqsync.operators.tuning import prevent_broadcast
from reqsync.sinks.tables import overwrite_table
from reqsync.sources.tables import single_row_table
from reqsync.workspace import materialize

UNKNOWN_PERSON = "stranger"
TYPOS = {1: "typo", 2: "two_typos"}

# A matching surname with an unrelated given name may be a relative, so it always requires review.
OTHER_GIVEN_NAME = "other_given_name"

# A nickname must make up at least this share of the alternative names observed for a given name.
NICKNAME_SHARE = 0.1

# A missing given name gets the same probability as an unseen one of this length.
MISSING_NAME_LETTERS = 3

# Approximate number of possible typos per letter: substitutions, deletions and insertions.
TYPOS_PER_LETTER = 52

# The probability of an unseen name decreases by about this factor per letter.
LETTER_CHOICES = 10.0
MIN_LIKELIHOOD = 1e-100

TOLERANCE = 1e-4


@dataclass(frozen=True)
class Variation:
    """Join keys for typed names and users, with the probability (`chance`) of the non-key part."""

    typed_key: Column
    user_keys: Column
    chance: Column


@dataclass(frozen=True)
class LearnedAliases:
    """The saved alias table, and each variation's learned `share` and `recurrence`."""

    aliases: DataFrame
    shares: DataFrame


def _build_variations() -> dict[str, Variation]:
    name = F.col("name")
    given = F.col("given")
    surname = F.col("surname")
    given_and_surname = join_fields([given, surname], " ")
    prefix_lengths = F.when(
        F.length(given) > 2, F.sequence(F.lit(2), F.length(given) - 1)
    )
    short_forms = F.transform(
        prefix_lengths, lambda n: join_fields([F.left(given, n), surname], " ")
    )
    partial_forms = F.transform(
        F.split(surname, "-"), lambda part: join_fields([given, part], " ")
    )
    return {
        "same_name": Variation(name, F.array(name), F.lit(1.0)),
        "shortened": Variation(given_and_surname, short_forms, F.lit(0.5)),
        "surname_only": Variation(
            F.when(given.isNull(), surname), F.array(surname), F.lit(1.0)
        ),
        OTHER_GIVEN_NAME: Variation(
            F.when(given.isNotNull(), surname), F.array(surname), F.col("given_chance")
        ),
        "half_surname": Variation(
            name, F.when(surname.contains("-"), partial_forms), F.lit(0.5)
        ),
        "former_surname": Variation(
            F.when(name == given_and_surname, given),
            F.array(given),
            F.col("surname_chance"),
        ),
    }


def normalize_name(text: str) -> Column:
    """Lowercase, put the given name first and drop initials: `VALE, Ada Q` becomes `ada vale`."""
    reordered = F.regexp_replace(F.lower(text), r"(?s)\A([^,]*),(.*)", "$2 $1")
    words = F.regexp_extract_all(reordered, F.lit(r"[\p{L}'-]{2,}"), 0)
    return empty_to_null(F.array_join(words, " "))


def _with_name_parts(names: DataFrame) -> DataFrame:
    given = F.when(F.col("name").contains(" "), F.substring_index("name", " ", 1))
    return names.withColumns({"given": given, "surname": trailing_word("name")})


def _build_name_stats(spellings: DataFrame, users: DataFrame) -> DataFrame:
    """Return each normalized name with its `mentions` and `users` counts and most likely `user`.

    `doublings` is floor(log2(requisition count)): 0 for one, 1 for up to three, 2 for up to seven.
    """
    user = F.struct((~F.col("is_active")).alias("is_inactive"), "user_id", "full_name")
    user_names = map_columns(users, name=normalize_name("full_name"), user=user)
    names = (
        union_by_name([spellings, user_names])
        .filter(F.isnotnull("name"))
        .groupBy("name")
        .agg(
            F.zeroifnull(F.sum("mentions")).alias("mentions"),
            F.zeroifnull(F.floor(F.log2(F.sum("requisitions")))).alias("doublings"),
            F.count("user").alias("users"),
            F.min("user").alias("user"),
        )
    )
    return _with_name_parts(names)


def _with_background_probabilities(
    typed_names: DataFrame, people: DataFrame, user_count: int
) -> DataFrame:
    """Add the probability that an unknown person has each given name and each surname.

    Unknown people are assumed to follow the users' name distribution. Raw counts overestimate
    names seen only once, so absolute discounting is applied as in Ney et al. (1994).
    """
    for part in ("given", "surname"):
        counts = people.groupBy(part).agg(F.sum("users").alias("bearers"))
        singletons, doubletons = (F.count_if(F.col("bearers") == n) for n in (1, 2))
        discount = counts.agg(
            F.zeroifnull(F.try_divide(singletons, singletons + 2 * doubletons))
        ).scalar()
        length = F.coalesce(F.length(part), F.lit(MISSING_NAME_LETTERS))
        unseen_probability = F.greatest(
            F.pow(LETTER_CHOICES, -length), F.lit(MIN_LIKELIHOOD)
        )
        probability = (
            F.zeroifnull(F.col("bearers") - discount) / user_count + unseen_probability
        )
        typed_names = (
            lookup_join(typed_names, counts, part)
            .withColumn(f"{part}_chance", probability)
            .drop("bearers")
        )
    return typed_names


def _candidate_user_aggregates() -> list[Column]:
    """Return aggregates for a group's total user `weight` and its `best` candidate user."""
    sort_key = F.struct((-F.col("weight") / F.col("users")).alias("rank"), "user")
    return [F.sum("weight").alias("weight"), F.min(sort_key).alias("best")]


def _match_by_variation(typed_names: DataFrame, people: DataFrame) -> DataFrame:
    user_structs, name_structs = [], []
    for name, variation in _build_variations().items():
        user_structs.append(F.struct(F.lit(name), variation.user_keys.alias("keys")))
        join_key = variation.typed_key.alias("key")
        probability = variation.chance.alias("chance")
        name_structs.append(F.struct(F.lit(name), join_key, probability))
    user_lookup = (
        people.select("*", F.inline(F.array(*user_structs)).alias("variation", "keys"))
        .withColumn("key", F.explode("keys"))
        .groupBy("variation", "key")
        .agg(*_candidate_user_aggregates())
    )
    name_keys = typed_names.select(
        "name", F.inline(F.array(*name_structs)).alias("variation", "key", "chance")
    )
    return lookup_join(
        name_keys, prevent_broadcast(user_lookup), ["variation", "key"], "inner"
    )


def _match_by_typos(typed_names: DataFrame, people: DataFrame) -> DataFrame:
    known_names = people.withColumnRenamed("name", "known")
    distance = F.col("edit_distance")
    return (
        lookup_join(
            fuzzy_match_names(typed_names, "name", known_names, "known"),
            known_names,
            "known",
        )
        .groupBy("name", "edit_distance")
        .agg(*_candidate_user_aggregates())
        .withColumn(
            "variation",
            first_matching_label({name: distance == n for n, name in TYPOS.items()}),
        )
        .withColumn("chance", F.pow(F.length("name") * TYPOS_PER_LETTER, -distance))
    )


def _match_by_nicknames(unknown: DataFrame, people: DataFrame) -> DataFrame:
    """Match on nickname pairs, such as `bob` for `robert`, that recur across several surnames.

    Only surnames whose users all share one given name count as evidence. Each pair's first
    occurrence is excluded so that a name cannot support its own match.
    """
    unique_given = F.when(F.min("given") == F.max("given"), F.min("given")).alias(
        "given"
    )
    unambiguous_surnames = filter_not_null(people.groupBy("surname").agg(unique_given))
    typed_names = map_columns(
        filter_not_null(unknown, "given"), "name", "surname", nickname="given"
    )
    pair_counts = materialize(
        lookup_join(typed_names, unambiguous_surnames, "surname", "inner")
        .groupBy("given", "nickname")
        .agg(F.count_distinct("surname").alias("sightings"))
    )
    totals = pair_counts.groupBy("given").agg(F.sum("sightings").alias("total"))
    share = (F.col("sightings") - 1) / F.col("total")
    nicknames = lookup_join(pair_counts, totals, "given").filter(
        share >= NICKNAME_SHARE
    )
    user_lookup = (
        lookup_join(people, nicknames, "given", "inner")
        .withColumn("weight", F.col("weight") * share)
        .groupBy("nickname", "surname")
        .agg(*_candidate_user_aggregates())
    )
    return lookup_join(
        typed_names, user_lookup, ["nickname", "surname"], "inner"
    ).withColumns({"variation": F.lit("nickname"), "chance": F.lit(1.0)})


def _build_candidates(name_stats: DataFrame) -> DataFrame:
    """Return one row per typed name and variation that could have produced it.

    `likelihood` sums over all matching users; `user_likelihood` is the top user's contribution.
    """
    people = name_stats.filter("users > 0")
    activity = F.col("mentions") + F.col("users")
    user_count, total_activity = people.agg(F.sum("users"), F.sum(activity)).first()
    people = people.withColumn("weight", activity / (total_activity or 1))
    typed_names = materialize(
        _with_background_probabilities(
            name_stats.filter("mentions > 0"), people, user_count or 1
        )
    )
    unmatched = typed_names.filter("users = 0")
    unknown_people = map_columns(
        unmatched,
        "name",
        variation=F.lit(UNKNOWN_PERSON),
        chance=F.col("given_chance") * F.col("surname_chance"),
        weight=F.lit(1.0),
    )
    matches = union_by_name(
        [
            _match_by_variation(typed_names, people),
            _match_by_typos(unmatched, people),
            _match_by_nicknames(unmatched, people),
        ]
    )
    return map_columns(
        lookup_join(
            union_by_name([matches, unknown_people]),
            typed_names.select("name", "doublings"),
            "name",
        ),
        "name",
        "variation",
        "doublings",
        likelihood=F.col("chance") * F.col("weight"),
        user_likelihood=-F.col("chance") * F.col("best.rank"),
        user="best.user",
    )


def _prior(share: Column | float, recurrence: Column | float) -> Column:
    """Return a variation's `share` times the geometric probability of the name's `doublings`."""
    return F.pow(recurrence, F.col("doublings")) * (share * (1 - recurrence))


def _fit_mixture_model(candidates: DataFrame) -> DataFrame:
    """Fit each variation's `share` and `recurrence` by EM, scanning the names once per iteration."""
    kinds = [*_build_variations(), *TYPOS.values(), "nickname", UNKNOWN_PERSON]
    per_name = candidates.groupBy("name", "doublings").pivot("variation", kinds)
    likelihoods = materialize(per_name.sum("likelihood").drop("name").fillna(0))
    # Per variation: the mean posterior over all names, and the mean of posterior * doublings.
    shares = doublings = [1 / len(kinds)] * len(kinds)
    for iteration in range(1, MAX_ITERATIONS + 1):
        recurrences = [
            mean and mean / (share + mean) for share, mean in zip(shares, doublings)
        ]
        model = list(zip(kinds, shares, recurrences))
        weighted = likelihoods.withColumns(
            {kind: F.col(kind) * _prior(*params) for kind, *params in model}
        )
        posteriors = [f"try_divide({kind}, {' + '.join(kinds)})" for kind in kinds]
        mean_exprs = [
            f"zeroifnull(avg({p} * {factor}))"
            for factor in ("1", "doublings")
            for p in posteriors
        ]
        estimates = weighted.selectExpr(*mean_exprs).first()
        if all(
            abs(new - old) < TOLERANCE
            for new, old in zip(estimates, [*shares, *doublings])
        ):
            rows = F.array(*(F.struct(*map(F.lit, (*row, iteration))) for row in model))
            columns = ("variation", "share", "recurrence", "iterations")
            return single_row_table(likelihoods.sparkSession).select(
                F.inline(rows).alias(*columns)
            )
        shares, doublings = estimates[: len(kinds)], estimates[len(kinds) :]
    raise ConvergenceError(f"the variations took over {MAX_ITERATIONS} iterations")


def _select_best_users(candidates: DataFrame, prior: Column) -> DataFrame:
    """Return each name's most likely user, with the posterior `probability` and top `variation`."""
    user_score = prior * F.col("user_likelihood")
    per_user = candidates.groupBy("name", "user").agg(
        F.sum(prior * F.col("likelihood")).alias("total"),
        F.sum(user_score).alias("own"),
        F.max(F.struct(user_score, "variation"))["variation"].alias("variation"),
    )
    sort_key = F.when(F.col("own") > 0, F.struct("own", "user", "variation"))
    return map_columns(
        per_user.groupBy("name").agg(
            F.sum("total").alias("total"), F.max(sort_key).alias("best")
        ),
        "name",
        user_id="best.user.user_id",
        full_name="best.user.full_name",
        variation="best.variation",
        probability=F.try_divide("best.own", "total"),
    )


def learn_aliases(
    mentions: DataFrame, users: DataFrame, output: str, min_probability: float = 0.7
) -> LearnedAliases:
    """Find and save the most likely user for each distinct `typed_name` in `mentions`.

    `is_match` flags matches confident enough to apply automatically; the rest are suggestions for
    review. Mentions that share a `requisition` count as one occurrence. If that column is absent,
    each mention counts separately.
    """
    has_requisition = "requisition" in mentions.columns
    occurrences = F.count_distinct("requisition") if has_requisition else F.count("*")
    spellings = materialize(
        mentions.filter(F.isnotnull("typed_name"))
        .groupBy("typed_name")
        .agg(F.count("*").alias("mentions"), occurrences.alias("requisitions"))
        .withColumn("name", normalize_name("typed_name"))
    )
    candidates = materialize(
        _build_candidates(materialize(_build_name_stats(spellings, users)))
    )
    model = overwrite_table(_fit_mixture_model(candidates), f"{output}/shares")
    prior = _prior(F.col("share"), F.col("recurrence"))
    best_users = _select_best_users(lookup_join(candidates, model, "variation"), prior)
    aliases = (
        lookup_join(spellings, best_users, "name").drop("name").fillna(0, "probability")
    )
    is_confident = (F.col("probability") >= min_probability) & (
        F.col("variation") != OTHER_GIVEN_NAME
    )
    aliases = aliases.withColumn("is_match", F.coalesce(is_confident, F.lit(False)))
    return LearnedAliases(overwrite_table(aliases, f"{output}/aliases"), model)


def apply_aliases(rows: DataFrame, aliases: DataFrame, name: str) -> DataFrame:
    """Replace confident matches in column `name` with the user's full name, e.g. before a load."""
    matches = map_columns(
        aliases.filter("is_match"), **{name: "typed_name", "alias": "full_name"}
    )
    corrected = lookup_join(rows, matches, name).withColumn(
        name, F.coalesce("alias", name)
    )
    return corrected.select(*rows.columns)
