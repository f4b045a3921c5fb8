"""Reports on recruiters, owners, coaches and contacts, for maintaining the directories."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reqsync.functions.classify import OPEN, first_matching_label
from reqsync.functions.names import before_comma, first_two_words, lower_and_trim
from reqsync.functions.text import empty_to_null, token_at, trailing_word
from reqsync.operators import resolve
from reqsync.operators.contacts import CREATED
from reqsync.operators.graphs import connected_components, subtree_totals
from reqsync.operators.joins import distinct_keys, anti_join_unique_keys, lookup_join
from reqsync.operators.ranking import top_n_per_group
from reqsync.operators.shape import map_columns, filter_not_null
from reqsync.operators.spelling import fuzzy_match_names
from reqsync.operators.tuning import prevent_broadcast
from reqsync.plans.load import manager_name
from reqsync.sinks.contact_book import ContactStore
from reqsync.sinks.tables import overwrite_table
from reqsync.workspace import materialize


def screen_roster(
    feed_b: DataFrame, users: DataFrame, overrides: Iterable[str]
) -> DataFrame:
    """Match the client's recruiters against the firm's roster, and count the rows retained."""
    recruiters = feed_b.filter(F.isnotnull("recruiter")).groupBy("recruiter").count()
    return map_columns(
        resolve.match_roster(recruiters, users, "recruiter", overrides),
        "recruiter",
        "surname",
        "given_name",
        "surname_matches",
        "full_matches",
        "verdict",
        kept_rows=F.when(
            F.col("verdict").isin(*resolve.ON_ROSTER_STATUSES), F.col("count")
        ).otherwise(0),
    )


def user_ids(reviewed: DataFrame, users: DataFrame) -> DataFrame:
    """Resolve each owner and coach name to a user as a load would, and report match quality."""
    names = materialize(
        reviewed.select(
            "feed", F.explode(F.array("record_owner", "coach")).alias("person_name")
        )
        .filter(F.isnotnull("person_name"))
        .groupBy("feed", "person_name")
        .agg(F.count("*").alias("mentions"))
    )
    is_surname_first = F.col("feed") == "b"
    surname = F.when(is_surname_first, before_comma("person_name")).otherwise(
        trailing_word("person_name")
    )
    return resolve.match_users(names, users, "person_name", surname)


def find_surname_candidates(
    feed_a: DataFrame, users: DataFrame, limit: int
) -> DataFrame:
    """Return the first `limit` users whose name ends with the last word of each recruiter name."""
    surnames = map_columns(
        feed_a, token=empty_to_null(F.lower(trailing_word("recruiter")))
    )
    tokens = materialize(distinct_keys(surnames, "token"))
    matches = lookup_join(
        resolve.index_users_by_suffix(users, tokens), tokens, "token", "left_semi"
    )
    counts = matches.groupBy("token").agg(F.count("*").alias("match_count"))
    return (
        top_n_per_group(matches, "token", ["user_id"], limit)
        .join(prevent_broadcast(counts), "token")
        .select("token", "match_rank", "user_id", "full_name", "match_count")
    )


def employee_ids(feed_b: DataFrame, employees: DataFrame) -> DataFrame:
    """Look up recruiters' payroll ids, parsing the first two words as given name and surname."""
    words = F.regexp_extract_all("recruiter", F.lit("[^ ]+"), 0)
    recruiters = materialize(distinct_keys(feed_b, "recruiter"))
    return resolve.match_employees(
        recruiters, employees, F.get(words, 0), F.get(words, 1)
    )


def compute_coach_workloads(feed_b: DataFrame, coach_map: DataFrame) -> DataFrame:
    """Aggregate assignments per coach. Unmapped recruiters are counted under a null coach.

    `multiplied_rows` counts the rows of recruiters with multiple `coach_map` entries. Duplicate
    entries are applied as weights, so they cause no join fan-out.
    """
    assignments = map_columns(
        feed_b.filter(F.isnotnull("requisition_number")),
        "requisition_number",
        feed_name=first_two_words("recruiter"),
    ).distinct()
    pair_counts = coach_map.groupBy("feed_name", "coach").agg(
        F.count("*").alias("copies")
    )
    name_counts = coach_map.groupBy("feed_name").agg(F.count("*").alias("lines"))
    fanout_count = F.when(F.col("lines") > 1, F.col("copies")).otherwise(0)
    return (
        lookup_join(
            assignments,
            lookup_join(pair_counts, name_counts, "feed_name", "inner"),
            "feed_name",
        )
        .groupBy("coach")
        .agg(
            F.sum(F.coalesce("copies", F.lit(1))).alias("mapped_rows"),
            F.count_distinct("requisition_number").alias("requisitions"),
            F.count_distinct("feed_name").alias("recruiters"),
            F.sum(fanout_count).alias("multiplied_rows"),
        )
    )


def get_or_create_contacts(
    reviewed: DataFrame, contact_store: ContactStore
) -> DataFrame:
    """Add missing hiring managers to `contact_store`, and return the outcome for each name."""
    is_new = F.col("outcome") == CREATED
    return map_columns(
        contact_store.get_or_create(reviewed, manager_name()),
        "name_key",
        "mentions",
        "outcome",
        existing_id=F.when(~is_new, F.col("contact_id")),
        new_first=F.when(is_new, token_at("name_key", 1)),
        new_last=F.when(is_new, token_at("name_key", 2)),
        contact_id="contact_id",
    )


def suggest_spellings(reviewed: DataFrame, users: DataFrame) -> DataFrame:
    """Find the closest active users within edit distance 2 of each unmatched owner name."""
    owners = filter_not_null(
        map_columns(reviewed, owner_key=lower_and_trim("record_owner"))
    )
    owner_counts = owners.groupBy("owner_key").agg(F.count("*").alias("mentions"))
    user_keys = map_columns(users, owner_key=lower_and_trim("full_name"))
    unmatched = materialize(anti_join_unique_keys(owner_counts, user_keys, "owner_key"))
    active_users = materialize(
        users.filter("is_active")
        .groupBy(F.lower(F.trim("full_name")).alias("user_key"))
        .agg(F.min("user_id").alias("user_id"), F.count("*").alias("namesakes"))
    )
    best_matches = (
        lookup_join(
            fuzzy_match_names(unmatched, "owner_key", active_users, "user_key"),
            active_users,
            "user_key",
        )
        .groupBy("owner_key", "edit_distance")
        .agg(F.min("user_id").alias("user_id"), F.sum("namesakes").alias("tied_users"))
        .groupBy("owner_key")
        .agg(F.min(F.struct("edit_distance", "user_id", "tied_users")).alias("nearest"))
        .select("owner_key", "nearest.*")
    )
    return unmatched.join(best_matches, "owner_key", "left").fillna(0, "tied_users")


def find_owner_issues(ledger: DataFrame, users: DataFrame) -> DataFrame:
    """Find owners of open jobs who are unknown, are inactive or share a name with another user."""
    owners = (
        ledger.filter(F.col("job_status") == OPEN)
        .groupBy("owner_id")
        .agg(
            F.count("*").alias("open_jobs"),
            F.min("loaded_at").alias("oldest_loaded_at"),
        )
    )
    keyed_users = map_columns(
        users,
        "full_name",
        "is_active",
        owner_id="user_id",
        name_key=F.lower("full_name"),
    )
    # Two users per name, active first, are enough to find an alternative to any user of that name.
    top_two_by_name = (
        top_n_per_group(keyed_users, "name_key", [F.desc("is_active"), "owner_id"], 2)
        .groupBy("name_key")
        .agg(
            F.count("*").alias("namesakes"),
            F.collect_list(F.when(F.col("is_active"), F.col("owner_id"))).alias(
                "active_ids"
            ),
        )
    )
    checks = {
        "unknown": F.col("full_name").isNull(),
        "inactive": ~F.col("is_active"),
        "namesake": F.col("namesakes") > 1,
    }
    return map_columns(
        lookup_join(
            owners.join(keyed_users, "owner_id", "left"), top_two_by_name, "name_key"
        ),
        "owner_id",
        problem=first_matching_label(checks),
        full_name="full_name",
        open_jobs="open_jobs",
        oldest_loaded_at="oldest_loaded_at",
        other_user_id=F.array_min(F.array_remove("active_ids", F.col("owner_id"))),
    ).filter(F.isnotnull("problem"))


def roll_up_coach_teams(users: DataFrame, ledger: DataFrame) -> DataFrame:
    """Roll up each user's team size and open jobs across all levels of the coaching hierarchy."""
    name_key = F.lower("full_name").alias("name_key")
    ids_by_name = users.groupBy(name_key).agg(F.min("user_id").alias("parent"))
    open_jobs = ledger.filter(F.col("job_status") == OPEN)
    job_counts = open_jobs.groupBy(F.col("owner_id").alias("node")).count()
    hierarchy = lookup_join(
        map_columns(users, node="user_id", name_key=F.lower("coach")),
        ids_by_name,
        "name_key",
    )
    nodes = map_columns(
        hierarchy.join(job_counts, "node", "left"),
        "node",
        "parent",
        people=F.lit(1).cast("long"),
        jobs=F.zeroifnull("count"),
    )
    return map_columns(
        subtree_totals(nodes, ["people", "jobs"]),
        user_id="node",
        coach_id="parent",
        team_size="total_people",
        own_open_jobs="jobs",
        team_open_jobs="total_jobs",
    )


def resolve_surviving_contacts(contacts: DataFrame) -> DataFrame:
    """Map each contact to the lowest id in its connected component, linked by name or email."""
    normalized = map_columns(
        contacts,
        "contact_id",
        name=lower_and_trim("full_name"),
        email=lower_and_trim("email"),
    )
    normalized = normalized.distinct()
    by_name = normalized.groupBy("name").agg(F.min("contact_id").alias("node"))
    nodes = materialize(
        map_columns(
            lookup_join(normalized, by_name, "name"),
            "contact_id",
            "email",
            node=F.coalesce("node", "contact_id"),
        )
    )
    # Same-name contacts already share a node, so only emails shared across names need edges.
    by_email = nodes.groupBy("email").agg(F.min("node").alias("least"))
    roots = connected_components(
        lookup_join(nodes, by_email, "email", "inner").select("node", "least")
    )
    return map_columns(
        lookup_join(nodes, roots, "node"),
        "contact_id",
        survivor_id=F.coalesce("root", "node"),
    )


def merge_contacts(contacts: DataFrame, ledger: DataFrame, output: str) -> DataFrame:
    """Write a ledger remapped to surviving contact ids, and return each contact's group stats."""
    survivors = materialize(resolve_surviving_contacts(contacts))
    remapped = lookup_join(ledger, survivors, "contact_id").withColumn(
        "contact_id", F.coalesce("survivor_id", "contact_id")
    )
    merged = overwrite_table(remapped.select(*ledger.columns), f"{output}/ledger")
    job_counts = merged.groupBy(F.col("contact_id").alias("survivor_id")).agg(
        F.count("*").alias("group_jobs")
    )
    group_sizes = survivors.groupBy("survivor_id").agg(F.count("*").alias("group_size"))
    groups = group_sizes.join(job_counts, "survivor_id", "left").fillna(0, "group_jobs")
    return lookup_join(survivors, groups, "survivor_id").select(
        "contact_id", *groups.columns
    )
