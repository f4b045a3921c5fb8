"""Test sketch accuracy against exact results and evaluate models on held-out data."""

import random
import re
from collections import Counter, defaultdict
from pathlib import Path
from statistics import mean, median

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from reqsync.layouts import KEY_COLUMNS
from reqsync.learning import overtime, owners, pay
from reqsync.learning.features import ConvergenceError
from reqsync.learning.owners import apply_aliases, learn_aliases
from reqsync.plans import estimates
from reqsync.queries import read_feeds
from reqsync.queries.catalog import QUERIES
from reqsync.queries.estimates import TRAINING_CUTOFF
from reqsync.sources.tables import read_table
from tests import tables
from tests.support import assert_same_rows, values
from tests.tables import MONDAY, TUESDAY, single_column_table, feed, table


def test_distinct_counts_are_within_five_percent(spark, data_dir):
    rows = {
        name: export.select("export_date", KEY_COLUMNS[name], "recruiter").collect()
        for name, export in read_feeds(spark, data_dir).items()
    }
    result = QUERIES["approx_distinct_keys"](spark, data_dir).collect()
    assert_same_rows(
        (row[:2] for row in result), {(n, row[0]) for n in rows for row in rows[n]}
    )
    for name, day, row_count, *approx_counts in result:
        cumulative = [row for row in rows[name] if row[0] <= day]
        daily = [row for row in cumulative if row[0] == day]
        assert row_count == len(daily)
        for estimate, (subset, col_index) in zip(
            approx_counts, ((daily, 1), (cumulative, 1), (cumulative, 2))
        ):
            exact = len({row[col_index] for row in subset} - {None})
            assert abs(estimate - exact) <= max(2, 0.05 * exact)


def test_cumulative_counts_use_only_stored_sketches(spark, output):
    estimates.summarize_exports(
        {"a": feed(spark, "a", {"job_req_id": "1"}, {"job_req_id": ""}, {})}, output
    )
    tuesday_df = feed(
        spark, "a", *({"job_req_id": key, "export_date": TUESDAY} for key in "122")
    )
    totals = estimates.estimate_cumulative_distinct(
        estimates.summarize_exports({"a": tuesday_df}, output)
    )
    assert_same_rows(totals, [("a", MONDAY, 3, 2, 2, 1), ("a", TUESDAY, 3, 2, 3, 1)])


def test_pay_quantiles_are_input_values_within_rank_tolerance(spark):
    count = 50_000
    valid_df = spark.range(count, numPartitions=5).selectExpr(
        "1 AS batch_id",
        "1 AS revision",
        "'a' AS feed",
        "'L1' AS pay_grade",
        f"format_number(id * 7919 % {count} + 1, 0) AS salary_high",
    )
    invalid_df = tables.reviewed(
        spark, {"pay_grade": "L1", "salary_high": "TBD"}, {"salary_high": "5"}
    )
    (result,) = estimates.estimate_pay_quantiles(
        valid_df.union(invalid_df.select(*valid_df.columns))
    ).collect()
    assert result.priced_rows == count
    for name, quantile in estimates.QUANTILES.items():
        assert (
            result[name].is_integer()
            and abs(result[name] - quantile * count) <= 0.01 * count
        )


def test_pay_quantiles_on_sample_batches(spark, data_dir):
    records = read_table(spark, data_dir, "reviewed_rows").collect()
    latest_revisions = dict(
        sorted((record.batch_id, record.revision) for record in records)
    )
    groups = defaultdict(list)
    for record in records:
        amount = re.fullmatch(
            r"-?[0-9]{1,15}(\.[0-9]+)?", (record.salary_high or "").replace(",", "")
        )
        if (
            amount
            and record.pay_grade is not None
            and record.revision == latest_revisions[record.batch_id]
        ):
            groups[record.feed, record.pay_grade].append(float(amount[0]))
    result = QUERIES["approx_pay_quantiles"](spark, data_dir).collect()
    assert_same_rows(
        (row[:3] for row in result), ((*key, len(groups[key])) for key in groups)
    )
    for row in result:
        ranked, n = list(enumerate(sorted(groups[row[:2]]), 1)), row.priced_rows
        for name, q in estimates.QUANTILES.items():
            assert row[name] in [
                value for rank, value in ranked if abs(rank - q * n) <= n / 100 + 1
            ]


def test_new_key_detection_on_sample_feed(spark, data_dir):
    def count_numeric_keys(table_name: str, key_column: str) -> Counter:
        keys = values(read_table(spark, data_dir, table_name), key_column)
        return Counter(
            int(text) for text in keys if re.fullmatch("[0-9]{1,18}", text or "")
        )

    exported = count_numeric_keys("feed_a", "job_req_id")
    loaded = count_numeric_keys("job_ledger", "client_req_number")
    result = QUERIES["approx_new_key_screen"](spark, data_dir).collect()
    assert_same_rows((row[:2] for row in result), exported.items())
    new_keys = exported.keys() - loaded.keys()
    flagged_keys = {key for key, _, is_flagged in result if is_flagged}
    assert flagged_keys <= new_keys and len(flagged_keys) >= 0.98 * len(new_keys)


def test_ledger_bloom_filter_is_small_and_has_no_false_negatives(spark, output):
    count = 200_000
    ledger = spark.range(count).select(
        (F.col("id") * 2).cast("string").alias("client_req_number")
    )
    bloom_filter = estimates.write_ledger_bloom_filter(ledger, output)
    assert sum(path.stat().st_size for path in Path(output).rglob("*")) < 3 * count
    export = spark.range(2 * count).select(
        F.col("id").cast("string").alias("job_req_id")
    )
    flagged_df = estimates.flag_definitely_new_keys(export, bloom_filter).filter(
        "surely_new"
    )
    assert flagged_df.filter("req_number % 2 = 0").isEmpty()
    assert flagged_df.count() > 0.995 * count


def test_all_keys_are_new_when_ledger_has_no_valid_keys(spark, output):
    bloom_filter = estimates.write_ledger_bloom_filter(
        tables.ledger(spark, "N/A"), output
    )
    export = feed(spark, "a", {"job_req_id": "1"}, {"job_req_id": "01"}, {})
    assert_same_rows(
        estimates.flag_definitely_new_keys(export, bloom_filter), [(1, 2, True)]
    )


def test_frequent_values_are_found_among_many_rare_ones(spark):
    rng = random.Random(1)
    data = (
        ["hot"] * 30_000
        + [""] * 1000
        + ["tepid"] * 450
        + [f"rare {n}" for n in range(68_550)]
    )
    rng.shuffle(data)
    df = single_column_table(spark, "v string", data + [None] * 50_000).repartition(5)
    result = estimates.find_frequent_values(df, ["v"]).collect()
    assert sorted(row.field_value for row in result) == ["", "hot"]
    for row in result:
        assert row.non_null_rows == 100_000
        assert abs(row.estimated_rows - data.count(row.field_value)) <= 100


def test_frequent_values_on_sample_feed(spark, data_dir):
    result = QUERIES["approx_frequent_values"](spark, data_dir).collect()
    rows = read_table(spark, data_dir, "feed_c").collect()
    for field in ("job_requisition_id", "recruiter", "hiring_manager", "candidate_id"):
        exact = Counter(row[field] for row in rows if row[field] is not None)
        total = exact.total()
        frequent = {row.field_value: row for row in result if row.field_name == field}
        assert {
            value for value, count in exact.items() if count >= total / 100
        } <= frequent.keys()
        for value, row in frequent.items():
            assert row.non_null_rows == total
            assert abs(row.estimated_rows - exact[value]) <= total / 200 <= exact[value]


def test_training_requires_consistent_label_and_listing_before_cutoff(spark, output):
    def make_row(key, classification, day=MONDAY):
        return {
            "requisition_number": key,
            "classification": classification,
            "export_date": day,
        }

    export = feed(
        spark,
        "b",
        make_row("1", None),
        make_row("1", "EXEMPT", TUESDAY),
        make_row("2", "Nonexempt"),
        make_row("2", "non-exempt"),
        make_row("2", "TBD"),
        make_row("3", "Exempt"),
        make_row("3", "Nonexempt"),
        make_row("4", "Exempt", TUESDAY),
        make_row(None, "Exempt"),
    )
    predictions = overtime.learn_overtime_class(export, TUESDAY, output).predictions
    assert_same_rows(
        predictions.select("requisition_number", "known_exempt", "is_training"),
        [("1", True, True), ("2", False, True), ("3", None, False), ("4", True, False)],
    )


def test_overtime_model_meets_accuracy_threshold_and_scores_unseen_data(
    spark, data_dir, output
):
    result = overtime.learn_overtime_class(
        read_table(spark, data_dir, "feed_b"), TRAINING_CUTOFF, output
    )
    held_out = result.predictions.filter(
        "NOT is_training AND known_exempt IS NOT NULL"
    ).collect()
    accuracy = sum(row.predicted_exempt == row.known_exempt for row in held_out) / len(
        held_out
    )
    assert accuracy == result.report.first().accuracy >= 0.85
    unseen_df = feed(
        spark,
        "b",
        {"requisition_number": "1", "requisition_title": None, "grade_code": "?"},
    )
    scored_df = overtime.predict_exempt(
        PipelineModel.load(f"{output}/model"), overtime.requisitions(unseen_df)
    )
    assert 0 <= scored_df.first().exempt_probability <= 1


def test_pay_model_halves_baseline_error_and_scores_unseen_data(
    spark, data_dir, output
):
    export = read_table(spark, data_dir, "feed_a")
    result = pay.learn_pay(export, TRAINING_CUTOFF, output)
    midpoints, first_seen = defaultdict(list), {}
    for row in (
        export.filter("job_req_id IS NOT NULL").orderBy(F.desc("export_date")).collect()
    ):
        first_seen[row.job_req_id] = row.export_date
        matches = (
            re.findall(pattern, row.salary_range or "")
            for pattern in ("[0-9]+,[0-9]+", "[0-9]+")
        )
        bounds = next((amounts[:2] for amounts in matches if len(amounts) > 1), [])
        if (
            60_000
            <= (midpoint := sum(int(bound.replace(",", "")) for bound in bounds) / 2)
            <= 300_000
        ):
            midpoints[row.job_req_id].append(midpoint)
    rows = result.predictions.collect()
    assert {row.job_req_id: (row.known_pay, row.is_training) for row in rows} == {
        key: (
            max(midpoints[key], default=None),
            bool(midpoints[key]) and day < TRAINING_CUTOFF,
        )
        for key, day in first_seen.items()
    }
    baseline = median(row.known_pay for row in rows if row.is_training)
    held_out = [row for row in rows if row.known_pay and not row.is_training]
    mae = mean(abs(row.estimated_pay - row.known_pay) for row in held_out)
    assert mae <= mean(abs(baseline - row.known_pay) for row in held_out) / 2
    report = result.report.first()
    assert report.mean_error == pytest.approx(mae) and report.iterations > 0
    unseen_df = feed(
        spark, "a", {"job_req_id": "1", "external_title": None, "job_region": "Moon"}
    )
    scored_df = pay.predict_pay(
        PipelineModel.load(f"{output}/model"), pay.requisitions(unseen_df)
    )
    assert 30_000 < scored_df.first().estimated_pay < 300_000


def test_models_predict_with_little_or_no_training_data(spark, output):
    overtime_df = feed(
        spark, "b", {"requisition_number": "1", "classification": "Exempt"}
    )
    pay_df = feed(spark, "a", {"job_req_id": "1"})
    for cutoff, is_exempt, expected_pay in (
        (MONDAY, False, 180_000),
        (TUESDAY, True, 90_000),
    ):
        classes = overtime.learn_overtime_class(
            overtime_df, cutoff, f"{output}/overtime"
        ).predictions
        assert values(classes, "predicted_exempt") == [is_exempt]
        amounts = pay.learn_pay(pay_df, cutoff, f"{output}/pay").predictions
        assert values(amounts, "estimated_pay") == [pytest.approx(expected_pay)]


def test_fit_raises_convergence_error_at_max_iterations(
    spark, data_root, output, monkeypatch
):
    monkeypatch.setattr(pay, "MAX_ITERATIONS", 2)
    with pytest.raises(ConvergenceError):
        pay.learn_pay(
            read_table(spark, f"{data_root}/sf0.001", "feed_a"), TRAINING_CUTOFF, output
        )
    monkeypatch.setattr(owners, "MAX_ITERATIONS", 1)
    with pytest.raises(ConvergenceError):
        learn_aliases(
            single_column_table(spark, "typed_name string", ["Ada Vale"]),
            tables.users(spark),
            output,
        )


def generate_synthetic_staff(rng: random.Random):
    """Return synthetic users and a map of typed name to (true user ID or None, variant type)."""

    def random_name(num_syllables: int) -> str:
        syllables = (
            rng.choice("bdfgklmnprstvz") + rng.choice("aeiou")
            for _ in range(num_syllables)
        )
        return "".join(syllables).title()

    common_given_names = [random_name(3) for _ in range(25)]
    people = [
        (rng.choice(common_given_names) if n >= 20 else random_name(4), random_name(4))
        for n in range(400)
    ]
    labels = {
        f"{rng.choice(common_given_names)} {random_name(4)}": (None, "stranger")
        for _ in range(200)
    }
    for user_id, (given, surname) in enumerate(people):
        typo_index = rng.randrange(1, len(surname))
        variants = {
            "listed": f"{surname.upper()}, {given} Q",
            "shortened": f"{given[: rng.randint(2, 4)]} {surname}",
            "nickname": f"{given[::-1]} {surname}",
            "typo": f"{given} {surname[:typo_index]}x{surname[typo_index + 1 :]}",
        }
        variant, name = (
            ("former", f"{given} {random_name(4)}")
            if user_id < 20
            else rng.choice([*variants.items()])
        )
        labels |= {f"{given} {surname}": (user_id, "exact"), name: (user_id, variant)}
    return [
        (n, " ".join(name), *name, True, None) for n, name in enumerate(people)
    ], labels


def test_learned_aliases_match_known_users_and_skip_unknown_names(spark, output):
    staff, labels = generate_synthetic_staff(random.Random(1))
    mentions = single_column_table(spark, "typed_name string", [*labels, " ", None])
    aliases = learn_aliases(
        mentions, table(spark, tables.USER_SCHEMA, staff), output
    ).aliases
    matches = {
        row.typed_name: row.user_id if row.is_match else None
        for row in aliases.collect()
    }
    assert matches.pop(" ") is None and matches.keys() == labels.keys()
    scores = defaultdict(Counter)
    for name, (user_id, variant) in labels.items():
        scores[variant][matches[name] == user_id] += 1
    accuracy = {
        variant: score[True] / score.total() for variant, score in scores.items()
    }
    assert min(accuracy.values()) >= 0.9, accuracy
    corrected = [
        name if user is None else staff[user][1] for name, user in matches.items()
    ]
    assert_same_rows(
        apply_aliases(mentions, aliases, "typed_name"), zip([*corrected, " ", None])
    )


def test_owner_matching_learns_former_surname_and_rejects_other_given_names(
    spark, data_root
):
    rows = QUERIES["learn_owner_matching"](spark, f"{data_root}/sf0.01").collect()
    matches = {row.typed_name: row.full_name if row.is_match else None for row in rows}
    expected = {
        "Sabra Ostrey": "Sabra Kelvane",
        "Ostrey, Sabra K": "Sabra Kelvane",
        "Sab Kelvane": "Sabra Kelvane",
        "Ilsa Quxrrin": "Ilsa Quorrin",
        "Quorrin, Joric": None,
        "Unassigned": None,
    }
    assert {name: matches[name] for name in expected} == expected
    renamed_users = {
        row.full_name
        for row in rows
        if row.is_match and row.variation == "former_surname"
    }
    assert renamed_users == {"Sabra Kelvane"}
