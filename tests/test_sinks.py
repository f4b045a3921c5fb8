import random
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from reqsync.layouts import REVIEW_FILE
from reqsync.sinks.csv_files import list_csv_files, read_csv, write_csv
from reqsync.sinks.review_store import ReviewStore
from reqsync.sinks.tables import (
    KeyedTable,
    append_rows,
    compact_appended,
    read_appended,
    overwrite_date_partitions,
    overwrite_table,
)
from reqsync.sources.scan import scan_files
from tests import documents as docs
from tests.support import assert_same_rows, values
from tests.tables import (
    MONDAY,
    TUESDAY,
    WEDNESDAY,
    single_column_table,
    reviewed,
    table,
)

OUTPUT_COLUMNS = ("job_name", "coach")


def make_special_character_rows(extra_chars: str) -> list[dict]:
    """Generate rows of random text containing characters that file formats treat specially."""
    rng = random.Random(1)
    tokens = [
        *"a0 ,\"\n\r\t\\#<&'é🌙",
        "\r\n",
        '""',
        "_x000D_",
        "_x005F_",
        "&amp;",
        *extra_chars,
    ]
    texts = ["".join(rng.choices(tokens, k=rng.randint(0, 5))) for _ in range(600)] + [
        None
    ] * 20
    rows = [
        {column: rng.choice(texts) for column in OUTPUT_COLUMNS} for _ in range(800)
    ]
    return [*rows, dict.fromkeys(OUTPUT_COLUMNS)]


def test_csv_round_trip_preserves_special_characters(spark, output):
    rows = make_special_character_rows("\x00\ufeff\u2028")
    write_csv(reviewed(spark, *rows), output, OUTPUT_COLUMNS)
    expected = [tuple(row[column] or None for column in OUTPUT_COLUMNS) for row in rows]
    assert_same_rows(
        read_csv(spark, output, OUTPUT_COLUMNS).select(*OUTPUT_COLUMNS), expected
    )
    scanned_df = scan_files(list_csv_files(spark, output, "a"), REVIEW_FILE).records
    assert_same_rows(scanned_df.select(*OUTPUT_COLUMNS), expected)
    (path,) = Path(output).glob("feed=a/stamp=20241104/*.csv")
    header, *records = docs.read_csv_bytes(path.read_bytes())
    assert header == ["Job Name", "Coach"]
    assert_same_rows(
        ([cell or None for cell in record] for record in records), expected
    )


def test_write_csv_overwrites_only_specified_partitions(spark, output):
    days = (MONDAY, TUESDAY, WEDNESDAY)
    write_csv(
        reviewed(spark, *({"run_date": day, "job_name": "old"} for day in days)),
        output,
        OUTPUT_COLUMNS,
    )
    partitions = [("a", MONDAY), ("a", TUESDAY), ("c", MONDAY)]
    write_csv(reviewed(spark, {"job_name": "new"}), output, OUTPUT_COLUMNS, partitions)
    stored_df = read_csv(spark, output, OUTPUT_COLUMNS).select("stamp", "job_name")
    assert_same_rows(stored_df, [("20241104", "new"), ("20241106", "old")])
    assert [path.parent.name for path in sorted(Path(output).rglob("*.csv"))] == [
        "stamp=20241104",
        "stamp=20241106",
    ]
    assert not Path(output, "feed=c").exists()


@pytest.mark.parametrize("name", ["notes.txt", "payroll.xlsx", "partners"])
def test_overwrite_table_rejects_folder_with_unrelated_files(spark, output, name):
    overwrite_table(spark.range(1), output)
    assert overwrite_table(spark.range(2), output).count() == 2
    Path(output, name).write_text("keep")
    with pytest.raises(FileExistsError, match=name):
        overwrite_table(spark.range(1), output)
    assert Path(output, name).read_text() == "keep"


def test_overwrite_with_empty_input_clears_date_partition(spark, output):
    df = single_column_table(spark, "run_date date", [MONDAY, TUESDAY]).withColumn(
        "v", F.lit(1)
    )
    overwrite_date_partitions(df, output, [MONDAY, TUESDAY])
    assert overwrite_date_partitions(df.limit(0), output, [MONDAY]).isEmpty()
    assert values(spark.read.parquet(output), "run_date") == [TUESDAY]


def test_review_store_replaces_or_clears_only_specified_batches(spark, output):
    initial_df = reviewed(
        spark, {"batch_id": 1}, {"batch_id": 1}, {"batch_id": 2}, {"batch_id": 3}
    )
    store = ReviewStore(spark, output, initial_df.schema)
    assert store.read().isEmpty()
    store.publish(initial_df)
    revised_df = reviewed(
        spark, {"batch_id": 1, "revision": 2, "run_date": TUESDAY, "job_name": ""}
    )
    for _ in range(2):
        store.publish(
            revised_df, batch_ids=single_column_table(spark, "batch_id long", [2])
        )
        assert_same_rows(
            store.read(), revised_df.union(initial_df.filter("batch_id = 3"))
        )
    assert values(store.read("a", MONDAY), "batch_id") == [3]
    assert store.read("b").isEmpty()


def test_keyed_table_ignores_duplicate_and_uncommitted_versions(spark, output):
    def make_df(*pairs):
        return table(spark, "k string, v int", pairs)

    keyed_table = KeyedTable(spark, output, ["k"], make_df().schema, full_every=3)
    keyed_table.upsert(make_df(("a", 1), (None, 1), ("b", 1)), 0)
    keyed_table.upsert(make_df(("a", None), (None, 2)), 1)
    keyed_table.upsert(make_df(("a", 9)), 1)
    with pytest.raises(Exception, match="stopped"):
        keyed_table.upsert(
            spark.range(1).select(
                F.lit("b").alias("k"), F.raise_error("stopped").cast("int").alias("v")
            )
        )
    assert_same_rows(keyed_table.read(), [("a", None), (None, 2), ("b", 1)])
    keyed_table.upsert(make_df(("c", 3)))
    keyed_table.upsert(make_df(("c", 4)))
    assert_same_rows(keyed_table.read(), [("a", None), (None, 2), ("b", 1), ("c", 4)])
    assert all("version=3" in path for path in keyed_table.read().inputFiles())


def test_empty_append_adds_no_partition_and_compaction_preserves_rows(spark, output):
    schema = spark.range(0).schema
    for start, stop in ((0, 2), (2, 2), (2, 4), (4, 6)):
        append_rows(spark.range(start, stop), output)
    assert len(list(Path(output).glob("write_no=*"))) == 3
    assert compact_appended(spark, output) == compact_appended(spark, output) == 3
    append_rows(spark.range(6, 7), output)
    assert len(read_appended(spark, output, schema).inputFiles()) == 2
    for stored_df in (read_appended(spark, output, schema), spark.read.parquet(output)):
        assert values(stored_df, "id") == list(range(7))
