"""Check that queries handle empty input tables, since days with no input are expected."""

from concurrent.futures import ThreadPoolExecutor

import pyarrow.parquet as pq

from reqsync.queries.catalog import QUERIES


def test_every_query_runs_on_empty_tables(spark, data_root, tmp_path):
    for path in (data_root / "sf0.001").glob("*.parquet"):
        pq.write_table(pq.read_table(path).slice(0, 0), tmp_path / path.name)
    with ThreadPoolExecutor(4) as pool:
        results = pool.map(
            lambda query: query(spark, str(tmp_path)).collect(), QUERIES.values()
        )
    non_empty_results = {name: rows for name, rows in zip(QUERIES, results) if rows}
    assert list(non_empty_results) == ["daily_run_all_feeds"]
    assert {row.outcome for row in non_empty_results["daily_run_all_feeds"]} == {
        "none_new"
    }
