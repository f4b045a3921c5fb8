"""Remove boilerplate lines that appear on too large a fraction of a site's pages."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reqsync.llm.columns import (
    count_below,
    spare_name,
    text_or_empty,
    bind_once,
    with_struct_fields,
)
from reqsync.llm.skew import salted_lookup
from reqsync.workspace import materialize

PADDING = " \t\r"

# Captures a URL's host: after the scheme and user info, before any port, path, query or fragment.
URL_HOST = r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#]*@)?(\[[^\]]*\]|[^/?#:]+)"


def drop_boilerplate(
    pages: DataFrame,
    max_share: float = 0.02,
    min_pages: int = 3,
    copies_count_once: bool = False,
    min_own_share: float = 0.0,
    site: str = "source",
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Remove lines from `text` that appear on more than `max_share` of their host's pages.

    `site` holds a URL or hostname. A line must also appear on at least `min_pages` pages, so that
    small sites do not lose all their content. Lines are compared by 64-bit hash after trimming
    spaces, tabs and carriage returns. Adds `n_lines` and `n_dropped_lines`.

    Every row is returned and counts as a page, including duplicates and rows without text. A line
    counts once per page. Blank lines and lines at exactly `max_share` are kept. Null text stays
    null with zero lines, and a page containing only boilerplate becomes empty. Pages without a
    site are grouped as one host. `doc_id` is only used to salt large hosts and may be null or
    duplicated. Added columns overwrite those of the same name. Empty input gives empty output.

    By default, a page with enough duplicates loses all its lines. With `copies_count_once`, a
    host's pages with identical lines count once in both the line and page counts, leaving exact
    duplicates to deduplication. `min_own_share` does the same for near duplicates: a page that
    would retain less than that fraction of its characters is excluded from the line counts. An
    article shared by near duplicates is then kept, while a footer that also appears on other pages
    is removed everywhere. This requires a second counting pass.

    Only hashes are shuffled for counting. The pages themselves are not shuffled as long as the
    per-host boilerplate lists are small enough for Spark to broadcast.
    """
    if not 0 < max_share <= 1:
        raise ValueError("max_share must be above 0 and at most 1")
    host_col = spare_name("host")
    size_col = spare_name("pages")
    boilerplate_col = spare_name("banned")
    keyed = pages.withColumn(
        host_col, F.xxhash64(extract_host(F.col(site).cast("string")))
    )
    page_keys = _page_keys(text_or_empty(text))

    def join_boilerplate(
        df: DataFrame, line_keys: Column, *dedup_keys: Column
    ) -> DataFrame:
        """Join each page to its host's boilerplate, computed from the `line_keys` of `df`."""
        hashed = df.select(
            F.col(host_col).alias("host"), line_keys.alias("lines"), *dedup_keys
        )
        if copies_count_once:
            page_counts = hashed.groupBy(*hashed.columns).agg(
                F.count("*").alias("rows")
            )
        else:
            page_counts = hashed.withColumn("rows", F.lit(1))
        hosts = _boilerplate_by_host(page_counts, max_share, min_pages).toDF(
            host_col, size_col, boilerplate_col
        )
        return salted_lookup(
            keyed, hosts, host_col, size_col, F.struct(doc_id, F.octet_length(text))
        )

    def is_boilerplate(key: Column) -> Column:
        return F.get(
            boilerplate_col, count_below(F.col(boilerplate_col), key)
        ).eqNullSafe(key)

    def clean_lines(lines: Column) -> Column:
        return bind_once(
            F.filter(lines, lambda line: ~bind_once(_line_key(line), is_boilerplate)),
            lambda content_lines: F.struct(
                F.array_join(content_lines, "\n").alias(text),
                _length(lines).alias("n_lines"),
                (_length(lines) - _length(content_lines)).alias("n_dropped_lines"),
            ),
        )

    joined = join_boilerplate(keyed, page_keys)
    cleaned = bind_once(F.split(text, "\n"), clean_lines)
    if min_own_share:
        has_enough_content = F.length(cleaned[text]) >= min_own_share * F.length(text)
        candidate_keys = F.filter(
            page_keys, lambda key, index: (index == 0) | is_boilerplate(key)
        )
        recount_keys = F.when(has_enough_content, candidate_keys).otherwise(
            _page_keys(F.lit(""))
        )
        joined = join_boilerplate(
            joined, recount_keys, F.xxhash64(page_keys).alias("page")
        )
    return with_struct_fields(joined, cleaned).drop(host_col, boilerplate_col)


def extract_host(site: Column) -> Column:
    """Return the URL's host, or the input if not a URL, lowercased and without a leading `www.`."""
    host = F.coalesce(F.nullif(F.regexp_extract(site, URL_HOST, 1), F.lit("")), site)
    return F.regexp_replace(F.lower(host), r"^www\.", "")


def _boilerplate_by_host(
    pages: DataFrame, max_share: float, min_pages: int
) -> DataFrame:
    """Return the input row count (`rows`) and sorted boilerplate line hashes for each `host`.

    The list size is bounded regardless of host size: each entry appears on more than `max_share`
    of the pages, so there are fewer entries than the average lines per page divided by `max_share`.
    """
    is_blank = F.col("line") == _line_key(F.lit(""))
    # Use explode_outer: with explode, Spark would rehash every page to check for an empty array.
    line_counts = materialize(
        pages.select("host", "rows", F.explode_outer("lines").alias("line"))
        .groupBy("host", "line")
        .agg(F.count("*").alias("holders"), F.sum("rows").alias("rows"))
        .filter(
            F.when(is_blank, F.col("rows")).otherwise(F.col("holders")) >= min_pages
        )
    )
    host_totals = line_counts.filter(is_blank).select(
        "host", "rows", "holders", "holders"
    )
    host_totals = host_totals.toDF("host", "rows", "size", "pages")
    line_stats = salted_lookup(
        line_counts.drop("rows"), host_totals, "host", "size", F.col("line")
    )
    return materialize(
        line_stats.filter(F.col("holders") / F.col("pages") > max_share)
        .groupBy("host", "rows")
        .agg(
            F.sort_array(F.collect_list(F.when(~is_blank, F.col("line")))).alias(
                "lines"
            )
        )
    )


def _page_keys(text: Column) -> Column:
    """Return a page's distinct line hashes, plus a blank-line sentinel used to count pages."""
    return F.array_union(
        F.array(_line_key(F.lit(""))), F.transform(F.split(text, "\n"), _line_key)
    )


def _line_key(line: Column) -> Column:
    return F.xxhash64(F.btrim(line, F.lit(PADDING)))


def _length(lines: Column) -> Column:
    return F.coalesce(F.array_size(lines), F.lit(0))
