"""Readers for the document store's ledgers, pay bands, user directory pages and review files."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reqsync.functions.dates import extract_file_date
from reqsync.functions.keys import strict_number
from reqsync.layouts import BAND_WORKBOOK, LEDGER_EXPORT, REVIEW_FILE, Layout
from reqsync.operators.shape import map_columns
from reqsync.operators.tuning import prevent_inlining
from reqsync.sources.folder_tree import with_file_bytes
from reqsync.sources.routing import is_ledger, newest_files
from reqsync.sources.scan import OK, ScanResult, scan_files

_USER_SCHEMA = "Id string, Name string, FirstName string, LastName string, Coach string, IsActive variant"
_WRAPPED_PAGE_SCHEMA = f"page struct<records array<struct<{_USER_SCHEMA}>>>, is_whole boolean, damage string"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "damage",
}


def scan_ledgers(files: DataFrame) -> ScanResult:
    """Read all ledger exports, in either Latin-1 CSV or workbook format."""
    return scan_files(files.filter(is_ledger()), LEDGER_EXPORT)


def scan_bands(files: DataFrame) -> ScanResult:
    """Read pay bands from the workbooks in `bands/`, formatting whole-number grades as integers."""
    rows = scan_files(
        files.filter(F.col("folder").startswith("bands/")), BAND_WORKBOOK
    ).rows
    int_grade = F.col("sg_number").try_cast("long")
    grade = F.when(int_grade == F.col("sg_number"), int_grade.cast("string")).otherwise(
        F.col("sg")
    )
    return ScanResult(rows.withColumn("sg", grade).drop("sg_number"))


def scan_reviewed(
    files: DataFrame, run_date: date | None = None, layout: Layout = REVIEW_FILE
) -> ScanResult:
    """Read the latest review file per folder and date, optionally filtered to `run_date`.

    The date comes from the timestamp in the file name; files without one are ignored.
    """
    dated_files = files.withColumn("run_date", extract_file_date("file_name"))
    date_filter = (
        F.col("run_date").isNotNull()
        if run_date is None
        else F.col("run_date") == run_date
    )
    return scan_files(
        newest_files(dated_files.filter(date_filter), ["folder", "run_date"]), layout
    )


def scan_directory(files: DataFrame) -> ScanResult:
    """Read users from the JSON result pages in `directory/`, dropping the pagination fields."""
    pages = with_file_bytes(files.filter(F.col("folder").startswith("directory/")))
    text = F.ltrim(
        F.try_validate_utf8(F.col("file_bytes").cast("string")), F.lit("\ufeff")
    )
    # The parser ignores trailing text after a top-level value. Wrap it in an object to detect that.
    wrapped = F.concat(F.lit('{"page":'), text, F.lit(',"is_whole":true}'))
    parsed = prevent_inlining(
        F.from_json(wrapped, _WRAPPED_PAGE_SCHEMA, _STRICT_JSON_OPTIONS)
    )
    is_valid = F.col("parsed.is_whole") & F.col("parsed.damage").isNull()
    users = pages.select(
        "folder", "file_name", "file_id", parsed.alias("parsed")
    ).select(
        "folder",
        "file_name",
        "file_id",
        F.when(is_valid, OK).otherwise("unreadable").alias("verdict"),
        F.posexplode_outer(F.when(is_valid, F.col("parsed.page.records"))).alias(
            "at", "user"
        ),
    )
    return ScanResult(
        map_columns(
            users,
            "folder",
            "file_name",
            "file_id",
            "verdict",
            file_format=F.lit("json"),
            record_no=F.col("at") + 1,
            user_id=strict_number("user.Id"),
            full_name="user.Name",
            first_name="user.FirstName",
            last_name="user.LastName",
            coach="user.Coach",
            is_active=F.to_json("user.IsActive").eqNullSafe("true"),
        )
    )
