"""Parse and format numbers and pay amounts stored as strings."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from reqsync.functions.text import ColumnLike, as_column, drop_commas

HOURS_PER_YEAR = 2080

# Maximum number of integer digits that a double, and thus a spreadsheet cell, represents exactly.
EXACT_DIGITS = 15


def validate_decimal(text: ColumnLike, max_digits: int | None = EXACT_DIGITS) -> Column:
    """Return `text` if it is ASCII digits with an optional minus sign and fraction; else null."""
    text = as_column(text)
    return F.when(text.rlike(rf"\A-?[0-9]{{1,{max_digits or ''}}}(\.[0-9]+)?\z"), text)


def to_number(text: ColumnLike, max_digits: int | None = EXACT_DIGITS) -> Column:
    return validate_decimal(text, max_digits).try_cast("double")


def to_amount(text: ColumnLike, max_digits: int | None = EXACT_DIGITS) -> Column:
    """Parse a manually entered amount, allowing commas as thousands separators."""
    return to_number(drop_commas(text), max_digits)


def to_whole(text: ColumnLike, max_digits: int | None = None) -> Column:
    """Parse a manually entered amount as a long, truncating toward zero."""
    decimal = validate_decimal(drop_commas(text), max_digits)
    return F.substring_index(decimal, ".", 1).try_cast("long")


def format_without_exponent(number: ColumnLike) -> Column:
    """Format a number without the scientific notation that Spark uses from ten million upwards."""
    text = as_column(number).cast("string")
    fixed_point = as_column(number).try_cast("decimal(38,6)").cast("string")
    formatted = F.when(
        text.contains("E"), F.regexp_replace(fixed_point, r"(?<!\.)0{1,5}\z", "")
    )
    return F.when(formatted.cast("double") == as_column(number), formatted).otherwise(
        text
    )


def round_half_even(amount: ColumnLike) -> Column:
    return F.bround(amount, 0).try_cast("long")


def to_code(value: ColumnLike) -> Column:
    """Cast a grade or other code to a string, stripping the `.0` suffix added by numeric cells."""
    return F.regexp_replace(as_column(value).cast("string"), r"\.0\z", "")


def range_midpoint(text: ColumnLike) -> Column:
    """The middle of a range like `$80,000 - $100,000` or `80000-100000`.

    Other formats give odd results (`$90,000` gives 45), which the pay check then flags.
    """

    def average_first_two_matches(pattern: str) -> Column:
        matches = F.regexp_extract_all(text, F.lit(pattern), 0)
        low, high = (
            drop_commas(F.get(matches, index)).try_cast("double") for index in (0, 1)
        )
        return (low + high) / 2

    return F.coalesce(
        average_first_two_matches("(?<![0-9])[0-9]++,[0-9]+"),
        average_first_two_matches("[0-9]+"),
    )


def annualize(rate: ColumnLike, hours: int = HOURS_PER_YEAR) -> Column:
    """Compute annual pay from an hourly rate with a leading currency symbol, like `$27.40`."""
    hourly_rate = validate_decimal(F.substr(rate, F.lit(2))).try_cast("decimal(33,18)")
    return (hourly_rate * hours).cast("double")
