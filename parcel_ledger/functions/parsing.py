"""Parsers for dates, amounts, file name patterns and JSON documents stored as strings.

All expressions use built-in Spark functions and return null instead of raising on malformed input.
"""

import re
import uuid
from datetime import date, timedelta
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Prefix of tracking numbers issued by the carrier.
CARRIER_PREFIX = "1Z"

# Characters for `btrim` to strip from manually entered text; `trim` only removes spaces.
WHITESPACE_CHARS = " \t\n\r\f\v"

ISO_DATE_PATTERN = r"^(?!0000)\d{4}-\d\d?-\d\d?\z"
MONTH_FIRST_DATE_PATTERN = r"^\d\d?/\d\d?/(?!0000)\d{4}\z"

MANTISSA_PATTERN = r"^ *+[+-]?(?:\d++\.?\d*+|\.\d++)"
PLAIN_NUMBER_PATTERN = rf"{MANTISSA_PATTERN} *+\z"
SCIENTIFIC_NUMBER_PATTERN = rf"{MANTISSA_PATTERN}[eE][+-]?\d++ *+\z"

# Longest date ranges for which the filter uses an IN list of date strings, and predicate pushdown, respectively.
MAX_ENUMERATED_DAYS = 100
MAX_PUSHDOWN_DAYS = 31


def parse_date(column: str) -> Column:
    """Parse a yyyy-MM-dd or MM/dd/yyyy string as a date, returning null if it is invalid.

    Surrounding spaces and single-digit months and days are accepted; two-digit years, a trailing time
    and nonexistent dates are not. The format is checked by regex before a plain cast, because
    trying each format in turn raises a JVM exception on every other row.
    """
    text = F.trim(column)
    month_and_day = F.replace(F.substring_index(text, "/", 2), F.lit("/"), F.lit("-"))
    iso_text = F.concat_ws("-", F.substring_index(text, "/", -1), month_and_day)
    return (
        F.when(text.rlike(ISO_DATE_PATTERN), text)
        .when(text.rlike(MONTH_FIRST_DATE_PATTERN), iso_text)
        .try_cast("date")
    )


def standardize_date(column: str) -> Column:
    """Normalize a date string to yyyy-MM-dd. Unparseable values are left unchanged to avoid data loss."""
    return F.coalesce(parse_date(column).cast("string"), F.col(column).cast("string"))


def enumerate_date_strings(start_date: date, end_date: date) -> list[str]:
    """Return every trimmed string that `parse_date` maps to a date from `start_date` to `end_date`, inclusive."""
    if start_date > end_date:
        raise ValueError(f"A window cannot start on {start_date} and end on {end_date}")
    days = (
        start_date + timedelta(offset)
        for offset in range((end_date - start_date).days + 1)
    )
    return sorted(
        {
            text
            for day in days
            for month in (day.month, f"{day.month:02}")
            for day_of_month in (day.day, f"{day.day:02}")
            for text in (
                f"{day.year:04}-{month}-{day_of_month}",
                f"{month}/{day_of_month}/{day.year:04}",
            )
        }
    )


def is_date_between(column: str, start_date: date, end_date: date) -> Column:
    """Return true where the string parses to a date in the inclusive range, and false or null otherwise.

    A date has at most eight string representations, and an IN lookup is several times faster than
    parsing. Neither predicate can be pushed down to the scan, but substring predicates can. They don't
    change the result, and let Parquet skip row groups whose dictionary has no date in the range.
    """
    day_count = (end_date - start_date).days + 1
    if day_count > MAX_ENUMERATED_DAYS:
        return parse_date(column).between(start_date, end_date)
    text = F.col(column)
    date_strings = enumerate_date_strings(start_date, end_date)
    is_in_range = F.trim(text).isin(date_strings)
    if day_count > MAX_PUSHDOWN_DAYS:
        return is_in_range
    substrings = [
        value
        for value in date_strings
        if not any(other != value and other in value for other in date_strings)
    ]
    return is_in_range & reduce(or_, map(text.contains, substrings))


def parse_number(column: str, number_type: str = "decimal(18,3)") -> Column:
    """Parse a numeric string, by default as an exact decimal rounded half-up to three places.

    Separators, currency symbols, NaN, Infinity and values that overflow the type return null. Casting
    1e-99999999 to a decimal would take many minutes, so scientific notation is first range-checked
    as a double, which immediately underflows to zero or overflows to infinity for such values.
    """
    text = F.col(column)
    magnitude = F.abs(text.try_cast("double"))
    bounded_text = F.when(magnitude == 0, "0").when(magnitude < float("inf"), text)
    numeric_text = F.when(text.rlike(PLAIN_NUMBER_PATTERN), text).when(
        text.rlike(SCIENTIFIC_NUMBER_PATTERN), bounded_text
    )
    return numeric_text.try_cast(number_type)


def glob_to_like_pattern(file_pattern: str) -> str:
    """Convert a glob with `*` and `?` wildcards to a pattern for `Column.like`."""
    return (
        re.sub(r"([\\%_])", r"\\\1", file_pattern).replace("*", "%").replace("?", "_")
    )


def with_json_object(
    df: DataFrame, output_column: str, text: Column, schema: str
) -> DataFrame:
    """Add `output_column` with `text` parsed as the struct `schema`, or null unless it is one valid JSON object.

    `from_json` alone accepts trailing content after a document, so the text is wrapped in an array
    between two sentinels. They are random, so the input cannot spoof them, and they are adjacent to it
    only if it is exactly one value. `from_json` also cannot distinguish a syntax error from a field
    type mismatch. The few records it flags as corrupt are therefore reparsed as variants, where a
    mismatched field simply becomes null.
    """
    sentinel = uuid.uuid4().hex
    sentinel_json = f'{{"_seal":"{sentinel}"}}'
    envelope_text = F.concat(
        F.lit(f'{{"documents":[{sentinel_json},'), text, F.lit(f",{sentinel_json}]}}")
    )
    document_type = StructType.fromDDL(schema).add("_seal", "string").simpleString()
    envelope_type = f"struct<documents: array<{document_type}>, damage: string>"
    strict_options = {
        "allowSingleQuotes": "false",
        "allowNonNumericNumbers": "false",
        "columnNameOfCorruptRecord": "damage",
    }

    def reparse_if_corrupt(envelope: Column) -> Column:
        reparsed = F.try_variant_get(
            F.try_parse_json(envelope["damage"]), "$", envelope_type
        )
        return F.when(envelope["damage"].isNull(), envelope).otherwise(reparsed)

    def extract_document(envelope: Column) -> Column:
        before, document, after = (
            F.get(envelope["documents"], index) for index in range(3)
        )
        return F.when(
            (before["_seal"] == sentinel) & (after["_seal"] == sentinel), document
        )

    # Emit the document through a generator (explode) so it is parsed once, however many filters and columns use it.
    parsed = F.array(F.from_json(envelope_text, envelope_type, strict_options))
    return df.withColumn(
        output_column,
        F.explode(
            F.transform(F.transform(parsed, reparse_if_corrupt), extract_document)
        ),
    )
