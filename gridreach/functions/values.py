"""Strict parsing of dirty values. Spark's built-in casts are more lenient, accepting '7d', ' 12.5' and '2022-03'."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from gridreach.operators.columns import quoted

INTEGER = r"-?[0-9]++"
PLAIN_DECIMAL = rf"{INTEGER}(?:\.[0-9]++)?+"
ISO_DATE = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"


def matches(text: Column, pattern: str) -> Column:
    """Check whether ``text`` fully matches a regular expression."""
    return text.rlike(rf"\A(?:{pattern})\z")


def decimal_value(text: Column) -> Column:
    """Parse a plain decimal string as a double; null if invalid."""
    return F.when(matches(text, PLAIN_DECIMAL), text.try_cast("double"))


def integer_value(text: Column) -> Column:
    """Parse an integer string as a bigint; null if invalid or outside the 64-bit range."""
    return F.when(matches(text, INTEGER), text.try_cast("bigint"))


def date_value(text: Column) -> Column:
    """Parse a yyyy-MM-dd string as a date; null if malformed or not a valid calendar date."""
    return F.when(matches(text, ISO_DATE), text.try_cast("date"))


def parse_value(text: Column, type_name: str) -> Column:
    """Strictly parse ``text`` as ``int``, ``bigint``, ``double``, ``date`` or ``boolean``. ``string`` is a no-op."""
    if type_name == "string":
        return text
    if type_name == "boolean":
        return text.try_cast(type_name)
    if type_name == "int":
        return integer_value(text).try_cast(type_name)
    return {"bigint": integer_value, "double": decimal_value, "date": date_value}[
        type_name
    ](text)


def finite_or_null(number: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(F.abs(number) < math.inf, number)


def parse_measure(df: DataFrame, column: str) -> Column:
    """Convert a numeric or string measure column to double; null unless a finite number or plain decimal string."""
    if isinstance(df.schema[column].dataType, StringType):
        return decimal_value(F.col(quoted(column)))
    return finite_or_null(F.col(quoted(column)).cast("double"))


def utc_date(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / 86_400).cast("int")
    )
