"""Cleaning rules for the string columns produced by combining files with different schemas."""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from gridreach.functions.values import PLAIN_DECIMAL, date_value, decimal_value, matches
from gridreach.operators.columns import columns_of_type, quoted
from gridreach.operators.profile import value_counts
from gridreach.schemas import COORDINATES, MONTH

# String columns that record a row's provenance.
LABEL_COLUMNS = ("source_file", "file_name", "member")

# The standard rule treats strings containing any of these as junk. The hyphen also matches negative numbers.
JUNK_PATTERN = r"-|n\.a\.|/|[A-Z]"
# Strings that the standard rule parses as numbers. These never match JUNK_PATTERN.
PARSEABLE_PATTERN = r"\+?[0-9]++(?:\.[0-9]++)?+(?:e\+?[0-9]++)?+|nan"

# Non-numeric measures, and the placeholders the scanner writes in them for missing values.
TEXT_MEASURES = ("add_plmn", "nr_mode")
PLACEHOLDERS = ("", "-", "n.a.", "N/A")

# Outcomes of the standard rule. Each value is assigned to the first matching class.
VALUE_CLASSES = (
    "null_values",
    "lost_negatives",
    "junk_values",
    "kept_values",
    "unreadable_values",
)


def text_measure_columns(
    readings: DataFrame, labels: Collection[str] = LABEL_COLUMNS
) -> list[str]:
    """Return all string columns except the month, coordinate and label columns."""
    return [
        name
        for name in columns_of_type(readings, StringType)
        if name not in {MONTH, *COORDINATES, *labels}
    ]


def clean_standard(
    readings: DataFrame, labels: Collection[str] = LABEL_COLUMNS
) -> DataFrame:
    """Parse the month as a date and string measures as doubles, using the standard rule of the published tables.

    Junk and unparseable strings become null, as do negative numbers stored as text: see :func:`clean_keeping_negatives`.
    """
    parsed_measures = {
        name: standard_number(F.col(quoted(name)))
        for name in text_measure_columns(readings, labels)
    }
    return readings.withColumns(
        {**_parse_month_and_coordinates(readings), **parsed_measures}
    )


def clean_keeping_negatives(
    readings: DataFrame, labels: Collection[str] = LABEL_COLUMNS
) -> DataFrame:
    """Parse the month as a date and plain decimal strings as doubles, preserving their sign.

    ``TEXT_MEASURES`` columns remain strings, with placeholders replaced by null.
    """

    def clean_column(name: str) -> Column:
        text = F.col(quoted(name))
        return (
            F.when(~text.isin(*PLACEHOLDERS), text)
            if name.startswith(TEXT_MEASURES)
            else decimal_value(text)
        )

    measures = {
        name: clean_column(name) for name in text_measure_columns(readings, labels)
    }
    return readings.withColumns({**_parse_month_and_coordinates(readings), **measures})


def standard_number(text: Column) -> Column:
    """Parse a string as a double using the standard rule, or return null if the rule rejects it."""
    return F.when(matches(text, PARSEABLE_PATTERN), text.try_cast("double"))


def is_unparseable(text: Column) -> Column:
    """Check whether a value is neither junk nor parseable under the standard rule."""
    return ~text.rlike(JUNK_PATTERN) & ~matches(text, PARSEABLE_PATTERN)


def count_cleaning_losses(
    readings: DataFrame, labels: Collection[str] = LABEL_COLUMNS
) -> DataFrame:
    """Return one row per string measure, with its value count in each of the ``VALUE_CLASSES``."""
    text = F.col("value")
    is_negative = matches(text, f"(?=-){PLAIN_DECIMAL}")
    conditions = (
        text.isNull(),
        is_negative,
        text.rlike(JUNK_PATTERN),
        matches(text, PARSEABLE_PATTERN),
        F.lit(True),
    )
    value_class = F.coalesce(
        *(
            F.when(condition, name)
            for condition, name in zip(conditions, VALUE_CLASSES, strict=True)
        )
    )
    # Aggregate first so that the regexes run once per distinct value rather than once per row.
    return (
        value_counts(
            readings,
            [readings.schema[name] for name in text_measure_columns(readings, labels)],
            "string",
        )
        .withColumn("class", value_class)
        .groupBy("column_name")
        .agg(
            *(
                F.expr(f"sum(IF(class = '{name}', count, 0)) AS {name}")
                for name in VALUE_CLASSES
            )
        )
    )


def _parse_month_and_coordinates(readings: DataFrame) -> dict[str, Column]:
    """Build expressions parsing the month as a date and the coordinates as doubles, signed under both cleaning rules."""
    dtypes = dict(readings.dtypes)
    coordinates = {
        name: (
            decimal_value(F.col(name))
            if dtypes[name] == "string"
            else F.col(name).cast("double")
        )
        for name in COORDINATES
        if name in dtypes
    }
    return (
        {**coordinates, MONTH: date_value(F.col(MONTH).cast("string"))}
        if MONTH in dtypes
        else coordinates
    )
