"""CSV exports that this library and other tools can read back losslessly."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructType

from gridreach.functions.text import decimal_text
from gridreach.operators.columns import columns_of_type, quoted
from gridreach.storage import files

_CSV_OPTIONS = {"header": "true", "escape": '"', "lineSep": "\n"}


def write_csv(df: DataFrame, path: str) -> None:
    """Write a directory of CSV files, each with a header, replacing any existing export at ``path``.

    Embedded quotes are doubled, whitespace is preserved and numbers never use scientific notation. Nulls are written
    as empty fields, empty strings as ``""`` and arrays as JSON.
    """
    decimal_cols = {
        name: decimal_text(F.col(quoted(name)))
        for name in columns_of_type(df, DoubleType)
    }
    json_cols = {
        name: F.to_json(quoted(name)) for name in columns_of_type(df, ArrayType)
    }
    with files.publishing(df.sparkSession, path) as staging_path:
        writer = df.withColumns(decimal_cols | json_cols).write.options(**_CSV_OPTIONS)
        writer.csv(
            staging_path, ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False
        )


def read_csv_export(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    *,
    multiline: bool = True
) -> DataFrame:
    """Read a CSV export, as strings unless a schema is given. Disable ``multiline`` to read large files in parallel."""
    # Unquoted empty fields are null regardless of nullValue. A sentinel that matches no value keeps "" as a string.
    return spark.read.options(**_CSV_OPTIONS).csv(
        path, schema, multiLine=multiline, nullValue="\0"
    )
