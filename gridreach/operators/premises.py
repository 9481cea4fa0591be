"""Deduplicate premises releases, which contain both repeated rows and later corrections."""

from pyspark.sql import Column, DataFrame

from gridreach.operators.ranking import last_per_key


def get_latest_rows(release: DataFrame, *columns: Column | str) -> DataFrame:
    """Return the row with the highest ``row_no`` per ``uprn``, pruning to ``columns`` before the shuffle if given."""
    return last_per_key(
        release.select("uprn", "row_no", *columns) if columns else release,
        ["uprn"],
        ["row_no"],
    )
