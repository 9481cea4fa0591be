"""Per-postcode gigabit metrics, updated incrementally as release files and corrections arrive in any order."""

import math
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from gridreach.functions.aggregates import percentage
from gridreach.operators.premises import get_latest_rows
from gridreach.schemas import RELEASE_2025, STATUS, WHITE_STATUS, to_ddl
from gridreach.session import checkpoint
from gridreach.storage.batches import KeyedTable
from gridreach.storage.workspace import Workspace
from gridreach.streaming.arrivals import run_incremental_job

_PREMISES_ATTRIBUTES = {
    "postcode": "string",
    STATUS: "string",
    "current_gigabit": "boolean",
}
_PREMISES_SCHEMA = {"uprn": "bigint", "row_no": "bigint", **_PREMISES_ATTRIBUTES}
# Maps each per-postcode count column to the SQL predicate that selects the premises to count.
_COUNT_CONDITIONS = {
    "premises": "true",
    "gigabit_white": f"{STATUS} = '{WHITE_STATUS}'",
    "current_gigabit_count": "current_gigabit",
    "flags_known": "current_gigabit IS NOT NULL",
}


class PostcodeGigabit:
    """Maintains a table of current premises and a table of counts per postcode.

    A correction retracts the old record's contribution and adds the new one, so a postcode never has to be fully
    re-aggregated, regardless of how many premises it has.
    """

    def __init__(self, workspace: Workspace, buckets: int = 8) -> None:
        make_table = partial(KeyedTable, workspace.spark, buckets=buckets)
        postcode_schema = to_ddl(
            {"postcode": "string", **dict.fromkeys(_COUNT_CONDITIONS, "bigint")}
        )
        self._premises = make_table(
            workspace.path("current_premises"), to_ddl(_PREMISES_SCHEMA), ["uprn"]
        )
        self._postcodes = make_table(
            workspace.path("postcode_counts"), postcode_schema, ["postcode"]
        )

    def writer(self, release_rows: DataFrame) -> DataStreamWriter:
        """Create the writer for a stream of release rows."""
        return release_rows.writeStream.foreachBatch(self.apply)

    def apply(self, release_rows: DataFrame, batch_id: int) -> None:
        """Process one micro-batch. Changes are computed against the pre-batch snapshots, so replays are idempotent."""
        incoming = checkpoint(get_latest_rows(release_rows, *_PREMISES_ATTRIBUTES))
        existing = self._premises.read(before=batch_id, keys_in=incoming).selectExpr(
            "uprn", "struct(*) AS old"
        )
        joined = incoming.selectExpr("uprn", "struct(*) AS new").join(
            existing, "uprn", "left"
        )
        changes = checkpoint(joined.filter("old IS NULL OR new.row_no > old.row_no"))
        self._premises.upsert(batch_id, changes.select("new.*"))

        deltas = (
            changes.selectExpr("stack(2, 1, new, -1, old) AS (sign, row)")
            .select("sign", "row.*")
            .filter(F.col("postcode").isNotNull())
            .groupBy("postcode")
            .agg(
                *(
                    F.expr(f"sum(IF({condition}, sign, 0)) AS {name}")
                    for name, condition in _COUNT_CONDITIONS.items()
                )
            )
        )
        counts = (
            self._postcodes.read(before=batch_id, keys_in=deltas)
            .unionByName(deltas)
            .groupBy("postcode")
            .agg(*(F.sum(name).alias(name) for name in _COUNT_CONDITIONS))
        )
        self._postcodes.upsert(batch_id, counts, delete_where=F.col("premises") == 0)

    def table(self) -> DataFrame:
        """Return the current metrics for every postcode that has premises."""
        gigabit_pct = percentage(
            F.col("current_gigabit_count"), F.col("flags_known"), of_nothing=math.nan
        )
        return (
            self._postcodes.read()
            .withColumn("current_gigabit_prop", gigabit_pct)
            .drop("flags_known")
        )


def stream_postcode_gigabit(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, *, buckets: int = 8
) -> DataFrame:
    """Incrementally update per-postcode gigabit metrics from the 2025 release files and their corrections.

    Only the latest row per premises is counted, so a correction can move it to another postcode. Postcodes with no
    remaining premises are deleted. Each micro-batch reads only the buckets it affects; ``buckets`` must stay the same
    for a given output directory.
    """
    workspace = Workspace(spark, out_dir)
    job = PostcodeGigabit(workspace, buckets)
    run_incremental_job(
        data_dir, RELEASE_2025.dataset, job.writer, workspace, list(_PREMISES_SCHEMA)
    )
    return job.table()
