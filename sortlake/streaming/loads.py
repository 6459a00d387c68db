"""Stream new comments into the tables that batch loads write.

Each micro-batch is one load: it adds its staged rows and what they mean for
the warehouse, all at once. A batch that is replayed after a stop finds its
rows already there and adds none.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sortlake.plans.incremental import load_changes
from sortlake.sources.loads import LoadedTables
from sortlake.streaming.jobs import raw_stream


def stream_comments(spark: SparkSession, landing_dir: str, checkpoint: str, root: str, file_glob: str = "*.parquet",
                    max_files_per_trigger: int | None = None) -> None:
    """Load all comments that have landed since the last call into the tables below ``root``, then stop.

    Batch loads into the same root have to wait until it is done.
    """

    def load(batch: DataFrame, batch_id: int) -> None:
        load_changes(batch.sparkSession, LoadedTables(batch.sparkSession, root), {"comments": batch})

    raw = raw_stream(spark, landing_dir, "comments", file_glob, max_files_per_trigger)
    (raw.writeStream.option("checkpointLocation", checkpoint).foreachBatch(load).trigger(availableNow=True).start()
     .awaitTermination())
