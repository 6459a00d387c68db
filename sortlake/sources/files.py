"""Parquet table layers and where they live.

A *lake* is one root folder on a shared file system (any Hadoop URI) with
one sub-folder per layer: ``raw``, ``staged``, ``warehouse``, ``archive``,
``stream`` and ``state``. Jobs write whole tables with Spark's overwrite
mode and read them back, so a rerun replaces a table instead of adding to
it. The root comes from the session setting ``spark.sortlake.lake.dir``;
when that is unset it is a folder inside the shared ``spark.checkpoint.dir``
the cluster names. Each source folder gets its own sub-lake (under the
package version), so jobs over different sources never overwrite each
other.
"""

from __future__ import annotations

import hashlib
import os
import re
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sortlake.sources.schemas import RAW_SCHEMAS, raw_schema

LAKE_DIR_KEY = "spark.sortlake.lake.dir"
CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
#: Stored tables are mostly text and keys, which these options pack into about 60 % of the space that Spark's defaults take.
PACKED = {"compression": "zstd", "parquet.compression.codec.zstd.level": "6",
          "parquet.page.size": str(8 << 20), "parquet.page.row.count.limit": "1000000"}


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for written tables and checkpoints."""
    root = spark.conf.get(LAKE_DIR_KEY, None)
    if root:
        return root.rstrip("/")
    ckpt = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    if ckpt:
        return ckpt.rstrip("/") + "/sortlake-lake"
    if spark.sparkContext.master.startswith("local"):
        # A single-machine session may keep its lake in a fresh local folder.
        import tempfile

        local = tempfile.mkdtemp(prefix="sortlake-lake-")
        spark.conf.set(LAKE_DIR_KEY, local)
        return local
    raise RuntimeError(
        f"set {LAKE_DIR_KEY} or {CHECKPOINT_DIR_KEY} to a folder on a shared file system"
    )


def checkpointed(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the shared checkpoint folder and cut its lineage.

    Used where one intermediate result feeds several branches of a job;
    later stages then read the checkpoint files instead of recomputing the
    whole plan. When the cluster names no checkpoint folder, one inside the
    lake root is used.
    """
    sc = df.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir(df.sparkSession) + "/checkpoints")
    return df.checkpoint(eager=True)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder is there, on any file system that Spark reads."""
    there = spark._jvm.org.apache.hadoop.fs.Path(path)
    return there.getFileSystem(spark._jsc.hadoopConfiguration()).exists(there)


def source_key(source: str) -> str:
    """A short, stable folder name for a source path or URL."""
    base = re.sub(r"[^A-Za-z0-9_.-]+", "_", os.path.basename(source.rstrip("/")) or "source")
    digest = hashlib.sha1(source.encode("utf-8")).hexdigest()[:10]
    return f"{base}-{digest}"


@dataclass(frozen=True)
class Lake:
    """Paths of the layers of one lake."""

    root: str

    def raw(self, table: str) -> str:
        return f"{self.root}/raw/{table}"

    def staged(self, table: str) -> str:
        return f"{self.root}/staged/{table}"

    def warehouse(self, table: str) -> str:
        return f"{self.root}/warehouse/{table}"

    def archive(self, table: str) -> str:
        return f"{self.root}/archive/{table}"

    def stream(self, name: str) -> str:
        return f"{self.root}/stream/{name}"

    def state(self, name: str) -> str:
        return f"{self.root}/state/{name}"

    def path(self, *parts: str) -> str:
        return "/".join([self.root, *parts])


def lake_for(spark: SparkSession, source: str) -> Lake:
    """The lake that holds the layers built from one source.

    The path carries the package version, so stream checkpoints and stored
    layers of one release are never resumed by another.
    """
    from sortlake import __version__

    return Lake(f"{shared_dir(spark)}/v{__version__}/{source_key(source)}")


def read_source_table(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    """Read one app table of a Parquet source folder; see :func:`read_app_table`."""
    return read_app_table(spark, f"{source_dir}/{table}.parquet", table)


def read_app_table(spark: SparkSession, path: str, table: str) -> DataFrame:
    """The declared columns that a stored app table has, in their declared types.

    A column that the source does not have stays absent, so no rule applies
    to it; times that a database stores as such become text.
    """
    stored = spark.read.parquet(path)
    return stored.select(*[F.col(f.name).cast(f.dataType).alias(f.name)
                           for f in raw_schema(table) if f.name in stored.columns])


def read_stored_tables(spark: SparkSession, source_dir: str, tables) -> dict[str, DataFrame]:
    """App tables with the columns and types they are stored with, declared or not."""
    return {t: spark.read.parquet(f"{source_dir}/{t}.parquet") for t in tables}


def read_source_tables(spark: SparkSession, source_dir: str, tables) -> dict[str, DataFrame]:
    """Lazily read several app tables; nothing is scanned until an action."""
    return {t: read_source_table(spark, source_dir, t) for t in tables}


def write_table(df: DataFrame, path: str) -> None:
    """Replace the table at ``path`` whole."""
    df.write.mode("overwrite").options(**PACKED).parquet(path)


def read_table(spark: SparkSession, path: str, schema=None) -> DataFrame:
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def write_counted(df: DataFrame, path: str) -> int:
    """Replace the table at ``path`` and return how many rows it then holds.

    The rows are counted in the stored table, which reads only the footers
    of its Parquet files.
    """
    df.write.mode("overwrite").options(**PACKED).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).count()


def write_tables(frames: dict[str, DataFrame], paths: dict[str, str], parallel: int = 8) -> dict[str, int]:
    """Write several tables concurrently and return the row counts of the stored tables.

    Independent writes share the cluster better than a serial loop; an error
    in any write is raised after the others finish.
    """
    return run_parallel({n: (lambda n=n: write_counted(frames[n], paths[n])) for n in frames}, parallel)


def run_parallel(tasks: dict, parallel: int = 8) -> dict:
    """Run independent Spark actions from a thread pool; raise the first error."""
    with ThreadPoolExecutor(max_workers=max(1, min(parallel, len(tasks)))) as pool:
        futures = {n: pool.submit(fn) for n, fn in tasks.items()}
        errors = [f.exception() for f in futures.values()]
    for e in errors:
        if e is not None:
            raise e
    return {n: f.result() for n, f in futures.items()}


def known_table(table: str) -> bool:
    return table in RAW_SCHEMAS


def read_layer(spark: SparkSession, root: str, tables, schemas: dict | None = None) -> dict[str, DataFrame]:
    """Lazily read a named set of tables stored as ``root/<table>``."""
    schemas = schemas or {}
    return {t: read_table(spark, f"{root}/{t}", schemas.get(t)) for t in tables}
