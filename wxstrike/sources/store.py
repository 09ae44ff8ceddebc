"""Stored tables: where jobs write their outputs and how they replace or append them.

A *store* is a folder on shared storage holding one Parquet table per sub-folder. Jobs that must
persist a table (the link table, the enriched table, the ledger, side tables) take a ``Store``.
When none is given, a fresh store is opened under the cluster's shared checkpoint folder
(``spark.checkpoint.dir``), so that every run starts from an empty store and never reads what an
earlier run left behind.
"""

from __future__ import annotations

import re
import uuid
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    A session on one machine falls back to its warehouse folder; a cluster must name a folder, since
    executors cannot read each other's disks. The folder is also registered with the SparkContext so
    that ``checkpoint()`` works.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if sc.master.partition("[")[0] != "local":
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_checkpoints"
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def checkpointed(df: DataFrame, free_shuffles: bool = False) -> DataFrame:
    """Materialise ``df`` reliably in the shared checkpoint folder and cut its lineage.

    With ``free_shuffles`` the shuffle files that it took go at once, not when the driver next collects its garbage.
    """
    spark = df.sparkSession
    shared_root(spark)
    if not free_shuffles:
        return df.checkpoint(eager=True)
    before = spark.conf.get(SHUFFLE_CLEANUP)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        return df.select("*").checkpoint(eager=True)  # a plan of its own, so that df can still be run again
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, before)


@dataclass(frozen=True)
class Store:
    """A folder of Parquet tables.

    A table that is replaced as a whole gets a new version, a folder of its own beside the earlier ones. It counts
    from the moment Spark marks its write as finished, so a reader sees the old table or the new one, never
    half of either, and a write that stops halfway changes nothing. Earlier versions stay readable.
    """

    root: str

    @staticmethod
    def fresh(spark: SparkSession, job: str) -> "Store":
        """A new, empty store for one run of ``job`` under the shared checkpoint folder."""
        return Store(f"{shared_root(spark)}/wxstrike-store/{job}-{uuid.uuid4().hex[:12]}")

    def path(self, table: str) -> str:
        return f"{self.root}/{table}"

    def versions(self, spark: SparkSession, table: str, complete: bool = True) -> list[int]:
        """Numbers of the table's versions, from 1; unfinished ones only when ``complete`` is false."""
        pattern = spark._jvm.org.apache.hadoop.fs.Path(f"{self.path(table)}.versions/*" + ("/_SUCCESS" if complete else ""))
        found = pattern.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(pattern)
        return sorted(int(re.search(r"\.versions/(\d+)", f.getPath().toString())[1]) for f in found or [])

    def _folder(self, spark: SparkSession, table: str, version: int | None = None) -> str:
        """Where a version lies, the latest complete one by default; a table that only grows has no versions."""
        known = self.versions(spark, table)
        if version is not None and version not in known:
            raise ValueError(f"{table} has no complete version {version}")
        return f"{self.path(table)}.versions/{version or known[-1]:08}" if known else self.path(table)

    def read(self, spark: SparkSession, table: str, schema: StructType | str | None = None, version: int | None = None) -> DataFrame:
        """Read a stored table; an absent or empty table reads as empty when its schema is given."""
        folder = self._folder(spark, table, version)
        if schema is None:
            return spark.read.parquet(folder)
        if isinstance(schema, str):
            schema = StructType.fromDDL(schema)
        try:
            return spark.read.schema(schema).parquet(folder).select(*schema.names)
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return spark.createDataFrame([], schema)

    def has(self, spark: SparkSession, table: str) -> bool:
        """Whether ``table`` has been written to this store."""
        try:
            self.read(spark, table)
            return True
        except AnalysisException as error:
            # a folder without any data file is a table that nothing was written to yet
            if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
                raise
            return False

    def replace(self, df: DataFrame, table: str, partition_by: list[str] | None = None) -> DataFrame:
        """Write ``df`` as the table's next version, which may be built from the current one, and return the stored table."""
        spark = df.sparkSession
        number = max(self.versions(spark, table, complete=False), default=0) + 1
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(f"{self.path(table)}.versions/{number:08}")
        return self.read(spark, table, df.schema, number)

    def append(self, df: DataFrame, table: str, partition_by: list[str] | None = None) -> None:
        """Append ``df`` to ``table`` (creating it when absent)."""
        writer = df.write.mode("append")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(self._folder(df.sparkSession, table))

    def append_file(self, spark: SparkSession, file: str, table: str, name: str) -> None:
        """Append a Parquet file that was written elsewhere in this store to ``table`` by moving it there under ``name``.

        Its rows appear all at once, and no job runs for them.
        """
        origin, target = (spark._jvm.org.apache.hadoop.fs.Path(p) for p in (file, f"{self.path(table)}/{name}"))
        files = target.getFileSystem(spark._jsc.hadoopConfiguration())
        files.mkdirs(target.getParent())
        if not files.rename(origin, target):
            raise OSError(f"{file} could not be moved to {table}")

    def replace_partition(self, df: DataFrame, table: str, *columns: str) -> None:
        """Overwrite only the partitions by ``columns`` present in ``df``, so a replayed batch is idempotent."""
        (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(*columns).parquet(self._folder(df.sparkSession, table)))
