"""Storage for job outputs and intermediate tables."""

import logging
import uuid
from collections.abc import Callable, Mapping, Sequence
from contextlib import AbstractContextManager
from dataclasses import dataclass
from weakref import WeakKeyDictionary

from pyspark.ml.util import MLWritable
from pyspark.sql import DataFrame, SparkSession

from tillbook.session import default_setting, map_concurrently
from tillbook.sources import files

log = logging.getLogger(__name__)

CHECKPOINT_SETTING = "spark.checkpoint.dir"
WAREHOUSE_SETTING = "spark.sql.warehouse.dir"
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
COMMIT_MARKER = "_SUCCESS"
COMMIT_MARKER_OPTION = "mapreduce.fileoutputcommitter.marksuccessfuljobs"
MAX_LOGGED_ROWS = 40

# Staging directory of each DataFrame returned by ``materialize``. ``drop_materialized`` can only delete these.
_MATERIALIZED_DIRS: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that all executors reach, as named by ``spark.checkpoint.dir``.

    A session without that setting gets a folder in its warehouse, which the executors share as well.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if shared_dir is None:
        shared_dir = files.join(
            spark.conf.get(WAREHOUSE_SETTING), "tillbook-checkpoints"
        )
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir


def _new_staging_path(spark: SparkSession, prefix: str) -> str:
    app_dir = f"tillbook-{spark.sparkContext.applicationId}"
    return files.join(get_shared_dir(spark), app_dir, f"{prefix}-{uuid.uuid4().hex}")


def materialize(
    df: DataFrame, partition_by: str | None = None, options: Mapping | None = None
) -> DataFrame:
    """Write a DataFrame to Parquet in the shared directory and return a scan of it.

    Use this for DataFrames that are read multiple times. Unlike a cache, the table survives executor loss,
    uses no memory, and gives the planner accurate size statistics for broadcast decisions. Each call creates
    a new staging directory, which is deleted by ``drop_materialized`` or when the application exits.
    Upstream shuffle files are cleaned up immediately.
    """
    spark = df.sparkSession
    path = _new_staging_path(spark, "stage")
    with shuffle_cleanup(spark):
        df.write.options(**options or {}).parquet(path, "errorifexists", partition_by)
    files.remove_on_exit(spark, path)
    materialized_df = spark.read.schema(df.schema).parquet(path)
    _MATERIALIZED_DIRS[materialized_df] = path
    return materialized_df


def drop_materialized(*dfs: DataFrame) -> None:
    """Delete the files of materialized DataFrames that are no longer needed, such as a previous iteration's state.

    Any derived DataFrames must be written first. Raises ``ValueError`` for DataFrames not returned by ``materialize``.
    """
    if not all(df in _MATERIALIZED_DIRS for df in dfs):
        raise ValueError(
            "Only a result of materialize can be discarded, and only once."
        )
    for df in dfs:
        files.remove(df.sparkSession, _MATERIALIZED_DIRS.pop(df))


def shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Enable shuffle file cleanup at the end of each query, unless the session explicitly disables it.

    Otherwise the files remain until JVM garbage collection. Use this for steps that write their results,
    since re-evaluating a DataFrame has to recompute its shuffles.
    """
    return default_setting(spark, SHUFFLE_CLEANUP_SETTING, "true")


def checkpoint(df: DataFrame) -> DataFrame:
    """Checkpoint iteration state to the shared directory, truncating lineage and preserving partitioning."""
    get_shared_dir(df.sparkSession)
    with shuffle_cleanup(df.sparkSession):
        # A DataFrame captures the cleanup setting at creation, so create a new one inside this context.
        return df.select("*").checkpoint()


@dataclass(frozen=True)
class Output:
    """A job's output directory, containing named Parquet tables and models."""

    spark: SparkSession
    folder: str

    @classmethod
    def for_job(
        cls, spark: SparkSession, job_name: str, out_dir: str | None
    ) -> "Output":
        """Create an output at ``out_dir``, defaulting to a new path under the shared directory."""
        output = cls(
            spark, str(out_dir) if out_dir else _new_staging_path(spark, job_name)
        )
        log.info("%s writes to %s", job_name, output.folder)
        return output

    def path(self, name: str) -> str:
        return files.join(self.folder, name)

    def child(self, name: str) -> "Output":
        return Output(self.spark, self.path(name))

    def has(self, name: str) -> bool:
        """Return whether the table has been committed."""
        return files.exists(self.spark, files.join(self.path(name), COMMIT_MARKER))

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))

    def _reread(self, name: str, written_df: DataFrame) -> DataFrame:
        return self.spark.read.schema(written_df.schema).parquet(self.path(name))

    def write(
        self,
        name: str,
        df: DataFrame,
        partition_by: str | None = None,
        options: Mapping | None = None,
    ) -> DataFrame:
        """Write a table, overwriting any existing table with that name, and return the stored rows."""
        if not files.is_absent_or_table(self.spark, self.path(name)):
            raise FileExistsError(
                f"{self.path(name)} holds something other than a table and will not be replaced"
            )
        writer = df.write.options(**options or {}).option(COMMIT_MARKER_OPTION, True)
        with shuffle_cleanup(df.sparkSession):
            writer.parquet(self.path(name), "overwrite", partition_by)
        return self._reread(name, df)

    def pin_settings(self, **settings: object) -> None:
        """Save the settings on the first run and raise ``ValueError`` if a later run resumes with different ones."""
        path = self.path("_settings")
        current_settings = repr(settings)
        saved_settings = files.read_text(self.spark, path)
        if not saved_settings:
            files.write_text(self.spark, path, current_settings)
        elif saved_settings != current_settings:
            raise ValueError(
                f"{self.folder} was built with other inputs or settings, {saved_settings}; name a new folder."
            )

    def add_model(self, prefix: str, model: MLWritable) -> str:
        """Save a Spark ML model under a unique name and return that name. Never overwrites existing data."""
        name = f"{prefix}-{uuid.uuid4().hex}"
        model.save(self.path(name))
        return name

    def write_once(self, name: str, build_fn: Callable[[], DataFrame]) -> DataFrame:
        """Read the table if it is already committed; otherwise build and write it."""
        return self.read(name) if self.has(name) else self.write(name, build_fn())

    def write_all(self, **tables: DataFrame) -> dict[str, DataFrame]:
        """Write independent tables concurrently."""
        stored_dfs = map_concurrently(
            self.spark, lambda item: self.write(*item), tables.items()
        )
        return dict(zip(tables, stored_dfs))

    def report(self, **tables: DataFrame) -> dict[str, DataFrame]:
        """Write summary tables and log their first rows."""
        stored_tables = self.write_all(**tables)
        if log.isEnabledFor(logging.INFO):
            for name, df in stored_tables.items():
                log.info(
                    "%s\n%s",
                    name,
                    df.limit(MAX_LOGGED_ROWS).toPandas().to_string(index=False),
                )
        return stored_tables

    def replace_partitions(
        self, name: str, df: DataFrame, partition_col: str
    ) -> DataFrame:
        """Overwrite only the partitions present in ``df`` and return the full table."""
        writer = df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        writer.partitionBy(partition_col).parquet(self.path(name))
        return self._reread(name, df)

    def append_new(
        self, name: str, df: DataFrame, key_cols: Sequence[str]
    ) -> DataFrame:
        """Append rows whose key is not already in the table and return the full table."""
        if files.exists(self.spark, self.path(name)):
            df = df.join(self._reread(name, df), list(key_cols), "left_anti").select(
                *df.columns
            )
        df.write.mode("append").parquet(self.path(name))
        return self._reread(name, df)
