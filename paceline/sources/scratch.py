"""Intermediate tables materialized to shared storage so that they survive executor loss."""

import tempfile
from itertools import count
from uuid import uuid4

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from paceline.sources.files import Folder

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session can do without one."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR_SETTING} to a folder that all executors share."
        )
    return tempfile.gettempdir()


class Scratch(Folder):
    """A unique temporary directory under the checkpoint directory.

    It is deleted on exit from a ``with`` block, or otherwise when the application ends.
    """

    def __init__(self, spark: SparkSession):
        super().__init__(
            spark, f"{get_checkpoint_dir(spark).rstrip('/')}/paceline-{uuid4().hex}"
        )
        self._spark = spark
        self._numbers = count(1)
        self._fs.mkdirs(self._location)
        self._fs.deleteOnExit(self._location)

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *_) -> None:
        self._fs.cancelDeleteOnExit(self._location)
        self._fs.delete(self._location, True)

    def new_path(self) -> str:
        """Return an unused path inside this directory."""
        return f"{self.path}/{next(self._numbers)}"

    def hold(self, df: DataFrame) -> DataFrame:
        """Materialize a DataFrame to Parquet and read it back, truncating its lineage.

        Unlike a checkpoint, Parquet supports column pruning and gives Spark accurate size
        statistics for choosing a join strategy.
        """
        path = self.new_path()
        df.write.parquet(path)
        return self._spark.read.schema(df.schema).parquet(path)

    def hold_counted(self, df: DataFrame) -> tuple[DataFrame, int]:
        """Materialize a DataFrame with ``hold`` and count its rows in the same pass."""
        observation = Observation()
        materialized_df = self.hold(df.observe(observation, F.count("*").alias("rows")))
        return materialized_df, observation.get["rows"]


def hold(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame for the lifetime of the application."""
    return Scratch(df.sparkSession).hold(df)
