"""Output folders whose tables later runs replace.

Each run writes its tables to a folder of its own. Once they are whole, the
run is added to the list of finished runs, and readers follow the newest entry.
So a reader never sees half a run, and a failed run leaves the tables as they
were. Folders of earlier runs stay until their owner removes them:
``superseded`` names them.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

RUNS_SCHEMA = "number bigint, run string"


def read_appended(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """A Parquet table to which runs append; empty before the first one."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


class Output:
    """The tables below ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._made: set[str] = set()

    def new_run(self) -> str:
        """The folder for the tables of a new run."""
        path = f"{self.root}/run-{uuid.uuid4().hex}"
        self._made.add(path)
        return path

    def _runs(self) -> list[str]:
        rows = read_appended(self.spark, f"{self.root}/finished", RUNS_SCHEMA).orderBy("number", "run").collect()
        return [f"{self.root}/{row.run}" for row in rows]

    def publish(self, path: str) -> None:
        """Make a finished run the one that readers see."""
        row = [(len(self._runs()), path.rsplit("/", 1)[1])]
        self.spark.createDataFrame(row, RUNS_SCHEMA).coalesce(1).write.mode("append").parquet(f"{self.root}/finished")

    def current(self) -> str:
        """The folder of the newest finished run."""
        runs = self._runs()
        if not runs:
            raise FileNotFoundError(f"no finished run in {self.root}")
        return runs[-1]

    def table(self, name: str) -> DataFrame:
        """A Parquet table of the newest finished run."""
        return self.spark.read.parquet(f"{self.current()}/{name}")

    def superseded(self) -> list[str]:
        """Folders of finished runs that a later one replaced."""
        return self._runs()[:-1]

    def discard(self, path: str) -> None:
        """Delete a run that this object made."""
        if path not in self._made:
            raise ValueError(f"{path} was made by another run")
        folder = self.spark._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(self.spark._jsparkSession.sessionState().newHadoopConf()).delete(folder, True)
        self._made.remove(path)


def replaced(df: DataFrame, root: str, name: str) -> DataFrame:
    """Write ``df`` as the only table of an output and read it back."""
    output = Output(df.sparkSession, root)
    run = output.new_run()
    df.write.parquet(f"{run}/{name}")
    output.publish(run)
    return df.sparkSession.read.parquet(f"{run}/{name}")
