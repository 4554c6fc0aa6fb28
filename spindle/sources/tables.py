"""Read the input tables with their declared schemas.

``ReportTables`` names one folder holding one Parquet dataset per table
(``<root>/<table>.parquet``, a file or a folder of files). Each property is a lazy
DataFrame, so Catalyst prunes columns and pushes filters into every scan.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from spindle import schemas


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One input table read with its declared schema."""
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(root, name))


def _hadoop_path(spark: SparkSession, text: str):
    """A path and its file system, as Spark's own readers see them."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(text)
    return path, path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, text: str) -> bool:
    """Whether a file or folder exists; one that can't be looked up raises an error."""
    path, files = _hadoop_path(spark, text)
    return files.exists(path)


def subfolders(spark: SparkSession, text: str) -> list[str]:
    """The folders that lie directly in a folder."""
    path, files = _hadoop_path(spark, text)
    return [found.getPath().toString() for found in files.listStatus(path) if found.isDirectory()]


def stream_source(spark: SparkSession, root: str, name: str) -> tuple[str, str | None]:
    """The folder that a stream of the table watches, and the file name it is limited to.

    A table stored as a folder of files is watched itself; one stored as a single file is
    picked out of ``root``.
    """
    path, files = _hadoop_path(spark, table_path(root, name))
    if files.getFileStatus(path).isDirectory():
        return table_path(root, name), None
    return root, f"{name}.parquet"


@dataclass(frozen=True)
class ReportTables:
    """The input tables of one deployment, read lazily from ``root``."""

    spark: SparkSession
    root: str

    def read(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)

    @property
    def cycles(self) -> DataFrame:
        return self.read("cycles")

    @property
    def tenants(self) -> DataFrame:
        return self.read("tenants")

    @property
    def machines(self) -> DataFrame:
        return self.read("machines")

    @property
    def worktimes(self) -> DataFrame:
        return self.read("worktimes")

    @property
    def ref_codes(self) -> DataFrame:
        return self.read("ref_codes")

    @property
    def lot_reports(self) -> DataFrame:
        return self.read("lot_reports")

    @property
    def report_requests(self) -> DataFrame:
        return self.read("report_requests")

    @property
    def report_runs(self) -> DataFrame:
        return self.read("report_runs")
