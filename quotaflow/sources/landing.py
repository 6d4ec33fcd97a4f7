"""The four landing tables of the crawler, read from a folder of Parquet.

A folder holds ``code_workbooks``, ``seat_workbooks``, ``seat_pages`` and
``responses``, each as ``<name>.parquet``; jobs that place local districts
in their areas also read ``local_districts``. Reads are lazy, so filters and
column selections of the jobs reach the Parquet scans.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

CODE_WORKBOOKS = "code_workbooks"
SEAT_WORKBOOKS = "seat_workbooks"
SEAT_PAGES = "seat_pages"
RESPONSES = "responses"
LOCAL_DISTRICTS = "local_districts"

RESPONSES_SCHEMA = ("response_id bigint, request_id string, status int, body string, error string, "
                    "fetched_at timestamp, recorded_at timestamp")


class Landing:
    """Lazy handles on the landing tables under ``data_dir``."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def path(self, name: str) -> str:
        return os.path.join(self.data_dir, f"{name}.parquet")

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))

    @property
    def code_workbooks(self) -> DataFrame:
        return self.table(CODE_WORKBOOKS)

    @property
    def seat_workbooks(self) -> DataFrame:
        return self.table(SEAT_WORKBOOKS)

    @property
    def seat_pages(self) -> DataFrame:
        return self.table(SEAT_PAGES)

    @property
    def responses(self) -> DataFrame:
        return self.table(RESPONSES)

    @property
    def local_districts(self) -> DataFrame:
        return self.table(LOCAL_DISTRICTS)
