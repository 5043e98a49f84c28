"""Reading the HR tables from a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from staffline.sources.schemas import TABLE_SCHEMAS


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read ``<source_dir>/<name>.parquet`` with the table's fixed schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


class HrTables:
    """Accessors for every HR input table of one folder.

    Each table is read once per instance: the file listing happens once, and
    every plan built from the instance refers to the same relation, so Spark
    can recognise and reuse identical sub-plans.
    """

    def __init__(self, spark: SparkSession, source_dir: str):
        self.spark = spark
        self.source_dir = source_dir
        self._tables: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in TABLE_SCHEMAS:
            raise AttributeError(name)
        if name not in self._tables:
            self._tables[name] = read_table(self.spark, self.source_dir, name)
        return self._tables[name]


def hr_tables(spark: SparkSession, source_dir: str) -> HrTables:
    return HrTables(spark, source_dir)
