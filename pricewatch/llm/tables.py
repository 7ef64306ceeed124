"""Reading input tables and keeping intermediate results on the session's shared folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from pricewatch.sources.paths import run_dir


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


class Workspace:
    """A fresh shared folder for one run; stages written here survive lost executors."""

    def __init__(self, spark: SparkSession, job: str):
        self.spark = spark
        self.path = run_dir(spark, os.path.join("llm", job))

    def keep(self, df: DataFrame, name: str) -> DataFrame:
        """Write ``df`` once and return it as read back, which cuts its lineage."""
        target = os.path.join(self.path, name)
        df.write.parquet(target)
        return self.spark.read.schema(df.schema).parquet(target)
