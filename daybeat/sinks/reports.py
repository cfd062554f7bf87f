"""Published report tables, partitioned as ``<root>/<table>/as_of=<date>``."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from daybeat.sinks.partitions import overwrite_partitions


class ReportStore:
    """Storage for the published report tables that dashboards and chat bots read."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def publish(self, name: str, df: DataFrame, dates: Sequence[date]) -> DataFrame:
        """Overwrite the partitions for ``dates``, even those with no rows, and read them back."""
        overwrite_partitions(
            df, f"{self.root}/{name}", "as_of", [str(day) for day in dates]
        )
        return self.read(name, dates, df.schema).select(*df.columns)

    def quarantine(self, app: str, as_of: date, bad_lines: DataFrame) -> DataFrame:
        """Publish an app's rejected log lines to its quarantine table for the report date."""
        quarantine_df = bad_lines.withColumn("as_of", F.lit(as_of))
        return self.publish(f"{app}_quarantine", quarantine_df, [as_of])

    def read(
        self, name: str, dates: Sequence[date], schema: StructType | None = None
    ) -> DataFrame:
        """Read a table's partitions for ``dates`` without listing its other partitions."""
        path = f"{self.root}/{name}"
        reader = self.spark.read.schema(schema) if schema else self.spark.read
        return reader.option("basePath", path).parquet(
            *(f"{path}/as_of={day}" for day in dates)
        )
