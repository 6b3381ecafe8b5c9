"""Tuning settings read from the Spark session config. They affect how work is distributed, never the results."""

from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Setting:
    key: str
    default: int

    def of(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.key, str(self.default)))


# Maximum measured size of a table that can be broadcast.
BROADCAST_LIMIT_BYTES = Setting("spark.kerbflow.broadcastLimitBytes", 128 * 2**20)
# Hot key threshold: keys with fewer rows stay in a single task, regardless of their share of the table.
MIN_HOT_ROWS = Setting("spark.kerbflow.minHotRows", 20_000)
SHUFFLE_TASKS = Setting("spark.sql.shuffle.partitions", 200)
