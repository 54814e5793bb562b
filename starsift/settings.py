"""Size thresholds for choosing between equivalent execution strategies.

Values come from the Spark session config and can be set with ``--conf``. They never affect results.
"""

from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class ConfigLimit:
    key: str
    default: int

    def get(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.key, str(self.default)))


# Maximum measured table size, in bytes, for a broadcast join. Larger tables use a salted join.
BROADCAST_BYTES = ConfigLimit("spark.starsift.broadcastBytes", 32 * 1024 * 1024)

# Maximum number of dictionary entries to broadcast. The rest are looked up with a join.
DICTIONARY_ENTRIES = ConfigLimit("spark.starsift.dictionaryEntries", 500_000)
