"""Size thresholds for choosing physical execution strategies, configurable through the Spark session."""

from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Limit:
    """A Spark config key and its default value."""

    key: str
    default: int

    def of(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.key, str(self.default)))


# Join keys with more rows than this are treated as skewed and split across tasks.
ROWS_PER_KEY = Limit("spark.txrisk.rowsPerKey", 250_000)

# Number of feature vectors that a task compares or expands at a time.
VECTORS_PER_BLOCK = Limit("spark.txrisk.vectorsPerBlock", 8_192)

# Maximum measured size of a table to broadcast.
BROADCAST_BYTES = Limit("spark.txrisk.broadcastBytes", 32 << 20)

# Categorical features above this cardinality are encoded with a join instead of an inline expression.
INLINE_CATEGORIES = Limit("spark.txrisk.inlineCategories", 256)
