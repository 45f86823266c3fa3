"""Size thresholds for selecting execution strategies.

Each is a Spark setting that can be tuned per cluster. None of them affects which rows a job returns.
"""

from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class IntSetting:
    """An integer Spark setting with a default value."""

    key: str
    default: int

    def of(self, spark: SparkSession) -> int:
        """Return the session's configured value, or the default if unset."""
        return int(spark.conf.get(self.key, str(self.default)))


# Products with more sales rows than this are split into blocks before window functions are applied.
MAX_SERIES_ROWS = IntSetting("spark.shelfcast.maxSeriesRows", 100_000)

# Target sales rows per window task. The task count scales up when the rows per core exceed this.
WINDOW_ROWS_PER_TASK = IntSetting("spark.shelfcast.windowRowsPerTask", 500_000)

# Lookup tables larger than this use a shuffle join instead of a broadcast join.
MAX_BROADCAST_BYTES = IntSetting("spark.shelfcast.maxBroadcastBytes", 32 * 1024 * 1024)

# Above this total node count, models are shuffled with the rows they score instead of being broadcast.
MAX_BROADCAST_NODES = IntSetting("spark.shelfcast.maxBroadcastNodes", 1_000_000)

# Maximum rows a task scores at a time in shuffle-based scoring.
MAX_SCORING_ROWS = IntSetting("spark.shelfcast.maxScoringRows", 200_000)

# Models with more training rows than this use distributed training instead of a single task.
MAX_TASK_TRAINING_ROWS = IntSetting("spark.shelfcast.maxTaskTrainingRows", 50_000)

# Number of product hash buckets in a new stream's tables. A micro-batch rewrites only the affected buckets.
PRODUCT_BUCKETS = IntSetting("spark.shelfcast.productBuckets", 32)
