"""Shuffle partition sizing based on row counts.

Adaptive query execution (AQE) coalesces partitions by compressed size. This underestimates memory use when narrow
rows go into a hash table or sparse facts expand into a dense panel. Such steps request an explicit partition count,
which AQE does not coalesce.
"""

import math

from pyspark.sql import SparkSession

ROWS_PER_TASK = 500_000
_MIN_ROWS_PER_TASK = 25_000
# With only one partition, Spark may add another shuffle for a join.
_MIN_TASKS = 2


def estimate_task_count(spark: SparkSession, n_rows: int) -> int:
    """Return the task count for ``n_rows`` at ``ROWS_PER_TASK`` each, using all cores if there is enough data."""
    useful_parallelism = min(
        spark.sparkContext.defaultParallelism, n_rows // _MIN_ROWS_PER_TASK
    )
    return max(math.ceil(n_rows / ROWS_PER_TASK), useful_parallelism, _MIN_TASKS)
