"""Arrow batch size configuration for jobs that process long texts."""

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

# The JVM and each Python worker hold several off-heap copies of an Arrow batch. Spark's 64 MiB
# default therefore costs hundreds of megabytes per executor, with no speedup on text.
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = "4m"


def with_small_batches(job: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a job to lower the session's Arrow batch size, unless it is already configured.

    The setting is not restored, because the result is evaluated lazily after the job returns.
    """

    @wraps(job)
    def wrapper(spark: SparkSession, *args, **kwargs) -> DataFrame:
        if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
            spark.conf.set(BATCH_BYTES_SETTING, BATCH_BYTES)
        return job(spark, *args, **kwargs)

    return wrapper
