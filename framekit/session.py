"""Session settings and input spreading the decoding jobs rely on for speed.

Neither changes any result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Largest generated method the JVM compiles to machine code; bigger methods
# run interpreted, several times slower. With this limit Spark compiles a
# long decoding chain operator by operator instead of into one huge method.
HUGE_METHOD_LIMIT = 8000
_SPARK_DEFAULT_HUGE_METHOD_LIMIT = "65535"


def tune_session(spark: SparkSession) -> None:
    """Apply the code generation limit, unless the session already chose one."""
    key = "spark.sql.codegen.hugeMethodLimit"
    if spark.conf.get(key, _SPARK_DEFAULT_HUGE_METHOD_LIMIT) == _SPARK_DEFAULT_HUGE_METHOD_LIMIT:
        spark.conf.set(key, str(HUGE_METHOD_LIMIT))


def input_splits(df: DataFrame) -> int | None:
    """Number of partitions ``df`` is read as, or None where the session
    does not expose it (a Spark Connect client)."""
    try:
        return df.rdd.getNumPartitions()
    except Exception:  # Spark Connect DataFrames have no RDD view
        return None


def parallelism(spark: SparkSession) -> int | None:
    try:
        return spark.sparkContext.defaultParallelism
    except Exception:  # Spark Connect sessions have no SparkContext
        return None


def spread(df: DataFrame) -> DataFrame:
    """Give a table read as fewer splits than the session has cores one
    partition per core, so per-row decoding uses every core. A large input
    already arrives in many splits and is returned as is, with no shuffle."""
    cores, splits = parallelism(df.sparkSession), input_splits(df)
    if cores and splits is not None and splits < cores:
        return df.repartition(cores)
    return df
