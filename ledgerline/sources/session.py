"""Session settings for running the jobs on large data.

The jobs rely on adaptive query execution to coalesce small shuffle
partitions, to split partitions skewed by hot keys (a house account, a
best-selling product) and to turn joins with small measured sides into
broadcasts. :func:`scale_settings` returns settings sized from the input
volume and the cluster's cores; apply them when building the session.
"""

from __future__ import annotations

import math

from pyspark.sql import SparkSession

ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def shuffle_partitions_for(input_bytes: int, cores: int, target_bytes: int = 256 << 20) -> int:
    """Shuffle partitions so that each holds about ``target_bytes`` and every core has work."""
    by_size = math.ceil(max(input_bytes, 1) / target_bytes)
    return max(cores, by_size)


def scale_settings(input_bytes: int, cores: int) -> dict[str, str]:
    """Settings for a run over ``input_bytes`` of Parquet on ``cores`` executor cores."""
    return {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(128 << 20),
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
        "spark.sql.files.maxPartitionBytes": str(256 << 20),
        "spark.sql.shuffle.partitions": str(shuffle_partitions_for(input_bytes, cores)),
        "spark.sql.streaming.stateStore.providerClass": ROCKSDB_PROVIDER,
        "spark.sql.sources.partitionOverwriteMode": "dynamic",
    }


def apply_settings(builder: SparkSession.Builder, settings: dict[str, str]) -> SparkSession.Builder:
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder
