"""Sizing helpers: shuffle, state and bucket counts follow the data volume."""

from __future__ import annotations

from ledgerline.sources.layout import buckets_for
from ledgerline.sources.session import scale_settings, shuffle_partitions_for


def test_shuffle_partitions_grow_with_input_and_cover_cores():
    assert shuffle_partitions_for(1, cores=64) == 64
    assert shuffle_partitions_for(100 << 40, cores=4000) == 409600
    settings = scale_settings(100 << 40, 4000)
    assert settings["spark.sql.adaptive.skewJoin.enabled"] == "true"
    assert settings["spark.sql.shuffle.partitions"] == "409600"


def test_bucket_count_targets_half_a_gigabyte():
    assert buckets_for(0) == 1
    assert buckets_for(512 << 20) == 1
    assert buckets_for((512 << 20) + 1) == 2
