"""Helpers for preparing member data for MLlib."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rekindle.session import checkpoint

_MEMBERS_PER_PARTITION = 100_000
_MIN_PARTITIONS = 4


def as_vector(columns: Sequence[Column | str]) -> Column:
    return array_to_vector(F.array(*columns))


def repartition_deterministically(members_df: DataFrame) -> DataFrame:
    """Repartition and sort by `id`, add a `serial` row ID, and checkpoint the result.

    MLlib's seeded sampling depends on partitioning and row order, so both must be fixed for reproducible training.
    """
    num_partitions = max(
        _MIN_PARTITIONS, math.ceil(members_df.count() / _MEMBERS_PER_PARTITION)
    )
    sorted_df = members_df.repartition(num_partitions, "id").sortWithinPartitions("id")
    return checkpoint(sorted_df.withColumn("serial", F.monotonically_increasing_id()))
