"""Helpers for reproducible model training."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame

ROWS_PER_PARTITION = 100_000


def repartition_deterministically(
    examples: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Partition and sort ``examples`` by unique ``keys`` so the layout depends only on the data.

    Spark ML samples per partition. Without this, the same seed produces a different model
    whenever the input is stored or shuffled differently.
    """
    n_partitions = max(math.ceil(examples.count() / ROWS_PER_PARTITION), 1)
    return examples.repartition(n_partitions, *keys).sortWithinPartitions(*keys)
