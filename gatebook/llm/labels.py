"""Join training labels to documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, crc32, lit

from gatebook.distributed.joins import join_dimension


def is_held_out() -> Column:
    """Return whether ``doc_id`` is in the deterministic one-third holdout used for evaluation."""
    return coalesce(crc32(col("doc_id").cast("string")) % 3 == 1, lit(False))


def with_labels(
    docs: DataFrame, labels: DataFrame, label_col: str, how: str
) -> DataFrame:
    """Join ``label_col`` from ``labels`` to ``docs`` on ``doc_id``, as ``label``.

    Only 0 and 1 are valid labels. Documents with conflicting labels or a null id get no label.
    """
    label = col(label_col).cast("int")
    by_doc = labels.filter(label.isin(0, 1)).groupBy("doc_id")
    bounds = by_doc.agg(F.min(label).alias("label"), F.max(label).alias("highest"))
    consistent_labels = bounds.filter(col("label") == col("highest")).drop("highest")
    return join_dimension(docs, consistent_labels, ["doc_id"], how)
