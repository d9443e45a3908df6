"""An optimizer barrier that prevents re-evaluation of expensive expressions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, explode


def with_columns_evaluated_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Like ``withColumns``, but each column is evaluated once per row and may use earlier ones.

    Predicate pushdown inlines a projected expression into a filter once per reference. Spark
    cannot inline the output of a generator, so each column is passed through ``explode``.
    """
    for name, expr in columns.items():
        df = df.withColumn(name, expr).withColumn(name, explode(array(name)))
    return df
