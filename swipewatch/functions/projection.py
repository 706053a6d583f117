"""Prevent Catalyst from evaluating expensive expressions repeatedly."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_columns_evaluated_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns so that each is evaluated once per row.

    Catalyst inlines a projected expression into every downstream filter on it, but never inlines generator output.
    """
    # Compute the values outside the generator, since expressions inside it often fall back to interpreted evaluation.
    computed_df = df.withColumn(
        "_computed",
        F.array(F.struct(*(value.alias(name) for name, value in columns.items()))),
    )
    return computed_df.select("*", F.inline_outer("_computed")).drop("_computed")
