"""Global row numbering and top-N selection."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from swipewatch.operators.sequences import Sequences, running_count


def with_row_number(
    df: DataFrame, sort_keys: Sequence[Column], output_column: str = "row_no"
) -> DataFrame:
    """Number all rows from 1 in parallel, ascending with nulls first. The combined ``sort_keys`` must be unique."""
    sort_columns = {f"_sort_{index}": value for index, value in enumerate(sort_keys)}
    sequences = Sequences.of(df.withColumns(sort_columns), [], list(sort_columns))
    return sequences.running(**{output_column: running_count()}).rows.drop(
        *sort_columns
    )


def top_n_rows(
    df: DataFrame, order_by: Sequence[Column], limit: int, per: Sequence[str] = ()
) -> DataFrame:
    """Return the first ``limit`` rows, overall or ``per`` group, with their ``row_no``.

    Each task keeps only its local top rows before the shuffle.
    """
    if not per:
        df = df.orderBy(*order_by).limit(limit)
    ranked_df = df.withColumn(
        "row_no", F.row_number().over(Window.partitionBy(*per).orderBy(*order_by))
    )
    return ranked_df.filter(F.col("row_no") <= limit).withColumn(
        "row_no", F.col("row_no").cast("bigint")
    )
