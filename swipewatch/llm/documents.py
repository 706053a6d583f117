"""Helpers for reading, keying and joining the documents table."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Internal key columns that identify and order documents. Both are non-null.
DOCUMENT_KEY = ["doc", "variant"]

_MAX_DOC_ID = 2**63 - 1


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def to_valid_utf8(column: Column | str = "text") -> Column:
    """Convert the column to valid UTF-8, replacing null with an empty string."""
    column = F.col(column) if isinstance(column, str) else column
    return F.make_valid_utf8(F.coalesce(column.cast("string"), F.lit("")))


def keyed(docs_df: DataFrame, *extra_columns: Column | str) -> DataFrame:
    """Select the ``DOCUMENT_KEY`` columns, the sanitised ``text`` and any ``extra_columns``."""
    return docs_df.select(
        F.coalesce(F.col("doc_id").cast("long"), F.lit(_MAX_DOC_ID)).alias("doc"),
        F.xxhash64(to_valid_utf8()).alias("variant"),
        to_valid_utf8().alias("text"),
        *extra_columns,
    )


def pack_row_struct() -> Column:
    """Pack all input columns into a ``row`` struct to avoid name collisions with internal columns."""
    return F.struct("*").alias("row")


def join_document_results(
    docs_df: DataFrame, results_df: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join keyed documents to per-document results on ``DOCUMENT_KEY``.

    Uses a sort-merge join to avoid a broadcast: results grow with the corpus and compress so well that Spark
    underestimates their size.
    """
    return docs_df.join(results_df.hint("merge"), DOCUMENT_KEY, how)
