"""Span removal from texts, the final step of both substring deduplication methods."""

from typing import AnyStr

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from swipewatch.llm.documents import DOCUMENT_KEY, join_document_results

_EMPTY_SPANS_SQL = "cast(array() as array<struct<start:int,end:int>>)"


def merge_ranges_into_spans(ranges_df: DataFrame) -> DataFrame:
    """Merge each document's overlapping or adjacent ``[start, end)`` ranges into a sorted ``spans`` array."""
    window = Window.partitionBy(*DOCUMENT_KEY).orderBy("start", "end")
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    marked_df = ranges_df.withColumn(
        "opens",
        F.when(F.col("start") > F.coalesce(prev_max_end, F.lit(-1)), F.col("start")),
    )
    merged_df = (
        marked_df.withColumn("run", F.max("opens").over(window))
        .groupBy(*DOCUMENT_KEY, "run")
        .agg(F.max("end").alias("end"))
    )
    span = F.struct(
        F.col("run").cast("int").alias("start"), F.col("end").cast("int").alias("end")
    )
    return merged_df.groupBy(*DOCUMENT_KEY).agg(
        F.sort_array(F.collect_list(span)).alias("spans")
    )


def with_spans(docs_df: DataFrame, spans_df: DataFrame) -> DataFrame:
    """Left join ``spans`` onto keyed documents, defaulting to an empty array."""
    return join_document_results(docs_df, spans_df, "left").withColumn(
        "spans", F.coalesce("spans", F.expr(_EMPTY_SPANS_SQL))
    )


def covered(spans: Column | str) -> Column:
    """Return the total length of the spans."""
    return F.aggregate(
        spans,
        F.lit(0).cast("long"),
        lambda acc, span: acc + span["end"] - span["start"],
    )


def remove_spans(content: Column, spans: Column | str, data_type: str) -> Column:
    """Remove the spans from ``content``. Offsets are code points if ``data_type`` is "string", bytes if "binary"."""

    def remove_batch_spans(contents: pa.Array, span_lists: pa.Array) -> pa.Array:
        return pa.array(
            (
                _cut(value.as_py(), row_spans.as_py())
                for value, row_spans in zip(contents, span_lists)
            ),
            contents.type,
        )

    return F.arrow_udf(remove_batch_spans, data_type)(content, spans)


def _cut(content: AnyStr, spans: list[dict]) -> AnyStr:
    starts = [0, *(span["end"] for span in spans)]
    ends = [*(span["start"] for span in spans), len(content)]
    return content[:0].join(content[start:end] for start, end in zip(starts, ends))
