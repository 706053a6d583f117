"""Versioned CSV tables whose values round-trip exactly, including whitespace, quotes and line breaks."""

from pyspark.sql import DataFrame

from swipewatch.sources.folders import Folder
from swipewatch.sources.tables import (
    current_version_folder,
    next_version,
    publish_version,
)

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_text_table(
    df: DataFrame, folder: Folder, version: int | None = None
) -> Folder:
    """Write a DataFrame of non-null strings as ``version`` (by default the next one) and return its folder."""
    writer = df.write.options(**_CSV_OPTIONS, quoteAll=True, emptyValue="")
    version = next_version(folder) if version is None else version
    return publish_version(folder, version, lambda staging: writer.csv(staging.path))


def read_text_table(folder: Folder) -> DataFrame:
    reader = folder.spark.read.options(**_CSV_OPTIONS, multiLine=True)
    return reader.csv(current_version_folder(folder).path).fillna("")
