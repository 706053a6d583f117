"""Read and write WARC files (ISO 28500) as DataFrames of records.

Each record is a row with ``headers``, an ordered list of name-value pairs, and a content ``block``. I/O uses Spark's
text data source, so files can be compressed, can be on any file system, and are streamed rather than loaded whole.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from swipewatch.llm.arrays import blocks, to_utf8_bytes

Headers = list[tuple[str, str]]

HEADERS_TYPE = pa.list_(pa.struct([("name", pa.string()), ("value", pa.string())]))
RECORD_SCHEMA = "headers array<struct<name:string,value:string>>, block binary"

_MAGIC = b"WARC/1."
_BLANK_LINE = b"\r\n\r\n"
_BOUNDARY = _BLANK_LINE + _MAGIC
_MAX_LENGTH_DIGITS = 20


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read the records of all files under ``path``, with a ``defect`` column that is null for valid records.

    Files are split on the record delimiter. If the delimiter occurs inside a block, as in a page about WARC, the
    declared Content-Length reveals this and the parts are reassembled. A record that is still too short is flagged
    "truncated", and data without a valid header is flagged "malformed"; both are returned with the available bytes.
    A compressed file is read by a single task. In an uncompressed file with several input splits, reassembly fails
    only for a record that both contains the delimiter and crosses a split boundary.
    """
    parts = spark.read.text(path, lineSep=_BOUNDARY.decode())
    split_id = F.xxhash64("_metadata.file_path", "_metadata.file_block_start")
    parts_with_split = parts.select(
        F.col("value").cast("binary").alias("part"), split_id.alias("split")
    )
    return parts_with_split.mapInArrow(
        _assemble_records, f"{RECORD_SCHEMA}, defect string"
    )


def write_warc(records: DataFrame, path: str, compression: str = "gzip") -> None:
    """Write the records as WARC 1.1 files, one per partition, to the new directory ``path``."""
    header_lines = F.transform(
        "headers", lambda field: F.concat(field["name"], F.lit(": "), field["value"])
    )
    header_bytes = F.concat(
        F.concat_ws("\r\n", F.lit("WARC/1.1"), header_lines).cast("binary"),
        F.lit(_BLANK_LINE),
    )
    content = F.concat(header_bytes, F.coalesce("block", F.lit(b""))).cast("string")
    records.select(content).write.text(
        path, compression=compression, lineSep=_BLANK_LINE.decode()
    )


def header(name: str, headers: Column | str = "headers") -> Column:
    """Return the value of the first header called ``name`` (case-insensitive), or null if there is none."""
    return F.get(
        F.filter(headers, lambda field: F.lower(field["name"]) == name.lower()), 0
    )["value"]


def parse_headers(header_bytes: bytes) -> tuple[str, Headers]:
    """Parse a WARC or HTTP header section into its first line and its fields, unfolding continuation lines."""
    first_line, *lines = header_bytes.decode(errors="replace").split("\n")
    headers = []
    for line in lines:
        name, colon, value = line.partition(":")
        if line.startswith((" ", "\t")) and headers:
            headers[-1] = (headers[-1][0], f"{headers[-1][1]} {line.strip()}")
        elif colon:
            headers.append((name.strip(), value.strip()))
    return first_line.strip(), headers


def headers_to_dict(headers: Headers) -> dict[str, str]:
    """Map each lowercased header name to its first value."""
    return {name.lower(): value for name, value in reversed(headers)}


class _RecordAssembler:
    """Buffers and concatenates the parts of a record until it reaches its declared Content-Length."""

    def __init__(self):
        self._finished: list[tuple[Headers, bytes, str | None]] = []
        self._headers: Headers = []
        self._parts: list[bytes] = []
        self._begin = self._end = self._missing = 0
        self._split = None

    def add(self, part: bytes, split_id: int) -> None:
        if split_id != self._split:
            self.drain()
            self._split = split_id
        if self._parts:
            self._missing -= len(_BOUNDARY)
        else:
            header_bytes = part.partition(_BLANK_LINE)[0]
            self._headers = parse_headers(header_bytes)[1]
            content_length = headers_to_dict(self._headers).get("content-length", "")
            if (
                not content_length.isdecimal()
                or len(content_length) > _MAX_LENGTH_DIGITS
            ):
                self._finished += [([], part, "malformed")] if part.strip() else []
                return
            self._begin = len(header_bytes) + len(_BLANK_LINE)
            self._end = self._missing = self._begin + int(content_length)
        self._parts.append(part)
        self._missing -= len(part)
        if self._missing <= 0:
            self._close()

    def _close(self) -> None:
        parts, self._parts = self._parts, []
        content = _BOUNDARY.join(parts)
        if self._missing <= 0 and not content[self._end :].strip(b"\r\n"):
            self._finished.append(
                (self._headers, content[self._begin : self._end], None)
            )
            return
        # The declared length was wrong, so reprocess the remaining parts as separate records.
        defect = "truncated" if len(parts[0]) < self._end else "malformed"
        self._finished.append((self._headers, parts[0][self._begin :], defect))
        for part in parts[1:]:
            self.add(part, self._split)

    def take(self) -> pa.RecordBatch:
        field_types = {
            "headers": HEADERS_TYPE,
            "block": pa.binary(),
            "defect": pa.string(),
        }
        records, self._finished = self._finished, []
        return pa.RecordBatch.from_struct_array(
            pa.array(records, pa.struct(field_types))
        )

    def drain(self) -> None:
        while self._parts:
            self._close()


def _assemble_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    assembler = _RecordAssembler()
    for rows in (batch[block] for batch in batches for block in blocks(batch["part"])):
        for part, split_id in zip(
            to_utf8_bytes(rows["part"]), rows["split"].to_numpy().tolist()
        ):
            assembler.add(part, split_id)
        yield assembler.take()
    assembler.drain()
    yield assembler.take()
