"""Derive metadata (WAT) and plain-text (WET) records from the responses of a crawl.

Each response is converted in the partition that reads it, so there is no shuffle and large hosts cause no skew.
"""

import base64
import hashlib
import json
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from swipewatch.llm.arrays import blocks, sizes_to_offsets, to_utf8_bytes
from swipewatch.llm.staging import materialize
from swipewatch.llm.warc import (
    HEADERS_TYPE,
    RECORD_SCHEMA,
    Headers,
    headers_to_dict,
    read_warc,
    write_warc,
)
from swipewatch.llm.web_pages import Page, Response

# Headers copied from a response to its derived records.
_INHERITED_HEADERS = (
    "WARC-Target-URI",
    "WARC-Date",
    "WARC-Warcinfo-ID",
    "WARC-Truncated",
)
_SUMMARY_FIELDS = (
    "warc_type",
    "record_id",
    "refers_to",
    "target_uri",
    "source_digest",
    "block_digest",
)
_DERIVATIVE_TYPE = pa.struct(
    {
        **dict.fromkeys(_SUMMARY_FIELDS, pa.string()),
        "source_intact": pa.bool_(),
        "headers": HEADERS_TYPE,
        "block": pa.binary(),
    }
)


def derive_records(records: DataFrame) -> DataFrame:
    """Return a "metadata" record per response and a "conversion" record per successful HTML or text response.

    The metadata block is JSON with the response's WARC and HTTP headers, digests, title and links. The conversion
    block is the page text in UTF-8, empty for an empty page. Both reference the response in ``WARC-Refers-To``, and
    the metadata record references the conversion in ``WARC-Concurrent-To``. Besides ``headers`` and ``block``, each row
    has ``warc_type``, ``record_id``, ``refers_to``, ``target_uri``, its own ``block_digest``, the response's payload
    digest ``source_digest``, and ``source_intact``: whether the response's declared length and SHA-1 digests match.

    Ids depend only on the response, so reruns are deterministic and duplicate rows produce duplicate derived records.
    A response without an id gets one generated from its content. A null block is treated as empty, and null headers
    are dropped. Other record types and extra columns are ignored; empty input produces an empty result.
    """
    non_null_headers = F.filter(
        "headers", lambda field: field["name"].isNotNull() & field["value"].isNotNull()
    )
    normalized = records.select(
        F.coalesce(non_null_headers, F.array()), F.coalesce("block", F.lit(b""))
    ).toDF("headers", "block")
    summary_schema = ", ".join(f"{name} string" for name in _SUMMARY_FIELDS)
    return normalized.mapInArrow(
        _derive_batches, f"{summary_schema}, source_intact boolean, {RECORD_SCHEMA}"
    )


def build_derivatives(
    spark: SparkSession, crawl_path: str, path: str, compression: str = "gzip"
) -> None:
    """Convert a crawl's WARC files to metadata files in ``path/wat`` and text files in ``path/wet``."""
    derived = materialize(
        derive_records(read_warc(spark, crawl_path)), "warc-derivatives"
    )
    for subdir, warc_type in (("wat", "metadata"), ("wet", "conversion")):
        write_warc(
            derived.filter(F.col("warc_type") == warc_type),
            f"{path}/{subdir}",
            compression,
        )


def digest(content: bytes) -> str:
    """Return the SHA-1 digest in the conventional WARC format, ``sha1:<base32>``."""
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def record_id(name: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"


def _derive_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows in (batch[block] for batch in batches for block in blocks(batch["block"])):
        names, values = (
            column.to_numpy(zero_copy_only=False)
            for column in rows["headers"].flatten().flatten()
        )
        offsets = sizes_to_offsets(rows["headers"].value_lengths().to_numpy()).tolist()
        derived = [
            record
            for start, end, block in zip(
                offsets, offsets[1:], to_utf8_bytes(rows["block"])
            )
            for record in _derive_records(
                list(zip(names[start:end], values[start:end])), block
            )
        ]
        yield pa.RecordBatch.from_struct_array(pa.array(derived, _DERIVATIVE_TYPE))


def _derive_records(headers: Headers, block: bytes) -> Iterator[tuple]:
    fields = headers_to_dict(headers)
    if fields.get("warc-type", "").lower() != "response":
        return
    response = Response.parse(block)
    page = response.page()
    actual_digests = {
        "warc-block-digest": digest(block),
        "warc-payload-digest": digest(response.payload),
    }
    is_intact = fields.get("content-length", str(len(block))) == str(
        len(block)
    ) and all(
        _digest_matches(fields.get(name, value), value)
        for name, value in actual_digests.items()
    )
    target_uri = fields.get("warc-target-uri")
    source_id = fields.get("warc-record-id") or record_id(
        f"{target_uri} {actual_digests['warc-block-digest']}"
    )
    source_digest = fields.get(
        "warc-payload-digest", actual_digests["warc-payload-digest"]
    )
    inherited_headers = [
        (name, fields[name.lower()])
        for name in _INHERITED_HEADERS
        if name.lower() in fields
    ]
    ids = {
        warc_type: record_id(
            f"{warc_type} {source_id} {actual_digests['warc-block-digest']}"
        )
        for warc_type in ("metadata", "conversion")
    }

    def build_record(
        warc_type: str,
        content_type: str,
        content: bytes,
        *extra_headers: tuple[str, str],
    ) -> tuple:
        block_digest = digest(content)
        record_headers = [
            ("WARC-Type", warc_type),
            ("WARC-Record-ID", ids[warc_type]),
            ("WARC-Refers-To", source_id),
            *extra_headers,
            *inherited_headers,
            ("WARC-Block-Digest", block_digest),
            ("Content-Type", content_type),
            ("Content-Length", str(len(content))),
        ]
        return (
            warc_type,
            ids[warc_type],
            source_id,
            target_uri,
            source_digest,
            block_digest,
            is_intact,
            record_headers,
            content,
        )

    metadata = json.dumps(
        {
            "Envelope": _build_envelope(
                headers, block, response, page, *actual_digests.values()
            )
        }
    ).encode()
    if page is None:
        yield build_record("metadata", "application/json", metadata)
    else:
        yield build_record(
            "metadata",
            "application/json",
            metadata,
            ("WARC-Concurrent-To", ids["conversion"]),
        )
        yield build_record(
            "conversion",
            "text/plain; charset=utf-8",
            page.text.encode(errors="replace"),
        )


def _digest_matches(declared: str, actual: str) -> bool:
    """Check a declared SHA-1 digest, in base32 or hex, against the actual one. Other algorithms pass unchecked."""
    algorithm, _, value = declared.upper().partition(":")
    actual_base32 = actual.removeprefix("sha1:")
    return (
        algorithm != "SHA1"
        or value == actual_base32
        or value == base64.b32decode(actual_base32).hex().upper()
    )


def _build_envelope(
    headers: Headers,
    block: bytes,
    response: Response,
    page: Page | None,
    block_digest: str,
    payload_digest: str,
) -> dict:
    http_metadata = {
        "Response-Message": {"Status": response.status},
        "Headers": _headers_to_json_object(response.headers),
        "Entity-Length": len(response.payload),
        "Entity-Digest": payload_digest,
    }
    if page:
        http_metadata["HTML-Metadata"] = {
            "Head": {"Title": page.title, "Metas": page.metas},
            "Links": page.links,
        }
    payload_metadata = {
        "Actual-Content-Length": len(block),
        "Block-Digest": block_digest,
        "HTTP-Response-Metadata": http_metadata,
    }
    return {
        "Format": "WARC",
        "WARC-Header-Metadata": _headers_to_json_object(headers),
        "Payload-Metadata": payload_metadata,
    }


def _headers_to_json_object(headers: Headers) -> dict[str, str | list[str]]:
    """Convert headers to a dict, collecting the values of a repeated header into a list."""
    values_by_name = {}
    for name, value in headers:
        values_by_name.setdefault(name, []).append(value)
    return {
        name: values[0] if len(values) == 1 else values
        for name, values in values_by_name.items()
    }
