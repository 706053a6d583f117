"""Tests for WARC files and their WAT/WET derivatives. All responses are synthetic."""

import base64
import gzip
import hashlib
import json

import pytest

from swipewatch.llm.warc import RECORD_SCHEMA, header, read_warc, write_warc
from swipewatch.llm.warc_derivatives import build_derivatives, derive_records
from swipewatch.llm.web_pages import Page, Response
from tests.llm.corpus import create_documents_df
from tests.support import create_df, collect_records

SAMPLE_HTML = (
    '<!DOCTYPE html><title>T &amp; t</title><meta name="a" content="b>c"><script>x="</p>"</script><!-- <a href=no> -->'
    "<h1>Caf<b>é</b>  au\nlait</h1>1 < 2<BR><A HREF='/x?a=1&amp;b'>link</a><img alt=x src=i.png><style>p{}"
)


def sha1(content):
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def http(body, *headers, status="200 OK"):
    return "\r\n".join([f"HTTP/1.1 {status}", *headers, "", ""]).encode() + body


def make_warc_record(name, block, warc_type="response", **extra_headers):
    headers = {
        "WARC-Type": warc_type,
        "WARC-Record-ID": f"<urn:{name}>",
        "WARC-Target-URI": f"http://{name}.example/",
    }
    headers |= {
        "WARC-Date": "2025-03-01T00:00:00Z",
        "Content-Length": str(len(block)),
        **extra_headers,
    }
    return {
        "headers": [{"name": name, "value": value} for name, value in headers.items()],
        "block": block,
    }


def test_extracts_text_title_and_links_from_html():
    links = [
        {"path": "A@/href", "url": "/x?a=1&b"},
        {"path": "IMG@/src", "url": "i.png"},
    ]
    expected = Page(
        "T & t\nCafé au lait\n1 < 2\nlink",
        "T & t",
        [{"name": "a", "content": "b>c"}],
        links,
    )
    assert Page.from_html(SAMPLE_HTML) == expected


@pytest.mark.parametrize(
    ("block", "text"),
    [
        (http(b"<p>\xe9", "Content-Type: text/html;\r\n charset=ISO-8859-1"), "é"),
        (http(b"<meta charset=cp1252><p>\x80"), "€"),
        (http(b"a\xff", "Content-Type: text/plain; charset=rot13"), "a�"),
        (http(gzip.compress(b"<p>zip"), "Content-Encoding: gzip"), "zip"),
        (
            http(b"3\r\n<p>\r\n2;x\r\nab\r\n0\r\n\r\n", "Transfer-Encoding: chunked"),
            "ab",
        ),
        (http(b"<a " * 100_000), ""),
        (http(b"&#" + b"1" * 5000 + b";"), "�"),
        (http(b""), ""),
        (http(b"no zip", "Content-Encoding: gzip"), None),
        (http(b"GIF89a", "Content-Type: image/gif"), None),
        (http(b"<p>gone", status="404 Not Found"), None),
        (b"no status line", None),
    ],
    ids=range(12),
)
def test_extracts_text_only_from_supported_responses(block, text):
    page = Response.parse(block).page()
    assert (page and page.text) == text


@pytest.mark.parametrize("compression", ["none", "gzip"])
def test_records_round_trip(spark, tmp_path, compression):
    embedded_warc = b"x\r\n\r\nWARC/1.0\r\nContent-Length: 1\r\n\r\ny\r\n\r\nWARC/1."
    blocks = [
        b"",
        bytes(range(256)),
        embedded_warc,
        b"\r\n\r\n",
        b"WARC/1.1 comes first",
        b"z" * 3_000_000,
        b"",
        b"end\r\n",
    ]
    rows = [make_warc_record(str(index), block) for index, block in enumerate(blocks)]
    write_warc(
        create_df(spark, rows, RECORD_SCHEMA).coalesce(1),
        str(tmp_path / "crawl"),
        compression,
    )
    assert collect_records(read_warc(spark, str(tmp_path / "crawl"))) == [
        row | {"defect": None} for row in rows
    ]


def test_corrupt_record_does_not_affect_other_records(spark, tmp_path):
    lengths = [b"2", b"900", b"2", b"many", b"1", b"2", b"900"]
    members = [
        gzip.compress(b"WARC/1.0\r\nContent-Length: %s\r\n\r\nok\r\n\r\n" % length)
        for length in lengths
    ]
    (tmp_path / "crawl.warc.gz").write_bytes(b"".join(members))
    defects = [
        row["defect"] for row in collect_records(read_warc(spark, str(tmp_path)))
    ]
    assert defects == [
        None,
        "truncated",
        None,
        "malformed",
        "malformed",
        None,
        "truncated",
    ]


def test_derivatives_are_linked_and_preserve_headers_and_digests(spark, tmp_path):
    block = http(SAMPLE_HTML.encode(), "Set-Cookie: a", "Set-Cookie: b")
    crawl = [
        make_warc_record(
            "a", block, **{"WARC-Payload-Digest": sha1(SAMPLE_HTML.encode())}
        ),
        make_warc_record("r", b"GET /", "request"),
    ]
    write_warc(create_df(spark, crawl, RECORD_SCHEMA), str(tmp_path / "crawl"))
    build_derivatives(spark, str(tmp_path / "crawl"), str(tmp_path))
    header_names = [
        "WARC-Record-ID",
        "WARC-Refers-To",
        "WARC-Concurrent-To",
        "WARC-Target-URI",
        "WARC-Block-Digest",
    ]
    (metadata,), (conversion,) = (
        collect_records(
            read_warc(spark, str(tmp_path / kind)).select(
                "block", *(header(name).alias(name) for name in header_names)
            )
        )
        for kind in ("wat", "wet")
    )
    for derived in (metadata, conversion):
        assert (derived["WARC-Refers-To"], derived["WARC-Target-URI"]) == (
            "<urn:a>",
            "http://a.example/",
        )
        assert derived["WARC-Block-Digest"] == sha1(derived["block"])
    assert (
        metadata["WARC-Concurrent-To"]
        == conversion["WARC-Record-ID"]
        != metadata["WARC-Record-ID"]
    )
    assert conversion["block"].decode() == Page.from_html(SAMPLE_HTML).text
    envelope = json.loads(metadata["block"])["Envelope"]
    assert envelope["WARC-Header-Metadata"] == {
        field["name"]: field["value"] for field in crawl[0]["headers"]
    }
    assert envelope["Payload-Metadata"]["Block-Digest"] == sha1(block)
    assert envelope["Payload-Metadata"]["HTTP-Response-Metadata"]["Headers"] == {
        "Set-Cookie": ["a", "b"]
    }


def test_derive_records_handles_duplicates_digest_mismatches_and_nulls(spark):
    null_id_headers = [
        {"name": "warc-type", "value": "Response"},
        {"name": "WARC-Record-ID", "value": None},
        None,
    ]
    rows = [make_warc_record("twice", http(b"<p>a"))] * 2 + [
        make_warc_record("wrong", http(b""), **{"WARC-Block-Digest": sha1(b"other")})
    ]
    rows += [
        {"headers": None, "block": None},
        {"headers": null_id_headers, "block": None},
    ]
    derived = collect_records(
        derive_records(create_documents_df(spark, rows, RECORD_SCHEMA))
    )
    assert [row["warc_type"] for row in derived] == ["metadata", "conversion"] * 3 + [
        "metadata"
    ]
    assert [row["source_intact"] for row in derived] == [True] * 4 + [False] * 2 + [
        True
    ]
    assert derived[:2] == derived[2:4] and derived[6]["refers_to"].startswith(
        "<urn:uuid:"
    )
