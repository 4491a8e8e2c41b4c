"""Round-trip tests for ARC to WARC conversion on hand-built files. All captures and corrupt data are synthetic."""

import gzip
import hashlib
import io
from base64 import b16encode, b32encode

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from claimloom.llm.arc import read_arc
from claimloom.llm.archives import (
    convert_archives,
    http_header,
    read_archives,
    resolve_revisits,
)
from claimloom.llm.warc import WarcRecord, read_warc
from tests.support import collect_sorted_rows

PAGE = (
    "<p>é</p>\r\n\r\nhttp://b.test/ 192.0.2.1 20010101000000 text/html 5\n".encode() * 3
)


def build_arc_record(
    version: int,
    url: str,
    block: bytes,
    date: str = "19970102030405",
    kind: str = "text/html",
) -> bytes:
    v2_fields = " 200 0123abcd - 77 crawl.arc" if version == 2 else ""
    return (
        f"{url} 192.0.2.7 {date} {kind}{v2_fields} {len(block)}\n".encode()
        + block
        + b"\n"
    )


def opening(version: int) -> bytes:
    return build_arc_record(
        version,
        "filedesc://crawl.arc",
        f"{version} 0 Made Up\nURL IP-address\n".encode(),
        kind="text/plain",
    )


def response(payload: bytes, rank: int = 0) -> bytes:
    return f"HTTP/1.0 200 OK\r\nX-Rank: {rank}\r\n\r\n".encode() + payload


@settings(max_examples=100)
@given(st.sampled_from([1, 2]), st.lists(st.binary() | st.just(PAGE), max_size=4))
def test_arc_to_warc_round_trip_preserves_payloads(version, payloads):
    content = opening(version) + b"".join(
        build_arc_record(version, "http://a.test/", response(payload))
        for payload in payloads
    )
    captures = list(read_arc(io.BytesIO(content), errors := []))
    warc_bytes = b"".join(
        WarcRecord.of_capture(capture, "a.arc", n).encode()
        for n, capture in enumerate(captures)
    )
    assert [record.payload for record in read_warc(io.BytesIO(warc_bytes))][
        1:
    ] == payloads
    assert not errors


@pytest.mark.parametrize("version", [1, 2])
def test_maps_arc_headers_to_warc_fields(version):
    content = opening(version) + build_arc_record(
        version, "ftp://a.test/my file", b"abc", "19970102", "text/plain; charset=x"
    )
    _, capture = read_arc(io.BytesIO(content), [])
    fields = dict(WarcRecord.of_capture(capture, "a.arc", 1).fields)
    assert fields.pop("WARC-Record-ID").startswith("<urn:uuid:")
    assert fields == {
        "WARC-Type": "resource",
        "WARC-Date": "1997-01-02T00:00:00Z",
        "WARC-Target-URI": "ftp://a.test/my%20file",
        "WARC-IP-Address": "192.0.2.7",
        "WARC-Payload-Digest": f"sha256:{hashlib.sha256(b'abc').hexdigest()}",
        "Content-Type": "text/plain; charset=x",
    }
    with pytest.raises(ValueError, match="digest"):
        list(
            read_warc(
                io.BytesIO(
                    WarcRecord.of_capture(capture, "a.arc", 1)
                    .encode()
                    .replace(b"\nabc", b"\nabd")
                )
            )
        )


@pytest.mark.parametrize("algorithm", ["sha1", "SHA256"])
@pytest.mark.parametrize("spelled", [b16encode, b32encode])
def test_reads_third_party_records_and_verifies_digests(algorithm, spelled):
    block = response(b"payload")
    header = (
        "WARC/1.0\r\nwarc-type: response\r\nCONTENT-TYPE: application/http;\r\n\tmsgtype=response\r\nX-Own:\r\n a: b\r\n"
        f"warc-block-digest: {algorithm}:{spelled(hashlib.new(algorithm, block).digest()).decode()}\r\n"
        f"content-length: {len(block)}\r\n\r\n"
    ).encode()
    (record,) = read_warc(io.BytesIO(header + block + b"\r\n\r\n"))
    assert [record.fields[name] for name in ("WARC-Type", "Content-Type", "X-Own")] == [
        "response",
        "application/http; msgtype=response",
        "a: b",
    ]
    assert record.payload == b"payload"
    with pytest.raises(ValueError, match="digest"):
        list(read_warc(io.BytesIO(header + response(b"damaged"))))


@pytest.mark.parametrize(
    "length", [b"", b"Content-Length: -1\r\n", b"Content-Length: many\r\n"]
)
def test_rejects_missing_or_invalid_content_length(length):
    with pytest.raises(ValueError, match="declare its length"):
        list(
            read_warc(
                io.BytesIO(b"WARC/1.1\r\nWARC-Type: resource\r\n" + length + b"\r\nabc")
            )
        )


def test_converts_directory_with_cross_file_revisits_and_reports_errors(
    spark, tmp_path
):
    large_payload = bytes(range(256)) * 40_000
    arc_dir = tmp_path / "arcs"
    v1_records = [
        opening(1),
        build_arc_record(1, "http://late.test/", response(PAGE, 1), "20020101000000"),
        *[build_arc_record(1, "http://small.test/", response(b"x" * 99))] * 2,
        b"not a header\nnor this\n",
        build_arc_record(1, "http://bare.test/", b"HTTP/1.0 200 OK\n\n" + b"y" * 100),
        build_arc_record(1, "http://huge.test/", response(large_payload)),
    ]
    v2_records = [
        opening(2),
        build_arc_record(2, "http://early.test/", response(PAGE, 2), "19990101000000"),
        build_arc_record(
            2, "http://again.test/", response(b"y" * 100), "20050101000000"
        ),
        build_arc_record(2, "http://empty.test/", response(b"")),
        build_arc_record(2, "http://cut.test/", response(PAGE))[:-20],
    ]
    (arc_dir / "more").mkdir(parents=True)
    (arc_dir / "a.arc.gz").write_bytes(b"".join(map(gzip.compress, v1_records)))
    (arc_dir / "more" / "_b.arc").write_bytes(b"".join(v2_records))
    (arc_dir / "empty.arc").write_bytes(b"")
    (arc_dir / "notes.txt").write_bytes(b"no archive")

    summary_df = convert_archives(spark, str(arc_dir), str(tmp_path / "warcs"))

    assert collect_sorted_rows(
        summary_df, "warc_path", "records", "revisits", "faults"
    ) == [("a.warc.gz", 6, 1, 1), ("empty.warc", 0, 0, 0), ("more/_b.warc", 4, 1, 1)]
    records_df = read_archives(spark, str(tmp_path / "warcs"))
    resolved_df = resolve_revisits(
        records_df.where("record_type <> 'warcinfo'"), "url", "payload"
    )
    assert collect_sorted_rows(
        resolved_df, "url", "record_type", "original.url", "original.payload"
    ) == [
        ("http://again.test/", "revisit", "http://bare.test/", b"y" * 100),
        ("http://bare.test/", "response", "http://bare.test/", b"y" * 100),
        ("http://early.test/", "response", "http://early.test/", PAGE),
        ("http://empty.test/", "response", "http://empty.test/", b""),
        ("http://huge.test/", "response", "http://huge.test/", large_payload),
        ("http://late.test/", "revisit", "http://early.test/", PAGE),
        *[("http://small.test/", "response", "http://small.test/", b"x" * 99)] * 2,
    ]
    record_ids = collect_sorted_rows(records_df, "record_id")

    convert_archives(
        spark, str(arc_dir), str(tmp_path / "warcs"), http_header("x-rank").cast("int")
    )

    rerun_df = read_archives(spark, str(tmp_path / "warcs"))
    assert collect_sorted_rows(rerun_df.where("record_type = 'revisit'"), "url") == [
        ("http://bare.test/",),
        ("http://early.test/",),
    ]
    assert (
        collect_sorted_rows(rerun_df, "record_id")
        == record_ids
        == sorted(set(record_ids))
    )


def test_empty_directory_produces_no_records(spark, tmp_path):
    assert convert_archives(spark, str(tmp_path), str(tmp_path / "warcs")).isEmpty()
    assert read_archives(spark, str(tmp_path / "warcs")).isEmpty()
