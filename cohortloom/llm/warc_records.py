"""Encode and parse WARC 1.1 (ISO 28500) records. Each is compressed separately so it can be read independently."""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from typing import BinaryIO, NamedTuple

HTTP_HEADER_TEMPLATE = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {}\r\n\r\n"
IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
DEFAULT_TARGET_URI = "about:blank"
UNSAFE_IN_HEADER = re.compile(r"[\x00-\x20\x7f]")
GZIP_WBITS = 31


class Capture(NamedTuple):
    """An archived page. A revisit has no payload, only the size and digest of the referenced page's payload."""

    page_id: int
    url: str | None
    payload: bytes | None
    payload_bytes: int
    payload_digest: str
    refers_to: int | None
    refers_to_url: str | None


def encode_capture_record(capture: Capture, date: str) -> bytes:
    """Encode a capture as a response or revisit record. The output is deterministic."""
    headers = {
        "WARC-Type": "response" if capture.refers_to is None else "revisit",
        "WARC-Record-ID": _record_id(f"{capture.page_id}/{capture.payload_digest}"),
        "WARC-Date": date,
        "WARC-Target-URI": _format_target_uri(capture.url),
        "WARC-Page-ID": capture.page_id,
        "WARC-Payload-Digest": _format_digest(bytes.fromhex(capture.payload_digest)),
        "Content-Type": "application/http; msgtype=response",
    }
    if capture.refers_to is not None:
        headers |= {
            "WARC-Profile": IDENTICAL_PAYLOAD_PROFILE,
            "WARC-Refers-To": _record_id(
                f"{capture.refers_to}/{capture.payload_digest}"
            ),
            "WARC-Refers-To-Target-URI": _format_target_uri(capture.refers_to_url),
            "WARC-Refers-To-Date": date,
            "WARC-Refers-To-Page-ID": capture.refers_to,
        }
    return _encode_record(
        headers,
        HTTP_HEADER_TEMPLATE.format(capture.payload_bytes).encode()
        + (capture.payload or b""),
    )


def encode_warcinfo_record(file_name: str, date: str) -> bytes:
    """Encode the warcinfo record written at the start of each file."""
    headers = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": _record_id(f"{date}/{file_name}"),
        "WARC-Date": date,
        "WARC-Filename": file_name,
        "Content-Type": "application/warc-fields",
    }
    return _encode_record(
        headers, b"software: cohortloom\r\nformat: WARC File Format 1.1\r\n"
    )


def read_captures(stream: BinaryIO) -> Iterator[Capture]:
    """Yield captures from a decompressed WARC stream. Raise ``ValueError`` on a length or digest mismatch."""
    while version := stream.readline():
        if not version.startswith(b"WARC/"):
            raise ValueError(f"not the start of a record: {version[:40]!r}")
        headers = {}
        while line := stream.readline().rstrip(b"\r\n"):
            name, _, value = line.decode().partition(": ")
            headers[name] = value
        block = stream.read(int(headers["Content-Length"]))
        if stream.read(4) != b"\r\n\r\n" or headers[
            "WARC-Block-Digest"
        ] != _format_digest(hashlib.sha1(block).digest()):
            raise ValueError(f"record {headers['WARC-Record-ID']} is damaged")
        if headers["WARC-Type"] != "warcinfo":
            yield _parse_capture(headers, block)


def _parse_capture(headers: dict[str, str], block: bytes) -> Capture:
    http_header, _, payload = block.partition(b"\r\n\r\n")
    page_id = int(headers["WARC-Page-ID"])
    digest = base64.b32decode(headers["WARC-Payload-Digest"][5:]).hex()
    url, original_url = (
        None if headers.get(name) == DEFAULT_TARGET_URI else headers.get(name)
        for name in ("WARC-Target-URI", "WARC-Refers-To-Target-URI")
    )
    if headers["WARC-Type"] == "revisit":
        size = int(http_header.rpartition(b"Content-Length: ")[2])
        return Capture(
            page_id,
            url,
            None,
            size,
            digest,
            int(headers["WARC-Refers-To-Page-ID"]),
            original_url,
        )
    if hashlib.sha1(payload).hexdigest() != digest:
        raise ValueError(
            f"the payload of record {headers['WARC-Record-ID']} does not have its digest"
        )
    return Capture(page_id, url, payload, len(payload), digest, None, None)


def _encode_record(headers: dict[str, object], block: bytes) -> bytes:
    all_headers = headers | {
        "WARC-Block-Digest": _format_digest(hashlib.sha1(block).digest()),
        "Content-Length": len(block),
    }
    warc_header = "WARC/1.1\r\n" + "".join(
        f"{name}: {value}\r\n" for name, value in all_headers.items()
    )
    return zlib.compress(
        warc_header.encode() + b"\r\n" + block + b"\r\n\r\n", wbits=GZIP_WBITS
    )


def _record_id(name: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"


def _format_digest(sha1: bytes) -> str:
    return f"sha1:{base64.b32encode(sha1).decode()}"


def _format_target_uri(url: str | None) -> str:
    return UNSAFE_IN_HEADER.sub(
        lambda match: f"%{ord(match[0]):02X}", url or DEFAULT_TARGET_URI
    )
