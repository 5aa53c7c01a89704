"""Build and parse WARC 1.1 (ISO 28500) records, each stored as a separate gzip member."""

import base64
import gzip
import hashlib
import re
import uuid
from typing import NamedTuple
from urllib.parse import quote

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

COMPRESSION_LEVEL = 6

_BLANK_LINE = b"\r\n\r\n"
_HTTP_HEAD = (
    b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d"
)
_UNSAFE_IN_HEADER = re.compile(r"[\x00-\x20\x7f]")


class DamagedArchiveError(ValueError):
    """Raised when a record is truncated, fails its digest check or refers to a missing response."""


class Capture(NamedTuple):
    """The page id, target URI and payload digest that identify a page's record."""

    page_id: int | None
    uri: str
    digest: str

    @property
    def record_id(self) -> str:
        """A deterministic id, so that a revisit can reference a record written by another task."""
        name = f"{self.uri} {self.page_id} {self.digest}"
        return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, name)}>"


class Record(NamedTuple):
    """A parsed record. For a revisit, `original` is set and `payload` is empty."""

    capture: Capture
    original: Capture | None
    payload: bytes


def target_uri(url: str | None, page_id: int | None) -> str:
    """Return the URL with spaces and control characters escaped, or a URN if there is no URL."""
    if not url:
        return f"urn:page:{'unknown' if page_id is None else page_id}"
    return _UNSAFE_IN_HEADER.sub(lambda match: quote(match[0]), url)


def compute_digest(data: bytes) -> str:
    """Compute a SHA-1 digest in the WARC format, `sha1:<base32>`."""
    return f"sha1:{base64.b32encode(hashlib.sha1(data).digest()).decode()}"


def build_warcinfo_record(file_name: str, date: str) -> bytes:
    """Build the warcinfo record that starts each WARC file."""
    headers = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": f"<urn:uuid:{uuid.uuid4()}>",
        "WARC-Date": date,
        "WARC-Filename": file_name,
        "Content-Type": "application/warc-fields",
    }
    return _build_gzip_member(
        headers, b"software: leadmart\r\nformat: WARC File Format 1.1\r\n"
    )


def build_page_record(
    capture: Capture, payload: bytes, date: str, original: Capture | None
) -> bytes:
    """Build a response record, or a revisit record without the payload if `original` is set."""
    headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": capture.record_id,
        "WARC-Date": date,
        "WARC-Target-URI": capture.uri,
        "WARC-Payload-Digest": capture.digest,
        "Page-ID": capture.page_id,
        "Content-Type": "application/http; msgtype=response",
    }
    if original:
        headers |= {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Truncated": "length",
            "WARC-Refers-To": original.record_id,
            "WARC-Refers-To-Target-URI": original.uri,
            "WARC-Refers-To-Date": date,
            "Refers-To-Page-ID": original.page_id,
        }
    http_headers = _HTTP_HEAD % len(payload) + _BLANK_LINE
    return _build_gzip_member(
        headers, http_headers if original else http_headers + payload
    )


def parse_record(member: bytes) -> Record:
    """Parse a response or revisit record, validating its length and block digest."""
    header_bytes, _, body = gzip.decompress(member).partition(_BLANK_LINE)
    headers = dict(
        line.split(": ", 1) for line in header_bytes.decode().split("\r\n")[1:]
    )
    block = body[: int(headers["Content-Length"])]
    if (
        body[len(block) :] != _BLANK_LINE
        or compute_digest(block) != headers["WARC-Block-Digest"]
    ):
        raise DamagedArchiveError(f"Record {headers['WARC-Record-ID']} is damaged.")

    def parse_capture(id_header: str, uri_header: str) -> Capture:
        page_id = int(headers[id_header]) if id_header in headers else None
        return Capture(page_id, headers[uri_header], headers["WARC-Payload-Digest"])

    is_revisit = headers["WARC-Type"] == "revisit"
    return Record(
        parse_capture("Page-ID", "WARC-Target-URI"),
        (
            parse_capture("Refers-To-Page-ID", "WARC-Refers-To-Target-URI")
            if is_revisit
            else None
        ),
        block.partition(_BLANK_LINE)[2],
    )


def _build_gzip_member(headers: dict, block: bytes) -> bytes:
    headers = headers | {
        "WARC-Block-Digest": compute_digest(block),
        "Content-Length": len(block),
    }
    lines = [f"{name}: {value}" for name, value in headers.items() if value is not None]
    header_bytes = "\r\n".join(["WARC/1.1", *lines]).encode()
    return gzip.compress(
        header_bytes + _BLANK_LINE + block + _BLANK_LINE, COMPRESSION_LEVEL, mtime=0
    )
