"""WARC 1.1 response and revisit records for HTML pages."""

import hashlib
import re
import uuid
from typing import NamedTuple
from urllib.parse import quote

VERSION_LINE = "WARC/1.1"
BLANK_LINE = b"\r\n\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HTTP_HEADER_PREFIX = (
    b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "
)
DIGEST_PREFIX = "sha256:"
PLACEHOLDER_URL = "about:invalid"
UNSAFE_URL_CHARS = re.compile(r"[\x00-\x20\x7f]")


class Record(NamedTuple):
    """A parsed WARC record. A revisit omits ``payload`` but keeps the original's size and digest."""

    record_id: str
    record_type: str
    page_id: int | None
    url: str | None
    payload_bytes: int
    payload_digest: str
    refers_to: int | None
    refers_to_record: str | None
    payload: bytes | None


def record_id(page_id: int | None, digest: str) -> str:
    """Derive a record id from the page id and payload digest, so it is stable across retries."""
    return uuid.uuid5(uuid.NAMESPACE_OID, f"{page_id}:{digest}").urn


def format_record(
    page_id: int | None,
    url: str | None,
    payload: bytes,
    digest: str,
    refers_to: int | None,
    date: str,
) -> tuple[str, bytes]:
    """Serialize a response, or a revisit of page ``refers_to``, and return its id and bytes."""
    is_revisit = refers_to is not None
    identifier = record_id(page_id, digest)
    block = b"%s%d%s%s" % (
        HTTP_HEADER_PREFIX,
        len(payload),
        BLANK_LINE,
        b"" if is_revisit else payload,
    )
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": f"<{identifier}>",
        "WARC-Date": date,
        "WARC-Target-URI": UNSAFE_URL_CHARS.sub(
            lambda match: quote(match[0]), url or PLACEHOLDER_URL
        ),
        "WARC-Payload-Digest": DIGEST_PREFIX + digest,
        "Page-ID": page_id,
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": len(block),
    }
    if is_revisit:
        fields["WARC-Profile"] = REVISIT_PROFILE
        fields["WARC-Refers-To"] = f"<{record_id(refers_to, digest)}>"
        fields["Refers-To-Page-ID"] = refers_to
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    header = "\r\n".join([VERSION_LINE, *lines]).encode()
    return identifier, b"".join([header, BLANK_LINE, block, BLANK_LINE])


def parse_record(data: bytes, offset: int) -> tuple[Record, int]:
    """Return the record at ``offset`` and the next offset, verifying any payload's digest."""
    header_end = data.index(BLANK_LINE, offset)
    version, *lines = data[offset:header_end].decode().split("\r\n")
    if version != VERSION_LINE:
        raise ValueError(f"No WARC record starts at offset {offset}.")
    fields = dict(line.split(": ", 1) for line in lines)
    block_start = header_end + len(BLANK_LINE)
    block_end = block_start + int(fields["Content-Length"])
    http_header, _, payload = data[block_start:block_end].partition(BLANK_LINE)
    digest = fields["WARC-Payload-Digest"].removeprefix(DIGEST_PREFIX)
    is_revisit = fields["WARC-Type"] == "revisit"
    if not is_revisit and hashlib.sha256(payload).hexdigest() != digest:
        raise ValueError(
            f"The payload of {fields['WARC-Record-ID']} does not match its digest."
        )
    record = Record(
        record_id=fields["WARC-Record-ID"].strip("<>"),
        record_type=fields["WARC-Type"],
        page_id=int(fields["Page-ID"]) if "Page-ID" in fields else None,
        url=(
            None
            if fields["WARC-Target-URI"] == PLACEHOLDER_URL
            else fields["WARC-Target-URI"]
        ),
        payload_bytes=(
            int(http_header.removeprefix(HTTP_HEADER_PREFIX))
            if is_revisit
            else len(payload)
        ),
        payload_digest=digest,
        refers_to=int(fields["Refers-To-Page-ID"]) if is_revisit else None,
        refers_to_record=fields["WARC-Refers-To"].strip("<>") if is_revisit else None,
        payload=None if is_revisit else payload,
    )
    return record, block_end + len(BLANK_LINE)
