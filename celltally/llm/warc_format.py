"""Parse and serialize WARC 1.1 records, following the IIPC's "Zstandard Compression for WARC Files 1.0".

A file may begin with a skippable frame containing its dictionary, optionally compressed. Each record is one frame.
"""

import hashlib
import re
from base64 import b32encode
from collections.abc import Iterator, Mapping
from typing import BinaryIO, NamedTuple

import zstandard

# Magic numbers for a data frame, the dictionary frame, and the first of the 16 skippable frame types.
FRAME_MAGIC = 0xFD2FB528
DICTIONARY_MAGIC = 0x184D2A5D
SKIPPABLE_MAGIC = 0x184D2A50
MAX_DICTIONARY_BYTES = 8 * 1024 * 1024
MANDATORY_FIELDS = ("warc-record-id", "content-length", "warc-date", "warc-type")
TARGETED_TYPES = (
    "response",
    "resource",
    "request",
    "revisit",
    "conversion",
    "continuation",
)
BLANK_LINE = b"\r\n\r\n"

_FIELD_PATTERN = re.compile(r"([!#-'*+.0-9A-Z^-z|~-]+):([^\r\n]*)")
_DATE_PATTERN = re.compile(r"\d{4}(-\d\d(-\d\d(T\d\d:\d\d(:\d\d(\.\d{1,9})?)?Z)?)?)?")
_RLE_BLOCK = 1
_CHUNK_BYTES = 64 * 1024


class InvalidArchive(ValueError):
    """Raised when a frame or record is malformed."""


class Record(NamedTuple):
    """A record parsed from the frame at `offset`, or the `error` encountered there. Field names are lowercase."""

    offset: int
    fields: Mapping[str, str]
    payload: bytes | None
    error: str | None = None


def base32_sha1(content: bytes) -> str:
    """Return the conventional WARC digest (base32 SHA-1), without the algorithm prefix."""
    return b32encode(hashlib.sha1(content).digest()).decode()


def serialize_record(fields: Mapping[str, str], block: bytes) -> bytes:
    """Serialize a WARC record, appending the block's digest and length to the header fields."""
    fields = {
        **fields,
        "WARC-Block-Digest": f"sha1:{base32_sha1(block)}",
        "Content-Length": len(block),
    }
    header = "\r\n".join(
        ["WARC/1.1", *(f"{name}: {value}" for name, value in fields.items())]
    )
    return header.encode() + BLANK_LINE + block + BLANK_LINE


def build_dictionary_frame(dictionary: bytes) -> bytes:
    """Build the skippable frame that stores the dictionary at the start of a file."""
    compressed = zstandard.ZstdCompressor(write_checksum=True).compress(dictionary)
    return (
        DICTIONARY_MAGIC.to_bytes(4, "little")
        + len(compressed).to_bytes(4, "little")
        + compressed
    )


def read_records(
    file: BinaryIO, max_record_bytes: int, start: int = 0, end: int | None = None
) -> Iterator[Record]:
    """Stream records one at a time, from the frame at `start` up to the frame at `end` (exclusive).

    After a corrupt frame, reading resumes at the next frame.
    """
    try:
        decompressor = zstandard.ZstdDecompressor(dict_data=_read_dictionary(file))
    except (InvalidArchive, zstandard.ZstdError) as error:
        if start == 0:
            yield Record(0, {}, None, f"unusable dictionary: {error}")
        return
    file.seek(max(start, file.tell()))
    while (end is None or file.tell() < end) and (magic := file.read(4)):
        offset = file.tell() - len(magic)
        try:
            if (frame := _read_frame(file, magic, max_record_bytes)) is None:
                continue
            content = _decompress(decompressor, frame, max_record_bytes)
        except (InvalidArchive, zstandard.ZstdError) as error:
            yield Record(offset, {}, None, f"damaged frame: {error}")
            _seek_frame(file, offset + 1)
            continue
        try:
            yield Record(offset, *parse_record(content))
        except InvalidArchive as error:
            yield Record(offset, {}, None, str(error))


def skip_frames(
    file: BinaryIO, start: int, target_offset: int, max_record_bytes: int
) -> int:
    """Return the offset of the first frame at or after `target_offset`, or the EOF offset if there is none.

    Frames are scanned from `start` without being decompressed.
    """
    file.seek(start)
    while magic := file.read(4):
        offset = file.tell() - len(magic)
        try:
            _read_frame(file, magic, max_record_bytes)
        except (InvalidArchive, zstandard.ZstdError):
            _seek_frame(file, offset + 1)
            continue
        if offset >= target_offset:
            return offset
    return file.tell()


def parse_record(content: bytes) -> tuple[dict[str, str], bytes]:
    """Parse exactly one record into its fields and payload, validating the header, length and digests."""
    header, separator, body = content.partition(BLANK_LINE)
    if not separator:
        raise InvalidArchive("the header doesn't end")
    fields = _parse_header(header)
    if not body.endswith(BLANK_LINE) or int(fields["content-length"]) != len(
        body
    ) - len(BLANK_LINE):
        raise InvalidArchive("Content-Length doesn't match the block")
    block = body[: -len(BLANK_LINE)]
    is_http = fields.get("content-type", "").lower().startswith("application/http")
    payload = block.partition(BLANK_LINE)[2] if is_http else block
    _check_digest(fields, "warc-block-digest", block)
    # For revisits and segments, the payload digest covers data stored wholly or partly in other records.
    if fields["warc-type"] != "revisit" and not fields.keys() & {
        "warc-segment-number",
        "warc-truncated",
    }:
        _check_digest(fields, "warc-payload-digest", payload)
    return fields, payload


def _parse_header(header: bytes) -> dict[str, str]:
    try:
        version, *lines = re.sub(r"\r\n[ \t]+", " ", header.decode()).split("\r\n")
    except UnicodeDecodeError:
        raise InvalidArchive("the header is not UTF-8") from None
    if version not in ("WARC/1.0", "WARC/1.1"):
        raise InvalidArchive("not a WARC 1.0 or 1.1 record")
    fields: dict[str, str] = {}
    for line in lines:
        if not (field_match := _FIELD_PATTERN.fullmatch(line)):
            raise InvalidArchive("a header line is not a field")
        name, value = field_match[1].lower(), field_match[2].strip(" \t")
        if name in fields and name in MANDATORY_FIELDS:
            raise InvalidArchive(f"{name} is repeated")
        fields[name] = f"{fields[name]}, {value}" if name in fields else value
    target_fields = (
        ("warc-target-uri",) if fields.get("warc-type") in TARGETED_TYPES else ()
    )
    if missing := [
        name for name in MANDATORY_FIELDS + target_fields if not fields.get(name)
    ]:
        raise InvalidArchive(f"{missing[0]} is missing")
    if not re.fullmatch(
        r"[0-9]{1,18}", fields["content-length"]
    ) or not _DATE_PATTERN.fullmatch(fields["warc-date"]):
        raise InvalidArchive("Content-Length or WARC-Date is malformed")
    return fields


def _check_digest(fields: Mapping[str, str], name: str, content: bytes) -> None:
    algorithm, _, expected_digest = fields.get(name, "").lower().partition(":")
    if algorithm in ("md5", "sha1", "sha256", "sha512"):
        digest = hashlib.new(algorithm, content).digest()
        if expected_digest.rstrip("=") not in (
            b32encode(digest).decode().rstrip("=").lower(),
            digest.hex(),
        ):
            raise InvalidArchive(f"{name} doesn't match")


def _read_dictionary(file: BinaryIO) -> zstandard.ZstdCompressionDict | None:
    if int.from_bytes(file.read(4), "little") != DICTIONARY_MAGIC:
        file.seek(0)
        return None
    if (size := _read_uint_le(file, 4)) > MAX_DICTIONARY_BYTES:
        raise InvalidArchive("it is too large")
    content = _read_exactly(file, size)
    if int.from_bytes(content[:4], "little") == FRAME_MAGIC:
        content = _decompress(
            zstandard.ZstdDecompressor(), content, MAX_DICTIONARY_BYTES
        )
    return zstandard.ZstdCompressionDict(content)


def _read_frame(file: BinaryIO, magic: bytes, max_bytes: int) -> bytes | None:
    """Read the rest of a frame, using its block headers to find the end (RFC 8878). Return None if it is skippable."""
    if int.from_bytes(magic, "little") & ~0xF == SKIPPABLE_MAGIC:
        # Read instead of seeking: a corrupt size can point past EOF, and some file systems reject such a seek.
        for remaining in range(_read_uint_le(file, 4), 0, -_CHUNK_BYTES):
            _read_exactly(file, min(remaining, _CHUNK_BYTES))
        return None
    if int.from_bytes(magic, "little") != FRAME_MAGIC:
        raise InvalidArchive("no frame begins here")
    frame = bytearray(magic + _read_exactly(file, 1))
    frame += _read_exactly(file, zstandard.frame_header_size(frame) - len(frame))
    checksum_bytes = 4 * zstandard.get_frame_parameters(frame).has_checksum
    is_last = False
    while not is_last:
        block_header = _read_uint_le(file, 3)
        is_last = block_header & 1
        block_type = block_header >> 1 & 3
        block_size = block_header >> 3
        frame += block_header.to_bytes(3, "little") + _read_exactly(
            file, 1 if block_type == _RLE_BLOCK else block_size
        )
        if len(frame) > 2 * max_bytes:
            raise InvalidArchive(f"it holds more than {max_bytes} bytes")
    return bytes(frame + _read_exactly(file, checksum_bytes))


def _decompress(
    decompressor: zstandard.ZstdDecompressor, frame: bytes, max_bytes: int
) -> bytes:
    if zstandard.frame_content_size(frame) > max_bytes:
        raise InvalidArchive(f"it holds more than {max_bytes} bytes")
    return decompressor.decompress(frame, max_output_size=max_bytes)


def _seek_frame(file: BinaryIO, offset: int) -> None:
    """Seek to the first data frame at or after `offset`, or to EOF if there is none."""
    file.seek(offset)
    buffer = b""
    while chunk := file.read(_CHUNK_BYTES):
        buffer = buffer[-3:] + chunk
        if (magic_index := buffer.find(FRAME_MAGIC.to_bytes(4, "little"))) >= 0:
            file.seek(magic_index - len(buffer), 1)
            return


def _read_exactly(file: BinaryIO, size: int) -> bytes:
    if len(content := file.read(size)) < size:
        raise InvalidArchive("the file ends early")
    return content


def _read_uint_le(file: BinaryIO, size: int) -> int:
    return int.from_bytes(_read_exactly(file, size), "little")
