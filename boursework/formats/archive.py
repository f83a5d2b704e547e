"""Extract a single ZIP archive in memory."""

import io
import lzma
import struct
import zipfile
import zlib

MAX_UNPACKED_BYTES = 1 << 30

_CHUNK_BYTES = 1 << 20

# Raised by zipfile and its codecs for truncated, corrupt, encrypted or unsupported archives.
_CORRUPT_ARCHIVE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    struct.error,
    EOFError,
    OSError,
    OverflowError,
    RuntimeError,
    ValueError,
)


def unpack(
    content: bytes, suffix: str, max_bytes: int = MAX_UNPACKED_BYTES
) -> dict[str, str | None] | None:
    """Return the text of members ending in ``suffix``, or None for a corrupt or oversized archive.

    Members that aren't valid UTF-8 map to None. Non-matching members are read to verify checksums.
    """
    members = {}
    try:
        with zipfile.ZipFile(io.BytesIO(content)) as archive:
            entries = archive.infolist()
            if sum(entry.file_size for entry in entries) > max_bytes:
                return None
            for entry in entries:
                with archive.open(entry) as stream:
                    if entry.filename.endswith(suffix):
                        members[entry.filename] = _try_decode_utf8(
                            stream.read(entry.file_size)
                        )
                    while stream.read(_CHUNK_BYTES):
                        pass
    except _CORRUPT_ARCHIVE_ERRORS:
        return None
    return members


def _try_decode_utf8(data: bytes) -> str | None:
    try:
        return data.decode("utf-8")
    except UnicodeDecodeError:
        return None
