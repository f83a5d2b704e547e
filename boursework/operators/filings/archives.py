"""Filter downloaded files and extract archives. Selecting files doesn't read their content."""

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boursework.formats import archive
from boursework.operators.common.joins import anti_join
from boursework.operators.common.rowwise import flat_map_rows, get_columns_except
from boursework.operators.common.versions import get_last_per_key


def filter_completed_downloads(files: DataFrame) -> DataFrame:
    """Keep files whose path ends in ``.zip``; in-progress downloads have a different suffix."""
    return files.filter(F.col("path").endswith(".zip"))


def compute_checksums(files: DataFrame) -> DataFrame:
    """Compute the ``size`` in bytes and the ``sha256`` digest of each non-empty file."""
    size = F.length("content").cast("bigint")
    digest = F.sha2("content", 256)
    return files.filter(size > 0).select(
        "path", size.alias("size"), digest.alias("sha256")
    )


def get_latest_archives(files: DataFrame) -> DataFrame:
    """Return the latest completed download per source URL, by ``modified`` and then ``path``."""
    files_with_url = filter_completed_downloads(files).filter(
        F.col("source_url").isNotNull()
    )
    return get_last_per_key(
        files_with_url.select("source_url", "path", "modified"),
        ["source_url"],
        F.struct("modified", "path"),
        F.count("*").alias("file_count"),
    )


def filter_unprocessed_files(files: DataFrame, processed: DataFrame) -> DataFrame:
    """Keep completed downloads whose path isn't in the processed-files log."""
    return anti_join(filter_completed_downloads(files), processed, ["path"])


def extract_archive_members(files: DataFrame) -> DataFrame:
    """Extract one row per XBRL ``member`` of each completed download.

    ``xml`` is null if the member isn't valid UTF-8. An archive with no XBRL members produces a
    single row with ``error`` set to 'damaged' or 'no_xbrl'.
    """
    return flat_map_rows(
        filter_completed_downloads(files),
        member_texts,
        inputs=["content"],
        outputs="member string, xml string, error string",
        keep=get_columns_except(files, "content"),
    )


def member_texts(content: bytes) -> Iterator[tuple[str | None, str | None, str | None]]:
    """Yield the ``(member, xml, error)`` rows for a single archive."""
    xml_by_member = archive.unpack(content, ".xbrl")
    if not xml_by_member:
        yield None, None, "damaged" if xml_by_member is None else "no_xbrl"
    else:
        yield from ((name, text, None) for name, text in xml_by_member.items())
