"""File path and content helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# File extensions the intake accepts (compared lower-cased).
SUPPORTED_EXTENSIONS = ("pdf", "png", "jpg", "jpeg", "tif", "tiff", "doc", "docx", "ppt", "pptx")


def file_extension(path: Column | str) -> Column:
    """Lower-cased text after the last '.' of the path; '' when there is none."""
    path = F.col(path) if isinstance(path, str) else path
    return F.lower(F.regexp_extract(path, r"\.([^.]*)$", 1))


def file_name(path: Column | str) -> Column:
    """Text after the last '/' of the path."""
    path = F.col(path) if isinstance(path, str) else path
    return F.regexp_extract(path, r"([^/]*)$", 1)


def content_id(content: Column | str) -> Column:
    """SHA-256 of the bytes as 64 lower-case hex digits; empty bytes hash too."""
    content = F.col(content) if isinstance(content, str) else content
    return F.sha2(content, 256)


def is_supported(extension: Column) -> Column:
    return extension.isin(*SUPPORTED_EXTENSIONS)


def supported_glob() -> str:
    """A case-insensitive ``pathGlobFilter`` for the supported extensions.

    The file source matches globs case-sensitively, so each letter becomes a
    two-case class; this lets the scan skip unsupported files before reading.
    """
    def both_cases(ext: str) -> str:
        return "".join(f"[{c.lower()}{c.upper()}]" for c in ext)
    return "*.{" + ",".join(both_cases(e) for e in SUPPORTED_EXTENSIONS) + "}"
