"""Column expressions for file paths."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Percent-encodings for patterns that are unsafe in output paths: percent signs, colons, a leading dot or
# underscore (parent directories, files that Spark treats as hidden) and slashes around an empty component.
_ESCAPES = {
    "%": "%25",
    ":": "%3A",
    r"(?<![^/])\.": "%2E",
    "(?<![^/])_": "%5F",
    r"(?<![^/])/|/\z": "%2F",
}


def base_name(path: Column) -> Column:
    return F.substring_index(path, "/", -1)


def without_extension(path: Column) -> Column:
    """Strip the last extension from ``path``. Leading dots in a file name do not start an extension."""
    return F.regexp_replace(path, r"(?<![^/])(\.*[^./][^/]*)\.[^./]*\z", "$1")


def sidecar_path(wav_path: Column) -> Column:
    """Return the path of a recording's annotation file: ``x.eaf`` for ``x.wav``."""
    return F.concat(without_extension(wav_path), F.lit(".eaf"))


def escape_path(path: Column) -> Column:
    """Percent-encode an untrusted path to prevent hidden files and path traversal. Safe paths are unchanged."""
    for pattern, replacement in _ESCAPES.items():
        path = F.regexp_replace(path, pattern, replacement)
    return path


def unescape_path(path: Column) -> Column:
    """Decode a percent-encoded path from :func:`escape_path` or a URI."""
    return F.url_decode(F.replace(path, F.lit("+"), F.lit("%2B")))
