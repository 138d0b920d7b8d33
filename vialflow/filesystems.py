"""Translate Hadoop filesystem URIs for Python tasks and external tools that use other schemes."""

from urllib.parse import unquote, urlsplit

import pyarrow as pa
from pyarrow import fs

# Maps each Hadoop URI scheme to its equivalent outside Hadoop.
_SCHEMES = {
    "s3": "s3",
    "s3a": "s3",
    "s3n": "s3",
    "gs": "gs",
    "abfs": "abfs",
    "abfss": "abfss",
    "hdfs": "hdfs",
    "viewfs": "viewfs",
}


class UnsupportedFilesystemError(ValueError):
    """Raised when a location is accessible to Spark but cannot be opened from Python."""


def to_portable_location(uri: str) -> str:
    """Convert a qualified, encoded URI for non-Hadoop tools. `file:` URIs become plain paths."""
    scheme, authority, path, *_ = urlsplit(uri)
    prefix = "" if scheme == "file" else f"{_SCHEMES.get(scheme, scheme)}://{authority}"
    return prefix + unquote(path)


def arrow_location(
    uri: str, files: fs.FileSystem | None = None
) -> tuple[fs.FileSystem, str]:
    """Resolve a qualified, encoded URI to a PyArrow filesystem and path.

    Pass `files` for a store that PyArrow does not support or that needs its own credentials. Its
    paths must start with the URI's bucket or container, if there is one.
    """
    parts = urlsplit(uri)
    if files is not None or parts.scheme == "file":
        return files or fs.LocalFileSystem(), parts.netloc.partition("@")[0] + unquote(
            parts.path
        )
    if parts.scheme not in _SCHEMES:
        raise UnsupportedFilesystemError(
            f"PyArrow has no file system for {parts.scheme}://"
        )
    try:
        return fs.FileSystem.from_uri(
            parts._replace(scheme=_SCHEMES[parts.scheme]).geturl()
        )
    except (OSError, pa.ArrowException) as error:
        raise UnsupportedFilesystemError(
            f"PyArrow cannot open {parts.scheme}://: {error}"
        ) from error
