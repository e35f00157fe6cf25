"""Shared folder access from inside a task, where Spark's own filesystem APIs are unavailable."""

from pathlib import Path
from urllib.parse import quote

from pyarrow.fs import FileSystem


def resolve_filesystem(folder: str) -> tuple[FileSystem, str]:
    """Resolve an absolute Spark path or URI to a PyArrow filesystem and a path within it."""
    if folder.startswith(("/", "file:")):
        return FileSystem.from_uri(Path(folder.removeprefix("file:")).as_uri())
    return FileSystem.from_uri(quote(folder.replace("s3a://", "s3://", 1), safe=":/@"))
