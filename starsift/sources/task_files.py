"""File access from executor tasks, for formats that Spark has no reader or writer for."""

import re
from urllib.parse import quote

import pyarrow.fs


def locate(path: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """Resolve a Spark file URI to a PyArrow file system and a path within it."""
    return pyarrow.fs.FileSystem.from_uri(
        quote(re.sub("^s3[an]:", "s3:", path), safe="/:@")
    )
