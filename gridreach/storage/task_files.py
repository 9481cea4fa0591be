"""File access from Python tasks, which cannot use the JVM's Hadoop client."""

import re
from urllib.parse import quote

from pyarrow import NativeFile, fs


def locate(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a fully qualified Hadoop path to a PyArrow file system and path."""
    scheme, authority, fs_path = re.fullmatch(
        r"(\w+):(?://([^/]*))?(/.*)", path, re.DOTALL
    ).groups("")
    return fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}://{authority}{quote(fs_path)}"
    )


def open_file(path: str) -> NativeFile:
    """Open a file for random-access reading."""
    filesystem, fs_path = locate(path)
    return filesystem.open_input_file(fs_path)
