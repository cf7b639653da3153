"""File access for Python workers, which cannot use Spark's file systems."""

from __future__ import annotations

import re
import sys
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import cloudpickle

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def locate(uri: str) -> tuple[FileSystem, str]:
    """Resolve a percent-encoded Spark URI to an Arrow file system and path."""
    return FileSystem.from_uri(quote(re.sub(r"^s3[an]:", "s3:", uri), safe="%/:=@"))


def open_file(uri: str) -> pa.NativeFile:
    """Open a file for random-access reads."""
    file_system, path = locate(uri)
    return file_system.open_input_file(path)
