"""Binary files in the shared folder, written and read from tasks.

Paths may name any file system that ``pyarrow.fs`` opens (local mounts, HDFS,
S3, GCS).
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyarrow import fs


def open_input(uri: str):
    """A seekable reader of ``uri``."""
    system, path = fs.FileSystem.from_uri(uri)
    return system.open_input_file(path)


@contextmanager
def new_file(folder: str, suffix: str) -> Iterator[tuple[str, object]]:
    """A file of a fresh name in ``folder``, with its URI.

    A repeated task writes another file.  Readers take the names from the
    rows that the successful tasks returned, so leftovers are never read.
    """
    uri = f"{folder}/{uuid.uuid4().hex}{suffix}"
    system, path = fs.FileSystem.from_uri(uri)
    system.create_dir(path.rpartition("/")[0], recursive=True)
    with system.open_output_stream(path, compression=None) as stream:
        yield uri, stream
