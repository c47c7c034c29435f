"""Binary files in shared storage, written and read inside tasks.

Spark has no writer for binary formats, so tasks stream bytes through
``pyarrow.fs``, which opens ``file:``, ``hdfs:``, ``s3:`` and ``gs:`` folders.
Every attempt of a task writes a file under a name of its own and reports that
name in its output row; a retried or speculative attempt therefore never
damages a file that another attempt has finished.
"""

from __future__ import annotations

import uuid

from pyarrow import fs


def _at(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(path)


def new_name(folder: str, prefix: str, suffix: str) -> str:
    return f"{folder.rstrip('/')}/{prefix}-{uuid.uuid4().hex}{suffix}"


def open_new(path: str):
    """A buffered output stream; parent folders are made as needed."""
    system, name = _at(path)
    system.create_dir(name.rsplit("/", 1)[0], recursive=True)
    return system.open_output_stream(name, buffer_size=1 << 20)


def open_stream(path: str):
    system, name = _at(path)
    return system.open_input_stream(name, buffer_size=1 << 20)


def open_seekable(path: str):
    system, name = _at(path)
    return system.open_input_file(name)
