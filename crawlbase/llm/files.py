"""Binary files that tasks write to, and read from, a folder shared by the cluster."""

from __future__ import annotations

import re
import uuid

from pyarrow import fs


def _located(uri: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(re.sub("^s3a:", "s3:", re.sub("^file:/+", "file:///", uri)))


def attempt_path(folder: str, suffix: str) -> str:
    """A new name for each attempt of a task, so that a repeated one never meets a half-written file."""
    return f"{folder}/{uuid.uuid4().hex}{suffix}"


def open_to_write(uri: str):
    """A stream that writes a new file; its folder is made where needed."""
    system, path = _located(uri)
    system.create_dir(path.rpartition("/")[0], recursive=True)
    return system.open_output_stream(path, compression=None)


def open_to_read(uri: str):
    """A stream that reads a file from its start."""
    system, path = _located(uri)
    return system.open_input_stream(path, compression=None)
