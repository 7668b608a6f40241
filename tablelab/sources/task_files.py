"""Executor-side file I/O on the shared file system.

This module is pickled by value with the tasks that use it, so executors need PyArrow installed but
not this package.
"""

from __future__ import annotations

import os
import posixpath
import re
import sys
import uuid
from collections.abc import Iterable
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def write_files(files: Iterable[tuple[str, bytes]]) -> None:
    """Write ``(uri, content)`` pairs, skipping files already written by an earlier attempt.

    Each file is written to a temporary path and renamed when complete, so a stream watching the
    folder never sees a partial file.
    """
    resolved_folders: dict[str, tuple[fs.FileSystem, str]] = {}
    for uri, content in files:
        folder, name = posixpath.split(uri)
        if folder not in resolved_folders:
            file_system, parent = resolved_folders[folder] = _resolve_uri(folder)
            file_system.create_dir(parent)
        file_system, parent = resolved_folders[folder]
        file_info = file_system.get_file_info(f"{parent}/{name}")
        if file_info.type != fs.FileType.NotFound:
            with file_system.open_input_file(file_info.path) as file:
                if file_info.size != len(content) or file.read() != content:
                    raise FileExistsError(f"{uri} already exists with other content.")
            continue
        _write(file_system, file_info.path, [content])


def write_joined(uri: str, pieces: Iterable[tuple[bytes]]) -> None:
    """Concatenate rows of bytes into a temporary file and rename it to ``uri`` when complete."""
    file_system, path = _resolve_uri(uri)
    _write(file_system, path, (chunk for (chunk,) in pieces))


def is_mounted(uri: str) -> bool:
    """Return whether ``uri`` is on a locally mounted file system."""
    return uri.startswith("file:")


def write_in_place(uri: str, pieces: Iterable[tuple[int, bytes]]) -> None:
    """Write ``(offset, content)`` pairs to a mounted file that other tasks also write to."""
    with open(
        os.open(_resolve_uri(uri)[1], os.O_WRONLY | os.O_CREAT, 0o666), "wb"
    ) as file:
        for offset, content in pieces:
            file.seek(offset)
            file.write(content)


def open_file(uri: str) -> pa.NativeFile:
    """Open a file for random-access reads."""
    file_system, path = _resolve_uri(uri)
    return file_system.open_input_file(path)


def open_stream(uri: str) -> pa.NativeFile:
    """Open a file for sequential reads, decompressing it based on its extension."""
    file_system, path = _resolve_uri(uri)
    return file_system.open_input_stream(path)


def _write(file_system: fs.FileSystem, path: str, pieces: Iterable[bytes]) -> None:
    temp_path = f"{posixpath.dirname(path)}/.{uuid.uuid4().hex}"
    with file_system.open_output_stream(temp_path, compression=None) as stream:
        for chunk in pieces:
            stream.write(chunk)
    file_system.move(temp_path, path)


def _resolve_uri(uri: str) -> tuple[fs.FileSystem, str]:
    """Convert a Hadoop URI (unescaped, possibly s3a or s3n) to an Arrow file system and path."""
    if is_mounted(uri):
        return fs.LocalFileSystem(), uri.removeprefix("file:")
    return fs.FileSystem.from_uri(quote(re.sub(r"^s3[an]:", "s3:", uri), safe=":/@="))
