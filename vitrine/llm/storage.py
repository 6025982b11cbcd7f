"""Binary files in the session's shared folder, written and read by tasks."""

from __future__ import annotations

import uuid

import numpy as np
import pyarrow as pa
from pyarrow import fs


def _locate(uri: str) -> tuple[fs.FileSystem, str]:
    if uri.startswith("file:") and not uri.startswith("file://"):
        uri = "file://" + uri[5:]
    return fs.FileSystem.from_uri(uri)


def write_file(uri: str, write) -> None:
    """Give ``write`` an open file that appears under ``uri`` only when complete, so a
    task that is lost or runs twice leaves no partial file."""
    system, path = _locate(uri)
    system.create_dir(path.rpartition("/")[0], recursive=True)
    part = f"{path}.{uuid.uuid4().hex}"
    with system.open_output_stream(part) as out:
        write(out)
    system.move(part, path)


def read_stream(uri: str) -> pa.NativeFile:
    system, path = _locate(uri)
    return system.open_input_stream(path, compression=None)


def write_array(uri: str, values: np.ndarray) -> None:
    write_file(uri, lambda out: out.write(np.ascontiguousarray(values).data.cast("B")) if len(values) else None)


def map_array(uri: str, dtype: str) -> np.ndarray:
    """The array, memory-mapped where the shared folder is mounted, so that the workers of a
    machine share its pages; read whole from other storage."""
    system, path = _locate(uri)
    if not system.get_file_info(path).size:
        return np.zeros(0, dtype)
    if isinstance(system, fs.LocalFileSystem):
        return np.memmap(path, dtype, "r")
    with system.open_input_file(path) as data:
        return np.frombuffer(data.read_buffer(), dtype)
