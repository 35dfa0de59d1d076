"""Binary files that tasks write to and read from the cluster's shared store.

Every attempt of a task writes a file under a new name and returns that
name. The returned rows are kept in a written table, which therefore lists
exactly one whole file per piece of work, whatever attempts failed or ran
twice; other files in the folder are never read.
"""

from __future__ import annotations

import uuid

import numpy as np
import pyarrow as pa
from pyarrow import fs


def locate(path: str) -> tuple[fs.FileSystem, str]:
    """File system and inner path of a local path or a URI."""
    if path.startswith("file:"):
        path = "/" + path.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(path)


def create(folder: str, name: str) -> tuple[pa.NativeFile, str]:
    """Open a new file under ``folder``; also returns its path."""
    path = f"{folder}/{name}-{uuid.uuid4().hex}"
    store, inner = locate(path)
    store.create_dir(inner.rpartition("/")[0], recursive=True)
    return store.open_output_stream(inner), path


def save_array(folder: str, name: str, values: np.ndarray) -> str:
    """Write the raw little-endian values of an array; returns the path."""
    out, path = create(folder, name)
    with out:
        out.write(np.ascontiguousarray(values).data if len(values) else b"")
    return path


def map_array(path: str, kind: str) -> np.ndarray:
    """The values of a saved array: memory-mapped where the shared store is
    mounted, read into memory where it is an object store."""
    store, inner = locate(path)
    size = store.get_file_info(inner).size
    if not size:
        return np.zeros(0, kind)
    if isinstance(store, fs.LocalFileSystem):
        return np.memmap(inner, kind, "r")
    with store.open_input_file(inner) as f:
        return np.frombuffer(f.read(), kind)
