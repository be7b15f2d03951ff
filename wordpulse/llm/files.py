"""What tasks read and write: binary files in the shared folder, and texts a bounded stretch at a time."""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import compute, fs


def created(folder: str, ending: str) -> tuple[str, pa.NativeFile]:
    """Address of a new file in `folder`, and the file, open for writing.

    Every attempt of a task writes a file of its own; only those that the
    task's result names are read.
    """
    system, path = fs.FileSystem.from_uri(folder)
    system.create_dir(path, recursive=True)
    name = f"{uuid.uuid4().hex}{ending}"
    return f"{folder}/{name}", system.open_output_stream(f"{path}/{name}")


def opened(address: str) -> pa.NativeFile:
    """An existing file, open for reading at any place."""
    system, path = fs.FileSystem.from_uri(address)
    return system.open_input_file(path)


def text_slices(batch: pa.RecordBatch, most: int = 4_000_000) -> Iterator[pa.RecordBatch]:
    """The rows of `batch` in turn, cut so that the column text has about `most` bytes a slice, or one row."""
    size = np.cumsum(compute.fill_null(compute.binary_length(batch.column("text")), 0).to_numpy().astype(np.int64))
    at = 0
    while at < len(batch):
        end = max(at + 1, int(np.searchsorted(size, (size[at - 1] if at else 0) + most, "right")))
        yield batch.slice(at, end - at)
        at = end
