"""A file format for named arrays, written to shared storage by tasks and memory-mapped by readers.

A file contains the magic bytes ``LEGIBLE1``, the header length as a little-endian 64-bit integer,
the header, and the arrays. The header is a JSON list of ``[name, numpy dtype, length]`` entries.
The header and each array are padded to a multiple of eight bytes.

Each task attempt writes to a unique file name, and files are only discovered through a table that
Spark commits. Partial files left by a lost executor are therefore never read.
"""

import json
import uuid
from collections.abc import Mapping
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow import fs

_MAGIC = b"LEGIBLE1"
_ALIGNMENT = 8


def write_arrays(folder: str, prefix: str, arrays: Mapping[str, np.ndarray]) -> str:
    """Write the arrays to a new file in ``folder`` (a fully qualified URI) and return its name."""
    filesystem, path = _resolve_filesystem(folder)
    filesystem.create_dir(path)
    filename = f"{prefix}-{uuid.uuid4().hex}.bin"
    header = json.dumps(
        [[key, array.dtype.str, len(array)] for key, array in arrays.items()]
    ).encode()
    header += b" " * (-len(header) % _ALIGNMENT)
    with filesystem.open_output_stream(f"{path}/{filename}") as file:
        file.write(_MAGIC + len(header).to_bytes(8, "little") + header)
        for array in arrays.values():
            file.write(np.ascontiguousarray(array).data)
            file.write(bytes(-array.nbytes % _ALIGNMENT))
    return filename


def read_arrays(folder: str, filename: str) -> dict[str, np.ndarray]:
    """Read a file's arrays. Locally mounted files are memory-mapped; others are read in full."""
    filesystem, path = _resolve_filesystem(folder)
    opener = (
        pa.memory_map
        if isinstance(filesystem, fs.LocalFileSystem)
        else filesystem.open_input_file
    )
    with opener(f"{path}/{filename}") as file:
        buffer = file.read_buffer()
    if buffer[:8].to_pybytes() != _MAGIC:
        raise ValueError(f"{filename} in {folder} is not a file of arrays")
    offset = 16 + int.from_bytes(buffer[8:16].to_pybytes(), "little")
    arrays = {}
    for key, dtype, length in json.loads(buffer[16:offset].to_pybytes()):
        arrays[key] = np.frombuffer(buffer, dtype, length, offset)
        offset += arrays[key].nbytes + -arrays[key].nbytes % _ALIGNMENT
    return arrays


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop-style URI to a PyArrow file system and path."""
    scheme, _, rest = uri.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(), "/" + rest.lstrip("/")
    return fs.FileSystem.from_uri(
        f"{scheme.replace('s3a', 's3')}:{quote(rest, safe='/:@')}"
    )
