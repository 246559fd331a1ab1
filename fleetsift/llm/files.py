"""Direct file I/O for tasks, in a directory shared by all executors."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import urlsplit

import pyarrow as pa
from pyarrow import fs


def resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a qualified Spark path to an Arrow filesystem and path. Unlike a URI, the input is not URL-encoded."""
    scheme, authority, *_ = urlsplit(path)
    fs_path = path.removeprefix(f"{scheme}:").removeprefix(f"//{authority}")
    if scheme in ("", "file"):
        return fs.LocalFileSystem(), fs_path
    filesystem, root = fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}://{authority}/"
    )
    return filesystem, root.rstrip("/") + fs_path


def is_mounted(path: str) -> bool:
    """Return whether the path is on a locally mounted filesystem, so its files can be memory-mapped."""
    return urlsplit(path).scheme in ("", "file")


def open_file(path: str) -> pa.NativeFile:
    filesystem, fs_path = resolve_filesystem(path)
    return filesystem.open_input_stream(fs_path, compression=None)


@contextmanager
def new_file(folder: str, name: str) -> Iterator[pa.NativeFile]:
    """Write to a hidden temp file and rename it to `name` on success, so a failed task never exposes a partial file."""
    filesystem, fs_path = resolve_filesystem(folder)
    temp_path = f"{fs_path}/.{name}.{uuid.uuid4().hex}"
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=2**20
    ) as stream:
        yield stream
    filesystem.move(temp_path, f"{fs_path}/{name}")
