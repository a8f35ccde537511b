"""File operations on the shared file system, usable on the driver and inside tasks.

Spark's writers choose their own part-file names; the sales zones need exact
ones. These helpers use ``pyarrow.fs``, which speaks to local disks, HDFS and
object stores alike, so tasks can write and read their own files without routing
anything through the driver.
"""

from __future__ import annotations

import posixpath

import pyarrow.fs as pafs

_SCHEME_ALIASES = {"s3a": "s3", "s3n": "s3", "gs": "gs", "hdfs": "hdfs"}


def resolve(uri: str) -> tuple[pafs.FileSystem, str]:
    """File system and path for a Spark-style location (``/x``, ``file:/x``, ``s3a://b/x``...)."""
    if uri.startswith("file:"):
        rest = uri[len("file:"):]
        return pafs.LocalFileSystem(), "/" + rest.lstrip("/")
    if "://" not in uri:
        return pafs.LocalFileSystem(), uri
    scheme, rest = uri.split("://", 1)
    scheme = _SCHEME_ALIASES.get(scheme, scheme)
    fs, path = pafs.FileSystem.from_uri(f"{scheme}://{rest}")
    return fs, path


def join(base: str, *parts: str) -> str:
    return posixpath.join(base.rstrip("/"), *parts)


def exists(uri: str) -> bool:
    fs, path = resolve(uri)
    return fs.get_file_info(path).type != pafs.FileType.NotFound


def write_text(uri: str, text: str) -> int:
    """Write ``text`` as UTF-8 to ``uri`` (replacing it); returns the byte count."""
    return write_bytes(uri, text.encode("utf-8"))


def write_bytes(uri: str, data: bytes) -> int:
    """Write ``data`` to ``uri`` (replacing it); returns the byte count."""
    fs, path = resolve(uri)
    fs.create_dir(posixpath.dirname(path), recursive=True)
    with fs.open_output_stream(path) as out:
        out.write(data)
    return len(data)


def read_bytes(uri: str, limit: int | None = None) -> bytes:
    fs, path = resolve(uri)
    with fs.open_input_stream(path) as f:
        return f.read(limit) if limit is not None else f.read()


def list_files(uri: str, recursive: bool = False) -> list[str]:
    """Locations of the plain files under ``uri`` (empty when it does not exist).

    Returned in the same form as ``uri`` (scheme kept), so they can be passed
    straight back to these helpers or to Spark.
    """
    fs, path = resolve(uri)
    if fs.get_file_info(path).type == pafs.FileType.NotFound:
        return []
    infos = fs.get_file_info(pafs.FileSelector(path, recursive=recursive))
    prefix = _scheme_prefix(uri)
    return sorted(prefix + i.path for i in infos if i.type == pafs.FileType.File)


def list_dirs(uri: str) -> list[str]:
    """Names of the folders directly in ``uri`` (none when it does not exist)."""
    fs, path = resolve(uri)
    if fs.get_file_info(path).type == pafs.FileType.NotFound:
        return []
    return sorted(i.base_name for i in fs.get_file_info(pafs.FileSelector(path)) if i.type == pafs.FileType.Directory)


def _scheme_prefix(uri: str) -> str:
    if "://" in uri and not uri.startswith("file:"):
        return uri.split("://", 1)[0] + "://"
    return ""


def move(src: str, dst: str) -> None:
    fs, src_path = resolve(src)
    _, dst_path = resolve(dst)
    fs.create_dir(posixpath.dirname(dst_path), recursive=True)
    fs.move(src_path, dst_path)
