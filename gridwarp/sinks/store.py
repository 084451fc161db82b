"""Writing bytes to object stores, file URIs and local paths.

URIs are logical names (``s3://bucket/key``).  A store mapping (see
:func:`gridwarp.session.store_mapping`) can redirect a URI prefix to another
root, for example a mirror of a bucket; manifests always report logical URIs.
Local files are written under a temporary name and renamed into place, so a
retried task never leaves a half-written file, and a rewrite replaces the same
path instead of adding one.
"""

from __future__ import annotations

import os
import uuid

from gridwarp.functions.naming import split_uri


def physical_uri(uri: str, mapping: dict[str, str]) -> str:
    """The URI after applying the longest matching prefix of the store mapping."""
    best = ""
    for prefix in mapping:
        if uri.startswith(prefix) and len(prefix) > len(best):
            best = prefix
    if not best:
        return uri
    return mapping[best].rstrip("/") + "/" + uri[len(best):].lstrip("/")


def logical_uri(physical: str, mapping: dict[str, str]) -> str:
    """Inverse of :func:`physical_uri` for paths found under a mapped root."""
    norm = _local_path(physical) if physical.startswith("file:") else physical
    best, best_root = "", ""
    for prefix, root in mapping.items():
        r = _local_path(root) if root.startswith("file:") else root
        if norm.startswith(r.rstrip("/") + "/") and len(r) > len(best_root):
            best, best_root = prefix, r
    if not best:
        return physical
    return best.rstrip("/") + "/" + norm[len(best_root.rstrip("/")) + 1:]


def _local_path(uri: str) -> str:
    if uri.startswith("file://"):
        return uri[len("file://"):] or "/"
    if uri.startswith("file:"):
        return uri[len("file:"):]
    return uri


def write_bytes(
    uri: str, data: bytes, mapping: dict[str, str] | None = None, mtime: float | None = None, region: str | None = None
) -> int:
    """Write ``data`` at ``uri`` (after the store mapping); returns the bytes written.

    ``region`` is the object store region to use, exactly as given.
    """
    target = physical_uri(uri, mapping or {})
    scheme, bucket, key = split_uri(target)
    if scheme in (None, "file"):
        path = _local_path(target)
        os.makedirs(os.path.dirname(path) or ".", exist_ok=True)
        tmp = f"{path}.{uuid.uuid4().hex}.part"
        with open(tmp, "wb") as fh:
            fh.write(data)
        if mtime is not None:
            os.utime(tmp, (mtime, mtime))
        os.replace(tmp, path)
        return len(data)
    import pyarrow.fs as pafs

    fs = pafs.S3FileSystem(region=region) if region else pafs.S3FileSystem()
    with fs.open_output_stream(f"{bucket}/{key}") as out:
        out.write(data)
    return len(data)


def is_local(uri: str, mapping: dict[str, str]) -> bool:
    """Whether ``uri`` leads to a mounted file system rather than an object store."""
    return split_uri(physical_uri(uri, mapping))[0] in (None, "file")


def _part_path(uri: str, mapping: dict[str, str], run: str) -> tuple[str, str]:
    path = _local_path(physical_uri(uri, mapping))
    return f"{path}.{run}.part", path


def write_at(uri: str, at: int, data: bytes, mapping: dict[str, str], run: str) -> None:
    """Write some bytes of a local file that others write to as well, until :func:`publish` gives it its name."""
    part, path = _part_path(uri, mapping, run)
    os.makedirs(os.path.dirname(path) or ".", exist_ok=True)
    handle = os.open(part, os.O_WRONLY | os.O_CREAT, 0o644)
    try:
        os.pwrite(handle, data, at)
    finally:
        os.close(handle)


def publish(uri: str, mapping: dict[str, str], run: str) -> None:
    """Give a file written by :func:`write_at` its name; done before by a lost task, there is nothing left to do."""
    part, path = _part_path(uri, mapping, run)
    if os.path.exists(part) or not os.path.exists(path):
        os.replace(part, path)


class StreamedFile:
    """A file written from its beginning to its end, in any store."""

    def __init__(self, uri: str, mapping: dict[str, str], region: str | None = None):
        self.uri, self.length = uri, 0
        target = physical_uri(uri, mapping)
        scheme, bucket, key = split_uri(target)
        if scheme in (None, "file"):
            self.path = _local_path(target)
            os.makedirs(os.path.dirname(self.path) or ".", exist_ok=True)
            self.part = f"{self.path}.{uuid.uuid4().hex}.part"
            self.out = open(self.part, "wb")
        else:
            import pyarrow.fs as pafs

            fs = pafs.S3FileSystem(region=region) if region else pafs.S3FileSystem()
            self.part, self.out = None, fs.open_output_stream(f"{bucket}/{key}")

    def write(self, data: bytes) -> None:
        self.out.write(data)
        self.length += len(data)

    def close(self) -> tuple[str, int]:
        self.out.close()
        if self.part:
            os.replace(self.part, self.path)
        return self.uri, self.length
