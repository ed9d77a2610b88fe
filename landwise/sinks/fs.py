"""Small filesystem helpers over pyarrow.fs (local, HDFS, S3, GCS URIs).

Used on the driver for metadata operations (markers, renames, existence
checks) and inside tasks for streaming file copies.  Bulk data always moves
through Spark readers and writers.
"""

from __future__ import annotations

import datetime as dt
import os

import pyarrow.fs as pafs


def resolve(path: str) -> tuple[pafs.FileSystem, str]:
    """Return the filesystem and the path within it for a URI or a local path."""
    if "://" in path or path.startswith("file:"):
        if path.startswith("file:") and not path.startswith("file://"):
            path = "file://" + path[len("file:"):]
        return pafs.FileSystem.from_uri(path)
    return pafs.LocalFileSystem(), os.path.abspath(path)


def exists(path: str) -> bool:
    fs, p = resolve(path)
    return fs.get_file_info(p).type != pafs.FileType.NotFound


def files_under(path: str) -> list[tuple[str, dt.datetime]]:
    """Relative path and modification time of every file under ``path``, but for
    those that Spark's readers ignore (a name that starts with ``_`` or ``.``)."""
    fs, p = resolve(path)
    found = fs.get_file_info(pafs.FileSelector(p, recursive=True))
    names = [(f.path[len(p.rstrip("/")) + 1:], f.mtime) for f in found if f.type == pafs.FileType.File]
    return [(name, time) for name, time in names if not any(part[0] in "_." for part in name.split("/"))]


def finished_folders(path: str) -> list[str]:
    """The folders in ``path`` that Spark has written to the end, by name."""
    fs, p = resolve(path)
    found = fs.get_file_info(pafs.FileSelector(p, allow_not_found=True))
    names = sorted(f.base_name for f in found if f.type == pafs.FileType.Directory)
    done = fs.get_file_info([f"{p}/{name}/_SUCCESS" for name in names])
    return [join(path, name) for name, mark in zip(names, done, strict=True) if mark.type == pafs.FileType.File]


def makedirs(path: str) -> None:
    fs, p = resolve(path)
    fs.create_dir(p, recursive=True)


def delete_folder(path: str) -> None:
    """Delete a folder.  Only for folders that the caller wrote itself in the same run."""
    fs, p = resolve(path)
    fs.delete_dir(p)


def write_text_atomic(path: str, text: str) -> None:
    """Write a small text file so that readers see either the old or the new
    content: write a sibling temporary file, then rename it over the target."""
    fs, p = resolve(path)
    parent = p.rsplit("/", 1)[0]
    fs.create_dir(parent, recursive=True)
    tmp = f"{parent}/.tmp-{os.getpid()}-{os.urandom(6).hex()}"
    with fs.open_output_stream(tmp) as out:
        out.write(text.encode("utf-8"))
    fs.move(tmp, p)


def read_text(path: str) -> str | None:
    fs, p = resolve(path)
    if fs.get_file_info(p).type == pafs.FileType.NotFound:
        return None
    with fs.open_input_stream(p) as src:
        return src.read().decode("utf-8")


def join(base: str, *parts: str) -> str:
    return "/".join([base.rstrip("/")] + [x.strip("/") for x in parts])
