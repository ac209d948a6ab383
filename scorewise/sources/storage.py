"""Folder checks and atomic commits on the cluster file system.

Outputs are written to a fresh attempt folder next to their target and
renamed into place when the write has finished, so a target folder either
does not exist or is complete. Nothing here deletes anything.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

SUCCESS_MARKER = "_SUCCESS"


class FolderExistsError(RuntimeError):
    """Raised instead of writing over an existing output folder."""


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p))


def qualified(spark: SparkSession, path: str) -> str:
    """The full path with its file system, as Spark names the files that it reads."""
    fs, p = _fs_path(spark, path)
    return fs.makeQualified(p).toString()


def children(spark: SparkSession, path: str) -> list[str]:
    """Names of what lies directly in a folder, sorted; none if it doesn't exist."""
    fs, p = _fs_path(spark, path)
    return sorted(status.getPath().getName() for status in fs.listStatus(p)) if fs.exists(p) else []


def is_complete(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds a finished write (its success marker)."""
    return exists(spark, f"{path.rstrip('/')}/{SUCCESS_MARKER}")


def refuse_existing(spark: SparkSession, *paths: str) -> None:
    """Fail before writing anything if any of the folders exists."""
    taken = [p for p in paths if exists(spark, p)]
    if taken:
        raise FolderExistsError(f"refusing to write over existing folder(s): {taken}")


def claim(spark: SparkSession, path: str, owner: str) -> None:
    """Record ``owner`` in a small file at ``path``, or fail if another one is recorded there."""
    fs, p = _fs_path(spark, path)
    if not fs.exists(p):
        out = fs.create(p, False)
        out.writeUTF(owner)
        out.close()
    file = fs.open(p)
    held = file.readUTF()
    file.close()
    if held != owner:
        raise FolderExistsError(f"{path} belongs to {held}, not to {owner}")


def attempt_path(target: str) -> str:
    """A fresh sibling folder to write ``target``'s content into."""
    target = target.rstrip("/")
    parent, _, name = target.rpartition("/")
    return f"{parent}/_attempts/{name}-{uuid.uuid4().hex[:12]}"


def set_aside(spark: SparkSession, target: str) -> None:
    """Make way for a new ``target``: a folder that is there moves, whole, among the attempts."""
    if exists(spark, target):
        commit(spark, target, f"{attempt_path(target)}-replaced")


def commit(spark: SparkSession, attempt: str, target: str) -> None:
    """Move a finished attempt folder to its target in one rename."""
    fs, src = _fs_path(spark, attempt)
    _, dst = _fs_path(spark, target)
    if fs.exists(dst):
        raise FolderExistsError(f"refusing to write over existing folder: {target}")
    parent = dst.getParent()
    if parent is not None and not fs.exists(parent):
        fs.mkdirs(parent)
    if not fs.rename(src, dst):
        raise RuntimeError(f"could not move {attempt} to {target}")
