"""Files on any Hadoop file system: small ones written and moved by the driver, large ones joined from parts."""

from __future__ import annotations

import os
import shutil
from collections.abc import Iterable

from pyspark.sql import SparkSession


def file_system(spark: SparkSession, path: str):
    """The JVM, the Hadoop settings, and a path with its file system."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return jvm, conf, hpath, hpath.getFileSystem(conf)


def move_file(spark: SparkSession, src: str, dst: str, overwrite: bool = True) -> None:
    """Move a file onto `dst` in one step; without `overwrite` this fails if `dst` exists."""
    jvm, conf, src_path, _ = file_system(spark, src)
    dst_path = jvm.org.apache.hadoop.fs.Path(dst)
    context = jvm.org.apache.hadoop.fs.FileContext.getFileContext(dst_path.toUri(), conf)
    rename = jvm.org.apache.hadoop.fs.Options.Rename
    option = rename.OVERWRITE if overwrite else rename.NONE
    options = jvm.java.lang.reflect.Array.newInstance(option.getClass(), 1)
    options[0] = option
    context.rename(src_path, dst_path, options)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file from the driver."""
    _, _, hpath, fs = file_system(spark, path)
    out = fs.create(hpath, True)
    out.write(bytearray(text.encode("utf-8")))
    out.close()


def _can_concat(spark: SparkSession, path: str) -> bool:
    _, _, hpath, fs = file_system(spark, path)
    return fs.hasPathCapability(fs.makeQualified(hpath), "fs.capability.paths.concat")


def is_mounted(spark: SparkSession, path: str) -> bool:
    """Whether a path is on a disk that is mounted on every machine."""
    return file_system(spark, path)[3].getUri().getScheme() == "file"


def can_join_files(spark: SparkSession, path: str) -> bool:
    """Whether `join_files` works on a path's file system."""
    return _can_concat(spark, path) or is_mounted(spark, path)


def join_files(spark: SparkSession, folder: str, header: str) -> str:
    """Join the `part-*` files of a folder behind a header into a new file there, and return its path."""
    return join_folders(spark, [folder], header)[0]


def join_folders(spark: SparkSession, folders: Iterable[str], header: str) -> list[str]:
    """`join_files` for many folders at once.

    HDFS joins them without reading them. On a mounted disk, every part is copied to its place in
    the new file by a task of its own, so no task and not the driver reads more than one part.
    """
    start, joined, copies, sizes = header.encode("utf-8"), [], [], {}
    for folder in folders:
        jvm, _, hpath, fs = file_system(spark, folder)
        parts = [(f.getPath(), f.getLen()) for f in fs.listStatus(hpath) if f.getPath().getName().startswith("part-") and f.getLen()]
        whole = jvm.org.apache.hadoop.fs.Path(hpath, "joined")
        joined.append(whole.toString())
        if _can_concat(spark, folder):
            write_text(spark, whole.toString(), header)
            sources = spark.sparkContext._gateway.new_array(jvm.org.apache.hadoop.fs.Path, len(parts))
            for i, (part, _) in enumerate(parts):
                sources[i] = part
            fs.concat(whole, sources)
            continue
        target, position = whole.toUri().getPath(), len(start)
        for part, size in parts:
            copies.append((part.toUri().getPath(), target, position))
            position += size
        with open(target, "wb") as out:
            out.write(start)
        sizes[target] = position

    def copy_into(copy: tuple[str, str, int]) -> None:  # a second attempt writes the same bytes to the same place
        source, target, position = copy
        with open(source, "rb") as part, open(target, "r+b") as out:
            out.seek(position)
            shutil.copyfileobj(part, out, 1 << 20)

    if copies:
        spark.sparkContext.parallelize(copies, len(copies)).foreach(copy_into)
    for target, size in sizes.items():
        if (found := os.path.getsize(target)) != size:
            raise OSError(f"{target} has {found} bytes instead of {size}")
    return joined
