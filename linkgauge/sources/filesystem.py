"""Hadoop FileSystem helpers for operations that Spark's readers and writers do not provide."""

from __future__ import annotations

import json
import logging
import uuid
from collections.abc import Sequence
from contextlib import closing
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import SparkSession

logger = logging.getLogger(__name__)

_COPY_BUFFER_BYTES = 2**20


class File(NamedTuple):
    path: str
    size: int
    modified: int


def _jvm_class(spark: SparkSession, name: str):
    return getattr(spark._jvm, name)


def _locate(spark: SparkSession, path: str):
    hadoop_path = _jvm_class(spark, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    filesystem, hadoop_path = _locate(spark, path)
    return filesystem.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    filesystem, hadoop_path = _locate(spark, path)
    return filesystem.exists(hadoop_path)


def list_data_files(spark: SparkSession, path: str) -> list[File]:
    """List the files that Spark would read from the file or folder ``path``, sorted by name."""
    filesystem, hadoop_path = _locate(spark, path)
    data_file_filter = _jvm_class(spark, "org.apache.hadoop.fs.GlobFilter")("[!._]*")
    return sorted(
        File(status.getPath().toString(), status.getLen(), status.getModificationTime())
        for status in filesystem.listStatus(hadoop_path, data_file_filter)
    )


def total_size(spark: SparkSession, pattern: str) -> int:
    """Return the total size in bytes of the files and folders that match the glob ``pattern``."""
    filesystem, hadoop_path = _locate(spark, pattern)
    matches = filesystem.globStatus(hadoop_path) or ()
    return sum(
        filesystem.getContentSummary(match.getPath()).getLength() for match in matches
    )


def parse_size(spark: SparkSession, size: str) -> int:
    """Convert a size string such as '128m' to bytes."""
    return _jvm_class(
        spark, "org.apache.spark.network.util.JavaUtils"
    ).byteStringAsBytes(size)


def read_first_line(spark: SparkSession, path: str) -> str:
    filesystem, hadoop_path = _locate(spark, path)
    stream_reader = _jvm_class(spark, "java.io.InputStreamReader")(
        filesystem.open(hadoop_path), "UTF-8"
    )
    with closing(_jvm_class(spark, "java.io.BufferedReader")(stream_reader)) as reader:
        return reader.readLine() or ""


def read_json(spark: SparkSession, path: str) -> dict:
    """Read a file written by ``write_json``. Return an empty dict if it is missing or empty."""
    return json.loads(exists(spark, path) and read_first_line(spark, path) or "{}")


def write_json(
    spark: SparkSession, path: str, note: dict, replace: bool = False
) -> None:
    """Write a small JSON file. Without ``replace``, write atomically and fail if it exists."""
    if not replace and exists(spark, path):
        raise FileExistsError(path)
    filesystem, hadoop_path = _locate(spark, path if replace else f"{path}.draft")
    with closing(filesystem.create(hadoop_path, True)) as stream:
        stream.write(json.dumps(note).encode())
    if not replace:
        rename(spark, f"{path}.draft", path)


def rename(spark: SparkSession, source: str, target: str) -> None:
    (filesystem, source_path), (_, target_path) = _locate(spark, source), _locate(
        spark, target
    )
    filesystem.mkdirs(target_path.getParent())
    if not filesystem.rename(source_path, target_path):
        raise OSError(f"could not rename {source} to {target}")


def merge_files(
    spark: SparkSession, head: str, parts: Sequence[str], target: str
) -> None:
    """Merge the caller's newly written ``parts`` into one file with the header ``head``.

    Uses native concatenation where supported, such as on HDFS, and a buffered copy otherwise.
    The part files are removed, and ``target`` appears only once it is complete.
    """
    temp_path = f"{target}.draft"
    header_path = f"{target}.head"
    filesystem, hadoop_path = _locate(spark, header_path)
    with closing(filesystem.create(hadoop_path, False)) as stream:
        stream.write(head.encode())
    sources = [_locate(spark, path)[1] for path in (header_path, *parts)]
    _, joined = _locate(spark, temp_path)
    filesystem.create(joined, False).close()
    if not _try_native_concat(spark, filesystem, sources, joined):
        _concat_by_copy(spark, filesystem, sources, joined)
    rename(spark, temp_path, target)


def _try_native_concat(spark: SparkSession, filesystem, sources: list, joined) -> bool:
    """Natively concatenate ``sources`` into the empty file ``joined``; return True on success."""
    if not filesystem.hasPathCapability(joined, "fs.capability.paths.concat"):
        return False
    # HDFS concat rejects empty files and any file in an encryption zone.
    non_empty_sources = [
        source for source in sources if filesystem.getFileStatus(source).getLen()
    ]
    path_class = _jvm_class(spark, "org.apache.hadoop.fs.Path")
    paths = spark.sparkContext._gateway.new_array(path_class, len(non_empty_sources))
    for index, source in enumerate(non_empty_sources):
        paths[index] = source
    try:
        filesystem.concat(joined, paths)
    except (Py4JJavaError, PySparkException) as error:
        logger.warning("the parts of %s have to be copied: %s", joined, error)
        return False
    for source in sources:
        filesystem.delete(source, False)
    return True


def _concat_by_copy(spark: SparkSession, filesystem, sources: list, joined) -> None:
    copy_bytes = _jvm_class(spark, "org.apache.hadoop.io.IOUtils").copyBytes
    with closing(filesystem.create(joined, True, _COPY_BUFFER_BYTES)) as output_stream:
        for source in sources:
            with closing(filesystem.open(source, _COPY_BUFFER_BYTES)) as input_stream:
                copy_bytes(input_stream, output_stream, _COPY_BUFFER_BYTES)
            filesystem.delete(source, False)


def create_temporary_folder(spark: SparkSession, parent: str, label: str) -> str:
    """Create a uniquely named folder in ``parent``. Only that folder is deleted when Spark exits."""
    path = f"{parent}/{label}-{uuid.uuid4().hex}"
    filesystem, hadoop_path = _locate(spark, path)
    filesystem.mkdirs(hadoop_path)
    filesystem.deleteOnExit(hadoop_path)
    return path
