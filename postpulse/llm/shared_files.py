"""Binary files that tasks write to and read from the cluster's shared folder.

A task writes under a name of its own attempt and then renames the file, so a task
that runs twice, or is lost half-way, leaves one whole file.
"""

from __future__ import annotations

import uuid

from pyarrow import fs
from pyspark.sql import DataFrame


def locate(uri: str) -> tuple[fs.FileSystem, str]:
    """The store and path of a URI or absolute path (local, HDFS, S3, GCS)."""
    return fs.FileSystem.from_uri(uri)


def put(uri: str, content: bytes) -> None:
    store, path = locate(uri)
    folder, _, name = path.rpartition("/")
    store.create_dir(folder, recursive=True)
    own = f"{folder}/.{name}.{uuid.uuid4().hex}"
    with store.open_output_stream(own) as out:
        out.write(content)
    store.move(own, path)


def one_task_each(files: DataFrame) -> DataFrame:
    """A small table of files, dealt out so that about one file goes to each task."""
    return files.repartition(max(1, files.count()))
