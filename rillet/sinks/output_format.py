"""Output formats of the caller, written by one task per partition.

A format implements four hooks: ``configure(options)`` once per task,
``open(task_number, num_tasks)``, ``write_record(record)`` per record and
``close()``. Its files go to the folder in ``options["path"]``, which belongs to
one attempt of one task. They move to the target folder once every task has
finished; if a task fails for good, none does and all are deleted.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable

from pyarrow import fs as pafs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.datasource import DataSource, DataSourceWriter, WriterCommitMessage


class OutputFormat:
    """Base class of user output formats."""

    def configure(self, options: dict) -> None:
        self.options = options

    def open(self, task_number: int, num_tasks: int) -> None:
        pass

    def write_record(self, record) -> None:
        raise NotImplementedError

    def close(self) -> None:
        pass


class DelimitedTextFormat(OutputFormat):
    """Writes each record's fields joined by a tab, one line per record, into
    one file per task (``part-<task>-of-<tasks>.txt``)."""

    suffix = "txt"

    def open(self, task_number: int, num_tasks: int) -> None:
        filesystem, base = pafs.FileSystem.from_uri(self.options["path"])
        filesystem.create_dir(base, recursive=True)
        self.stream = filesystem.open_output_stream(
            f"{base}/part-{task_number:05d}-of-{num_tasks:05d}.{self.suffix}")

    def line(self, record) -> str:
        return self.options.get("sep", "\t").join("" if v is None else str(v) for v in record)

    def write_record(self, record) -> None:
        self.stream.write(f"{self.line(record)}\n".encode())

    def close(self) -> None:
        self.stream.close()


class JsonLinesFormat(DelimitedTextFormat):
    """Writes each record as a JSON object, which keeps nulls and white space."""

    suffix = "json"

    def line(self, record) -> str:
        return json.dumps(record.asDict(), ensure_ascii=False)


class _Written(WriterCommitMessage):
    def __init__(self, folder: str):
        self.folder = folder


class _FormatWriter(DataSourceWriter):
    def __init__(self, make: Callable[[], OutputFormat], path: str, tasks: int, options: dict):
        self.make, self.path, self.tasks, self.options = make, path, tasks, options
        self.staging = f"{path}/_staging-{uuid.uuid4().hex}"

    def write(self, iterator):
        task = TaskContext.get()
        folder = f"{self.staging}/{task.partitionId()}-{task.taskAttemptId()}"
        made = self.make()
        made.configure({**self.options, "path": folder})
        made.open(task.partitionId(), self.tasks)
        try:
            for row in iterator:
                made.write_record(row)
        finally:
            made.close()
        return _Written(folder)

    def commit(self, messages):
        filesystem, target = pafs.FileSystem.from_uri(self.path)
        for message in messages:
            _, folder = pafs.FileSystem.from_uri(message.folder)
            for file in filesystem.get_file_info(pafs.FileSelector(folder, allow_not_found=True)):
                filesystem.move(file.path, f"{target}/{file.base_name}")
        self.abort(messages)

    def abort(self, messages):
        filesystem, staging = pafs.FileSystem.from_uri(self.staging)
        if filesystem.get_file_info(staging).type == pafs.FileType.Directory:
            filesystem.delete_dir(staging)


def write_with_format(df: DataFrame, path: str, output_format: Callable[[], OutputFormat],
                      tasks: int | None = None, **options) -> None:
    """Write ``df`` to a new folder ``path`` through the formats that
    ``output_format`` makes, one for each task. ``tasks`` is the number of
    partitions of a ``df`` whose rows are already where they belong; without it,
    rows are spread evenly."""
    spark, path = df.sparkSession, path.rstrip("/")
    filesystem, base = pafs.FileSystem.from_uri(path)
    if filesystem.get_file_info(base).type != pafs.FileType.NotFound:
        raise FileExistsError(path)
    if tasks is None:
        tasks = spark.sparkContext.defaultParallelism
        df = df.repartition(tasks)
    writer = _FormatWriter(output_format, path, tasks, options)

    class Format(DataSource):
        @classmethod
        def name(cls) -> str:
            return "rillet_output_format"

        def writer(self, schema, overwrite):
            return writer

    spark.dataSource.register(Format)
    df.write.format("rillet_output_format").mode("append").save()
