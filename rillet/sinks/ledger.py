"""Handing every row to an object of the caller once, across failures and restarts.

Rows that were handed over are noted in a ledger, a folder of text files. A run
leaves out what earlier runs have noted, by a join in Spark; a task that is
repeated within a run reads what its own earlier attempts have noted. The note
is written right after each call, so a row can come twice only if the machine
stops between the two.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

from pyarrow import fs as pafs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F


class RowHandler:
    """Base class of a caller's object. Every task that has rows opens its own
    copy before its first row and closes it after its last, also after an error."""

    def open(self, task: int) -> None:
        pass

    def process(self, row: Row) -> None:
        raise NotImplementedError

    def close(self, error: Exception | None) -> None:
        pass


class LineWriter(RowHandler):
    """Writes each row's values, joined by tabs, as a line of a text file of its
    own task and attempt under ``path``."""

    def __init__(self, path: str):
        self.path = path

    def open(self, task: int) -> None:
        self.stream = _new_file(self.path, f"{uuid.uuid4().hex}-{task:05d}.txt")

    def process(self, row: Row) -> None:
        self.stream.write(("\t".join("" if v is None else str(v) for v in row) + "\n").encode())

    def close(self, error: Exception | None) -> None:
        self.stream.close()


def _new_file(folder: str, name: str):
    filesystem, base = pafs.FileSystem.from_uri(folder)
    filesystem.create_dir(base, recursive=True)
    return filesystem.open_output_stream(f"{base}/{name}")


def _noted(folder: str, prefix: str) -> set[str]:
    """What the earlier attempts of a task have noted."""
    filesystem, base = pafs.FileSystem.from_uri(folder)
    names = set()
    for file in filesystem.get_file_info(pafs.FileSelector(base, allow_not_found=True)):
        if file.base_name.startswith(prefix):
            with filesystem.open_input_stream(file.path) as stream:
                names.update(stream.read().decode().split("\n"))
    return names


def deliver_once(rows: DataFrame, key: list[str], handler: RowHandler, ledger: str) -> None:
    """Call ``handler`` for every row whose ``key`` is not in the ledger yet.

    ``key`` names columns that tell the rows apart; ``ledger`` is a folder that
    only this delivery writes to. Keys are noted as SHA-256 sums of their JSON.
    """
    spark, run = rows.sparkSession, uuid.uuid4().hex
    named = rows.withColumn("_noted", F.sha2(F.to_json(F.struct(*key), {"ignoreNullFields": "false"}), 256))
    filesystem, base = pafs.FileSystem.from_uri(ledger)
    if filesystem.get_file_info(base).type == pafs.FileType.Directory:
        known = spark.read.text(ledger).select(F.col("value").alias("_noted"))
        named = named.join(known, "_noted", "left_anti")

    def hand_over(part: Iterator[Row]) -> None:
        task = TaskContext.get()
        name = f"{run}-{task.partitionId():05d}-"
        done, notes, error = None, None, None
        try:
            for row in part:
                if notes is None:
                    done = _noted(ledger, name) if task.attemptNumber() else set()
                    notes = _new_file(ledger, f"{name}{task.taskAttemptId()}.txt")
                    handler.open(task.partitionId())
                if row["_noted"] in done:
                    continue
                handler.process(Row(*fields)(*(row[c] for c in fields)))
                notes.write(f"{row['_noted']}\n".encode())
                notes.flush()
        except Exception as e:
            error = e
            raise
        finally:
            if notes is not None:
                notes.close()
                handler.close(error)

    fields = rows.columns
    named.foreachPartition(hand_over)
