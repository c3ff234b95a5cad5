"""A per-record callback sink for ``writeStream.foreach``.

Spark opens the sink once per partition and micro-batch (``open``), calls it
once per record (``process``) and closes it (``close``). This sink records each
record with its delivery context (batch id, processing time, watermark) and
writes them to ``<path>/batch_id=<n>/part-<partition>.parquet``; a retried
partition rewrites the same file, so replays do not duplicate records.
"""

from __future__ import annotations

import datetime as dt

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs as pafs


class RecordContextSink:
    def __init__(self, path: str, fields: list[str], schema: pa.Schema, flush_rows: int = 10_000):
        self.path = path
        self.fields = fields
        self.schema = schema.append(pa.field("processed_ts", pa.timestamp("us", tz="UTC"))) \
                            .append(pa.field("watermark", pa.timestamp("us", tz="UTC")))
        self.flush_rows = flush_rows

    def open(self, partition_id: int, epoch_id: int) -> bool:
        self.filesystem, base = pafs.FileSystem.from_uri(self.path)
        folder = f"{base}/batch_id={epoch_id}"
        self.filesystem.create_dir(folder, recursive=True)
        self.target = f"{folder}/part-{partition_id:05d}.parquet"
        self.buffer: list[dict] = []
        self.writer = None
        return True

    def process(self, row) -> None:
        record = {f: row[f] for f in self.fields}
        record["processed_ts"] = dt.datetime.now(dt.timezone.utc)
        record["watermark"] = None
        self.buffer.append(record)
        if len(self.buffer) >= self.flush_rows:
            self._flush()

    def _flush(self) -> None:
        if not self.buffer:
            return
        table = pa.Table.from_pylist(self.buffer, schema=self.schema)
        if self.writer is None:
            self.writer = pq.ParquetWriter(self.target, self.schema, filesystem=self.filesystem)
        self.writer.write_table(table)
        self.buffer = []

    def close(self, error) -> None:
        if error is None:
            self._flush()
        if self.writer is not None:
            self.writer.close()
