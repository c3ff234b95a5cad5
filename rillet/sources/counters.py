"""Counter sources as Python data sources (read on executors, batch or stream).

``rillet_counter`` emits records k = 0 .. n-1 as text: the number itself, or
``<k>_<emit ms>`` when stamped, where record k is emitted at
``start_ms + k * interval_ms``. As a stream it offers all records at once, so
a restarted query only reads those after its checkpoint.

``rillet_instance_counter`` runs one counter instance per input partition,
each emitting ``N<start>``, ``N<start+1>``, ... ``m`` records, with a setup step
before the first record and a teardown step after the last.
"""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import SparkSession
from pyspark.sql.datasource import (DataSource, DataSourceReader, DataSourceStreamReader,
                                    InputPartition)

COUNTER_SCHEMA = "seq long, payload string, emit_ts timestamp"
INSTANCE_SCHEMA = "instance string, k long, word string"
_EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)


class _Range(InputPartition):
    def __init__(self, start: int, end: int):
        self.start, self.end = start, end


def _chunks(start: int, end: int, size: int) -> list[_Range]:
    return [_Range(a, min(end, a + size)) for a in range(start, end, size)] or [_Range(start, start)]


class _CounterRows:
    def __init__(self, options: dict):
        self.n = int(options.get("n", "0"))
        self.stamped = options.get("stamped", "false").lower() == "true"
        self.start_ms = int(options.get("start_ms", "0"))
        self.interval_ms = int(options.get("interval_ms", "1000"))
        self.chunk = int(options.get("rows_per_partition", "1000000"))

    def rows(self, part: _Range):
        for k in range(part.start, part.end):
            ms = self.start_ms + k * self.interval_ms
            payload = f"{k}_{ms}" if self.stamped else str(k)
            yield (k, payload, _EPOCH + dt.timedelta(milliseconds=ms))


class _CounterBatchReader(DataSourceReader):
    def __init__(self, options: dict):
        self.c = _CounterRows(options)

    def partitions(self):
        return _chunks(0, self.c.n, self.c.chunk)

    def read(self, partition):
        yield from self.c.rows(partition)


class _CounterStreamReader(DataSourceStreamReader):
    def __init__(self, options: dict):
        self.c = _CounterRows(options)

    def initialOffset(self) -> dict:
        return {"next": 0}

    def latestOffset(self) -> dict:
        # never below a checkpointed offset, which a restarted reader cannot know
        return {"next": self.c.n}

    def partitions(self, start: dict, end: dict):
        return _chunks(start["next"], end["next"], self.c.chunk)

    def read(self, partition):
        yield from self.c.rows(partition)

    def commit(self, end: dict) -> None:
        pass


class CounterDataSource(DataSource):
    """Numbers 0 .. n-1 as text records, optionally stamped with emit time."""

    @classmethod
    def name(cls) -> str:
        return "rillet_counter"

    def schema(self) -> str:
        return COUNTER_SCHEMA

    def reader(self, schema):
        return _CounterBatchReader(self.options)

    def streamReader(self, schema):
        return _CounterStreamReader(self.options)


class _Instance(InputPartition):
    def __init__(self, name: str):
        self.name = name


class CounterInstance:
    """One counter instance: ``open`` before the first record, ``close`` after
    the last. Subclass to add real setup (connections, clients)."""

    def __init__(self, name: str, start: int, m: int):
        self.name, self.start, self.m = name, start, m
        self.prefix: str | None = None

    def open(self) -> None:
        self.prefix = "N"

    def records(self):
        for k in range(self.m):
            yield (self.name, k, f"{self.prefix}{self.start + k}")

    def close(self) -> None:
        self.prefix = None


class _InstanceReader(DataSourceReader):
    def __init__(self, options: dict):
        self.instances = json.loads(options.get("instances", "[]"))
        self.m = int(options.get("m", "0"))
        self.start = int(options.get("start", "0"))

    def partitions(self):
        return [_Instance(n) for n in self.instances] or [_Instance("")]

    def read(self, partition):
        if not self.instances:
            return
        inst = CounterInstance(partition.name, self.start, self.m)
        inst.open()
        try:
            yield from inst.records()
        finally:
            inst.close()


class InstanceCounterDataSource(DataSource):
    """One counter instance per partition, run in parallel on executors."""

    @classmethod
    def name(cls) -> str:
        return "rillet_instance_counter"

    def schema(self) -> str:
        return INSTANCE_SCHEMA

    def reader(self, schema):
        return _InstanceReader(self.options)


def register_counters(spark: SparkSession) -> None:
    spark.dataSource.register(CounterDataSource)
    spark.dataSource.register(InstanceCounterDataSource)
