"""A fake Spark Kafka connector that stores written records, and a log of the records read, in a directory."""

from __future__ import annotations

import json
import pickle
import re
import sys
import time
from collections import defaultdict
from datetime import datetime
from itertools import count
from pathlib import Path

from pyspark import cloudpickle
from pyspark.sql.datasource import (
    DataSource,
    DataSourceArrowWriter,
    DataSourceReader,
    DataSourceStreamReader,
    WriterCommitMessage,
)

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def read_saved_records(options, kind: str) -> list[dict]:
    """Return the records written to ('sent') or read from ('served') the fake connector."""
    files = sorted(Path(options["kafka.bootstrap.servers"]).glob(f"*.{kind}"))
    return [row for file in files for row in pickle.loads(file.read_bytes())]


class LatestOffsetsStreamReader(DataSourceStreamReader):
    """A stream reader that starts at the latest offsets and therefore returns no records."""

    def __init__(self, ends):
        self.ends = ends

    def initialOffset(self):
        return self.ends

    def latestOffset(self):
        return self.ends

    def partitions(self, start, end):
        return []

    def read(self, partition):
        return iter(())


class FakeKafkaDataSource(DataSource, DataSourceReader, DataSourceArrowWriter):
    """A data source with the Kafka connector's schema and options; ``kafka.bootstrap.servers`` is its storage directory."""

    def schema(self):
        return (
            "key binary, value binary, topic string, partition int, offset long, timestamp timestamp, "
            "timestampType int, headers array<struct<key: string, value: binary>>"
        )

    def reader(self, schema):
        assert self.options["includeHeaders"] == "true"
        assert ("assign" in self.options) != ("subscribePattern" in self.options)
        return self

    def streamReader(self, schema):
        assert self.options["startingOffsets"] == "latest"
        subscribed_rows = (
            row
            for row in self.records()
            if re.fullmatch(self.options["subscribePattern"], row["topic"])
        )
        return LatestOffsetsStreamReader(
            {row["topic"]: {"0": row["offset"] + 1} for row in subscribed_rows}
        )

    def writer(self, schema, overwrite):
        assert (schema.names, overwrite) == (["topic", "value", "headers"], False)
        return self

    def write(self, batches):
        rows = [row for batch in batches for row in batch.to_pylist()]
        self.save("sent", rows)
        return WriterCommitMessage()

    def read(self, partition):
        rows = [
            row for row in self.records() if self.is_wanted(row["topic"], row["offset"])
        ]
        self.save("served", rows)
        for row in rows:
            yield None, row["value"], row["topic"], 0, row["offset"], datetime(
                2025, 3, 1
            ), 0, row["headers"]

    def save(self, kind, rows):
        Path(
            self.options["kafka.bootstrap.servers"], f"{time.time_ns()}.{kind}"
        ).write_bytes(pickle.dumps(rows))

    def records(self):
        offsets = defaultdict(count)
        return [
            row | {"offset": next(offsets[row["topic"]])}
            for row in read_saved_records(self.options, "sent")
        ]

    def is_wanted(self, topic, offset):
        if "assign" not in self.options:
            assert self.options["startingOffsets"] == "earliest"
            return re.fullmatch(self.options["subscribePattern"], topic)
        option_names = ("assign", "startingOffsets", "endingOffsets")
        assignments, start_offsets, end_offsets = (
            json.loads(self.options[name]) for name in option_names
        )
        assert assignments.keys() == start_offsets.keys() == end_offsets.keys()
        return (
            topic in assignments
            and start_offsets[topic]["0"] <= offset < end_offsets[topic]["0"]
        )
