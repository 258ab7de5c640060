"""A stream of the lines of log files that are still being written.

The position of the stream is the size of each file when it was last looked at. A batch
reads only the bytes added since. A line belongs to the batch that brings its line feed; its beginning may
have been there before, and is then looked up. So files may be cut anywhere, and a stopped
stream goes on where it ended.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition

#: Bytes that one task reads. Small files share a task; larger additions are cut.
SPLIT = 1 << 25

#: Bytes by which the beginning of a line is searched for.
BACK = 1 << 16

SCHEMA = "log_file string, split bigint, place bigint, line string"


def file_system(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(path if ":" in path else f"file://{path}")


@dataclass
class Ranges(InputPartition):
    """Byte ranges of files, as (file, first, end)."""

    ranges: list[tuple[str, int, int]]


def line_beginning(file, at: int) -> bytes:
    """What stands between the last line feed before ``at`` and ``at``."""
    found = b""
    while at:
        size = min(BACK, at)
        file.seek(at - size)
        part = file.read(size)
        feed = part.rfind(b"\n")
        if feed >= 0:
            return part[feed + 1:] + found
        found, at = part + found, at - size
    return found


def lines_ending_in(file, first: int, end: int) -> list[bytes]:
    """The lines whose line feed is one of the bytes from ``first`` to before ``end``."""
    file.seek(first)
    *lines, _ = file.read(end - first).split(b"\n")
    if lines:
        lines[0] = line_beginning(file, first) + lines[0]
    return lines


class GrowingLogReader(DataSourceStreamReader):
    def __init__(self, path: str, split: int):
        self.path, self.split = path.rstrip("/"), split

    def initialOffset(self) -> dict:
        return {}

    def latestOffset(self) -> dict:
        store, top = file_system(self.path)
        files = store.get_file_info(fs.FileSelector(top, allow_not_found=True, recursive=True))
        return {f.path[len(top):].lstrip("/"): f.size for f in files if f.is_file}

    def partitions(self, start: dict, end: dict) -> list[Ranges]:
        parts, size = [Ranges([])], 0
        for name, last in sorted(end.items()):
            for first in range(start.get(name, 0), last, self.split):
                if size >= self.split:
                    parts, size = [*parts, Ranges([])], 0
                parts[-1].ranges.append((name, first, min(first + self.split, last)))
                size += min(self.split, last - first)
        return parts

    def read(self, partition: Ranges) -> Iterator[pa.RecordBatch]:
        store, top = file_system(self.path)
        for name, first, end in partition.ranges:
            with store.open_input_file(f"{top}/{name}") as file:
                lines = lines_ending_in(file, first, end)
            if lines:
                yield pa.RecordBatch.from_arrays(
                    [pa.array([name] * len(lines)), pa.array([first] * len(lines), pa.int64()), pa.array(range(len(lines)), pa.int64()),
                     pa.array([line.decode("utf-8", "replace") for line in lines], pa.string())], ["log_file", "split", "place", "line"])

    def commit(self, end: dict) -> None:
        pass


class GrowingLogs(DataSource):
    @classmethod
    def name(cls) -> str:
        return "growing_logs"

    def schema(self) -> str:
        return SCHEMA

    def streamReader(self, schema) -> GrowingLogReader:
        return GrowingLogReader(self.options["path"], int(self.options.get("split", SPLIT)))


def stream_growing_logs(spark: SparkSession, path: str, split: int = SPLIT) -> DataFrame:
    """New lines of all files in the folder tree ``path``, which may grow and become more.

    ``log_file`` is a file's path below ``path``. ``split`` is the byte from which a task read the file,
    and ``place`` the number of lines before the line in that part. A line is the text up to its
    line feed, exactly as written; text without one waits for the rest. Files only ever grow.
    """
    spark.dataSource.register(GrowingLogs)
    return spark.readStream.format("growing_logs").option("path", path).option("split", split).load()
