"""Log files that grow while they are read. Their lines are made up for the test."""

from __future__ import annotations

import datetime

import pytest

from mailsieve.sources.growing import BACK, lines_ending_in
from mailsieve.streaming.collect import collect_growing_logs, collected_lines

LINES = ['{"event": "a", "timestamp": "2024-01-01T00:00:01Z"}', "", "not json é漢", '{"event": "b"}', "ends with \r",
         '{"event": "a", "timestamp": "2024-01-01T00:15:00Z", "x": "%s"}' % ("é" * BACK)] * 3
BUCKETS = [datetime.datetime(2024, 1, 1, 0, 15), None, None, None, None, datetime.datetime(2024, 1, 1, 0, 30)] * 3


@pytest.mark.parametrize("split", [7, 50_000, 1 << 25])
def test_every_part_of_a_file_gives_the_lines_that_end_in_it(tmp_path, split):
    if split == 7:
        data = "\n".join(["one", "", "three é", "a longer line", ""]).encode() + b"rest"
    else:
        data = "".join(f"{line}\n" for line in LINES).encode()
    (tmp_path / "log").write_bytes(data)
    with open(tmp_path / "log", "rb") as file:
        lines = [line for at in range(0, len(data), split) for line in lines_ending_in(file, at, min(at + split, len(data)))]
    assert lines == data.split(b"\n")[:-1]


def test_growing_files_are_collected_once(spark, tmp_path):
    files, out = tmp_path / "logs", str(tmp_path / "out")
    files.mkdir()
    data = "".join(f"{line}\n" for line in LINES).encode()
    collect_growing_logs(spark, str(files), out)
    assert collected_lines(spark, out).count() == 0
    in_character = data.index("漢".encode()) + 1
    for cut in (3, in_character, in_character, len(data) - 5, len(data)):
        (files / "a b.log").write_bytes(data[:cut])
        if cut > 3:
            (files / "deep").mkdir(exist_ok=True)
            (files / "deep" / "later.log").write_bytes(data[:cut // 2])
        collect_growing_logs(spark, str(files), out, split=50_000)  # each call goes on where the last one ended
        rows = [tuple(r) for r in collected_lines(spark, out).collect()]
        assert sorted(r[1:3] for r in rows if r[0] == "a b.log") == [
            (i + 1, line.decode()) for i, line in enumerate(data[:cut].split(b"\n")[:-1])]
    assert {r[1]: r[3] for r in rows if r[0] == "a b.log"} == {i + 1: b for i, b in enumerate(BUCKETS)}
    assert sum(r[0] == "deep/later.log" for r in rows) == data[:len(data) // 2].count(b"\n")
