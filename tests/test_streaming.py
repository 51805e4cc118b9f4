"""Streaming jobs: the stream must end where the batch computation does, across restarts."""

import os
import time

import pyarrow.parquet as pq
import pytest
from shopledger.streaming import changelog


def _opening(row):
    """Whether a key belongs to the ledger's second half."""
    return int(row[0] if row[1] is None else row[1].removeprefix("rct-")) >= 250


def _split_folder(src, dst, parts):
    """A copy of ``src`` whose sale_requests are cut into ``parts`` files by seq, written oldest first."""
    os.makedirs(dst)
    for name in os.listdir(src):
        if name != "sale_requests.parquet":
            os.symlink(os.path.join(src, name), os.path.join(dst, name))
    table = pq.read_table(os.path.join(src, "sale_requests.parquet")).sort_by("seq")
    os.makedirs(os.path.join(dst, "sale_requests.parquet"))
    step = -(-table.num_rows // parts)
    paths = []
    for i in range(parts):
        path = os.path.join(dst, "sale_requests.parquet", f"part-{i:03d}.parquet")
        paths.append((path, table.slice(i * step, step)))
    return paths


def _write(path, table, stamp):
    pq.write_table(table, path)
    os.utime(path, (stamp, stamp))


def test_changelog_is_read_from_its_last_snapshot(spark, tmp_path):
    write = changelog.changelog_writer(str(tmp_path / "log"), ["k"], compact_every=3)
    for i in range(8):
        write(spark.createDataFrame([(i % 4, i), (9, -i)], "k int, v int"), i)
    write(spark.createDataFrame([(3, 7), (9, -7)], "k int, v int"), 7)  # a replayed micro-batch
    got = changelog.latest(spark, str(tmp_path / "log"), ["k"])
    assert sorted(map(tuple, got.collect())) == [(0, 4), (1, 5), (2, 6), (3, 7), (9, -7)]
    read = {part.rpartition("/batch_id=")[2].partition("/")[0] for part in got.inputFiles()}
    assert read == {"5", "6", "7"}  # the snapshot after the sixth one, and two since
