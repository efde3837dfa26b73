"""Merging the archive's files: same rows, whole views for readers, an ingest that resumes. Messages are made up for the test."""

import datetime as dt
import json
import tempfile

import pytest

from stockflow.schema import MESSAGE_SCHEMA
from stockflow.streaming import archive, compaction
from tests.compare import spark_rows

KINDS = ["STOCK_UPDATE", "ALLOCATED", " allocated", "a%b {x}", None]


def write_messages(spark, folder, offsets):
    rows = []
    for i in offsets:
        event = {"event_type": KINDS[i % 5], "event_ts": f"2026-03-0{1 + i % 3}T10:00:00Z" if i % 7 else "N/A", "sku_id": f"S{i % 4}", "qty": i % 3}
        rows.append(("t", 0, i, dt.datetime(2026, 3, 4), None, json.dumps(event).encode()))
    spark.createDataFrame(rows, MESSAGE_SCHEMA).repartition(2).write.mode("append").parquet(folder)


def ingest(spark, base):
    stream = spark.readStream.schema(MESSAGE_SCHEMA).option("maxFilesPerTrigger", 1).parquet(f"{base}/topic")
    archive.ingest_messages(stream, f"{base}/archive", f"{base}/checkpoint", availableNow=True).awaitTermination()


@pytest.fixture(scope="module")
def base(spark):
    base = tempfile.mkdtemp(prefix="compaction-")
    for part in range(6):
        write_messages(spark, f"{base}/topic", range(part * 40, part * 40 + 40))
    ingest(spark, base)
    return base


def test_merging_keeps_rows_readers_and_ingest_whole(spark, base):
    root = f"{base}/archive"
    rows = spark_rows(archive.read_archive(spark, root))
    reader = archive.read_archive(spark, root)  # has listed the small files and reads them after the swap
    assert len(rows) == 240

    found = compaction.compact_archive(spark, root).collect()
    assert {(r["event_date"], r["event_type"]) for r in found} == {(r[13], r[0]) for r in rows}
    assert sum(r["rows"] for r in found) == 240 and all(r["files_after"] == 1 for r in found)
    assert sum(r["files_before"] for r in found) > 2 * len(found)
    assert spark_rows(archive.read_archive(spark, root)) == spark_rows(reader) == rows
    assert spark_rows(archive.read_archive_range(spark, root, "2026-03-02", "2026-03-02")) == [r for r in rows if r[13] == dt.date(2026, 3, 2)]
    assert compaction.unused_files(spark, root).count() == sum(r["files_before"] for r in found if r["files_before"] > 1)

    log = archive.newest_log_entry(spark, root)
    again = compaction.compact_archive(spark, root).collect()
    assert archive.newest_log_entry(spark, root) == log
    assert all(r["files_before"] == r["files_after"] == 1 for r in again)

    write_messages(spark, f"{base}/topic", range(240, 300))
    ingest(spark, base)
    resumed = spark_rows(archive.read_archive(spark, root))
    assert len(resumed) == 300
    third = compaction.compact_archive(spark, root).collect()
    assert all(r["files_after"] == 1 for r in third) and spark_rows(archive.read_archive(spark, root)) == resumed


def test_a_batch_that_overtakes_the_swap_loses_no_row(spark, base, monkeypatch):
    root = f"{base}/archive"
    write_messages(spark, f"{base}/topic", range(300, 330))
    ingest(spark, base)
    write = compaction._write_merged

    def overtaken(*args):
        merged = write(*args)
        write_messages(spark, f"{base}/topic", range(330, 360))
        ingest(spark, base)
        return merged

    monkeypatch.setattr(compaction, "_write_merged", overtaken)
    compaction.merge_small_files(spark, root)
    assert archive.read_archive(spark, root).count() == 360


def file(name, size, folder="event_date=2026-03-01/event_type=A"):
    return {"path": f"s3://bucket/archive/{folder}/{name}", "size": size}


def test_only_files_that_can_become_fewer_are_merged():
    plan = lambda *files: [(len(m.paths), m.count) for m in compaction.plan_merges(list(files), 100)]
    assert plan(file("part-1", 40), file("part-2", 50), file("part-3", 300)) == [(2, 1)]
    assert plan(file("part-1", 90), file("part-2", 90)) == []
    assert plan(*[file(f"part-{i}", 30) for i in range(9)]) == [(9, 3)]
    assert plan(file("merged-1", 70), file("merged-2", 70), file("merged-3", 30)) == []
    assert plan(file("merged-1", 70), file("merged-2", 20)) == [(2, 1)]
    assert plan(file("merged-1", 70), file("part-2", 20)) == [(2, 1)]
    assert plan(file("part-1", 1), file("part-2", 1, "event_date=2026-03-02/event_type=A")) == []


def test_an_archive_without_a_whole_log_is_left_alone(spark, base):
    with pytest.raises(FileNotFoundError):
        compaction.merge_small_files(spark, f"{base}/nowhere")
