"""Rows land once, whatever is delivered twice, late or again after a stop."""

import datetime

from quarry.streaming.landing import land_batch, land_stream

SCHEMA = "view_id long, event_time timestamp, url string"


def view(number, day):
    return number, datetime.datetime(2026, 3, day, 12), None if number % 3 == 0 else f"/p/{number}"


def test_copies_late_rows_and_restarts(spark, tmp_path):
    source, table, checkpoint = (str(tmp_path / name) for name in ("in", "table", "checkpoint"))

    def deliver(*views):
        spark.createDataFrame(views, SCHEMA).coalesce(1).write.mode("append").parquet(source)

    def land():
        stream = spark.readStream.schema(SCHEMA).option("maxFilesPerTrigger", 1).parquet(source)
        return sorted((r.view_id, r.day.day, r.url) for r in land_stream(stream, table, checkpoint, "view_id", "event_time").collect())

    deliver(view(1, 2), view(2, 2), view(2, 2))
    deliver(view(2, 2), view(3, 3))
    first = [(1, 2, "/p/1"), (2, 2, "/p/2"), (3, 3, None)]
    assert land() == first
    assert land() == first  # nothing new
    deliver(view(3, 3), view(4, 1))  # a copy, and a late view
    assert land() == [*first, (4, 1, "/p/4")]
    assert {p.name for p in (tmp_path / "table").iterdir() if "=" in p.name} == {f"day=2026-03-0{d}" for d in (1, 2, 3)}


def test_repeated_batch_replaces_its_rows(spark, tmp_path):
    table = str(tmp_path / "table")
    for number, rows in [(0, [view(1, 1)]), (1, [view(1, 1), view(2, 1)]), (1, [view(1, 1), view(2, 1)])]:
        land_batch(spark.createDataFrame(rows, SCHEMA), number, table, "view_id", "event_time")
    assert sorted(r.view_id for r in spark.read.parquet(table).collect()) == [1, 2]
