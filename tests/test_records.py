"""JSON records without a schema, running balances and the ordered archive."""

import glob
import json
import os

import pandas as pd
import pytest
from pyspark.sql import functions as F
from quarry.sources import json_records as J
from quarry.streaming.balances import running_balances

RECORDS = ['{"a": 1, "b": {"x y": [1, 2.5], "z": null}, "c": [{"q": 1}, {"q": "s"}], "Name": "x", "d": 1}',
           '{"a": 1.5, "b": {"x y": [], "deep": {"er": true}}, "name": "y", "d": "t", "e": [], "n": [[1], [2]], "DOUBLE": 7}', ' {"a": 3, "g": 1e3}\n', "{}",
           '{"a": 1} x', '{"a": 1}{"a": 2}', '{"a": 1}, {"a": 2}', '{"a": 1}, null', "[1]", '{"a":', "null", "5", "", None]


def kind(values):
    values = [v for v in values if v is not None]
    kinds = {type(v) for v in values}
    if kinds == {list}:
        return f"array<{kind([x for v in values for x in v])}>"
    if kinds == {int, float}:
        return "double"
    return {int: "bigint", float: "double", bool: "boolean", dict: "struct"}.get(kinds.pop(), "string") if len(kinds) == 1 else "string"


def fields_of(records):
    found = {}

    def walk(prefix, record):
        for name, value in record.items():
            found.setdefault(prefix + name, []).append(value)
            if isinstance(value, dict):
                walk(f"{prefix}{name}.", value)

    valid = []
    for text in records:
        try:
            record = json.loads(text or "")
        except ValueError:
            continue
        if isinstance(record, dict):
            valid.append(record)
            walk("", record)
    present = {path: sum(v is not None for v in values) for path, values in found.items()}
    return {(path, kind(values), present[path], len(valid) - present[path]) for path, values in found.items()}


def test_fields_of_mixed_records(spark, tmp_path):
    rows = spark.createDataFrame([(i, r) for i, r in enumerate(RECORDS)], "i int, r string").withColumn("v", J.json_object("r"))
    assert [r["i"] for r in rows.where("v IS NOT NULL").collect()] == [0, 1, 2, 3]
    valid = rows.where("v IS NOT NULL")
    assert {tuple(r) for r in J.found_fields(valid, "v").collect()} == fields_of(RECORDS)
    assert J.found_fields(valid.limit(0), "v").count() == 0
    J.write_typed(valid.select("i", "v"), "v", str(tmp_path / "typed"))
    spark.conf.set("spark.sql.caseSensitive", "true")  # two names differ only by case
    typed = {r["i"]: r["v"].asDict(recursive=True) for r in spark.read.parquet(str(tmp_path / "typed")).collect()}
    spark.conf.set("spark.sql.caseSensitive", "false")
    assert typed[1]["a"] == 1.5 and typed[1]["b"]["deep"] == {"er": True} and typed[0]["d"] == "1" and typed[1]["n"] == [[1], [2]]
    assert typed[0]["Name"] == "x" and typed[1]["name"] == "y"


def test_balances_continue_over_batches_and_restarts(spark, tmp_path):
    """Rows arrive in three files, out of order; the job is stopped after the first and one batch is repeated."""
    rows = [(i, i % 3 if i % 2 else 0, i * 37 % 50, i % 4) for i in range(60)]
    write = lambda some: spark.createDataFrame(some, "id int, key int, at int, n bigint").coalesce(1).write.mode("append").parquet(str(tmp_path / "in"))
    write(rows[::3])
    stream = spark.readStream.schema("id int, key int, at int, n bigint").option("maxFilesPerTrigger", 1).parquet(str(tmp_path / "in"))
    opening = spark.createDataFrame([(0, 100), (7, 5)], "key int, balance bigint")
    run = lambda: {r["id"]: r["total"] for r in running_balances(stream, opening, "key", ["at", "id"], "n", str(tmp_path / "out"), str(tmp_path / "ckpt")).collect()}

    def expected(some):
        total = {0: 100}
        out = {}
        for i, key, at, n in sorted(some, key=lambda r: (r[2], r[0])):
            total[key] = total.get(key, 0) + n
            out[i] = total[key]
        return out

    assert run() == expected(rows[::3])
    write(rows[1::3])
    write(rows[2::3])
    for done in "0", ".0.crc":  # as if stopped before the batch was marked as done
        os.remove(tmp_path / "ckpt" / "commits" / done)
    assert run() == expected(rows) == run()
