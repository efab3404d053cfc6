"""Sources and sinks: checked reads, newest-snapshot choice, period union and JSON round trips."""

from __future__ import annotations

import json
import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from cartograph.plans import storefront as sf
from cartograph.sources import records
from cartograph.sources import (MissingInputError, read_latest, read_records, read_table, union_transactions,
                                write_records)


def _tmp() -> str:
    return tempfile.mkdtemp(prefix="run-src-", dir="/tmp")


def test_missing_file_and_columns_are_named(spark):
    folder = _tmp()
    with pytest.raises(MissingInputError, match="missing input file"):
        read_table(spark, os.path.join(folder, "absent.parquet"))
    path = os.path.join(folder, "items.parquet")
    pq.write_table(pa.table({"item_id": ["1"], "price": ["5"]}), path)
    with pytest.raises(MissingInputError, match="category_l1, sale_status") as err:
        read_table(spark, path, ("item_id", "category_l1", "sale_status"))
    assert path in str(err.value)


def test_union_names_table_and_column(spark):
    a = spark.createDataFrame([(1, "x")], "customer_id long, item_id string")
    b = spark.createDataFrame([(1, "x", None)], "customer_id long, item_id string, updated_date timestamp_ntz")
    with pytest.raises(MissingInputError, match="archive_lines: missing required columns: updated_date"):
        union_transactions(("archive_lines", a), ("basket_lines", b))
    c = spark.createDataFrame([("7", "y", None)], "customer_id string, item_id string, updated_date timestamp_ntz")
    out = union_transactions(("basket_lines", b), ("other", c))
    assert dict(out.dtypes) == {"customer_id": "string", "item_id": "string", "updated_date": "timestamp_ntz"}
    assert out.count() == 2


def test_latest_snapshot_ignores_other_names(spark):
    folder = _tmp()
    for name, rows, mtime in [("transactions_1.parquet", 1, 10), ("transactions_2.parquet", 2, 20),
                              ("newer_export.parquet", 3, 30)]:
        path = os.path.join(folder, name)
        pq.write_table(pa.table({"x": list(range(rows))}), path)
        os.utime(path, (1_600_000_000 + mtime, 1_600_000_000 + mtime))
    assert read_latest(spark, folder, "transactions*.parquet").count() == 2
    with pytest.raises(MissingInputError, match="nothing_here"):
        read_latest(spark, folder, "nothing_here*.parquet")


def test_records_round_trip_both_layouts(spark):
    decomposed = "Ta\u0303 qu\u00ea\u0300n"  # decomposed Vietnamese made up for the test
    rows = [("1", decomposed, None, ["a", "b"]), ("2", "x" * 5000, 3.5, []), ("3", None, 0.0, None)]
    df = spark.createDataFrame(rows, "id string, name string, price double, tags array<string>")
    for layout in ("lines", "array"):
        path = os.path.join(_tmp(), "out")
        write_records(df.repartition(2), path, layout)
        back = read_records(spark, path, df.schema)
        assert sorted(map(tuple, back.collect()), key=repr) == sorted(map(tuple, df.collect()), key=repr)
        raw = "".join(open(os.path.join(path, f), encoding="utf-8").read() for f in os.listdir(path)
                      if not f.startswith(("_", ".")))
        assert '"price":null' in raw and decomposed in raw


def test_array_files_are_bounded(spark, monkeypatch):
    monkeypatch.setattr(records, "ARRAY_RECORDS", 10)
    df = spark.range(95).repartition(2)
    path = os.path.join(_tmp(), "out")
    write_records(df, path, "array")
    files = [open(os.path.join(path, f), encoding="utf-8").read() for f in os.listdir(path) if f.endswith(".txt")]
    sizes = [len(json.loads(text)) for text in files if text]
    assert max(sizes) == 10 and sum(sizes) == 95
    assert sorted(r.id for r in read_records(spark, path, df.schema).collect()) == list(range(95))


def test_pretty_printed_array_and_optional_files(spark):
    folder = _tmp()
    with open(os.path.join(folder, "p.json"), "w", encoding="utf-8") as fh:
        fh.write('[\n  {"item_id": "1", "purchase_count": 4},\n  {"item_id": "2", "purchase_count": null}\n]\n')
    got = read_records(spark, folder, sf.POPULARITY_SCHEMA).collect()
    assert sorted((r.item_id, r.purchase_count) for r in got) == [("1", 4), ("2", None)]
    empty = read_records(spark, os.path.join(folder, "absent"), sf.RULE_SCHEMA, optional=True)
    assert empty.count() == 0 and empty.schema == sf.RULE_SCHEMA
    with pytest.raises(MissingInputError):
        read_records(spark, os.path.join(folder, "absent"), sf.PRODUCT_SCHEMA)
