"""Key changes and deletes against plain loops, and written tables as input of the next job."""

import os
from collections import defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from innkeep.plans import maintenance as M
from innkeep.plans.billing import booking_total_columns, booking_totals
from innkeep.plans.ingest import ingest
from innkeep.plans.loads import payroll_accrual
from innkeep.plans.payroll import salary_reset
from innkeep.schema import TABLES
from innkeep.sources.snapshots import SnapshotStore
from innkeep.sources.tables import SchemaMismatch, load


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def base(request, data_root):
    return os.path.join(data_root, request.param)


def _frame(base, name):
    return pq.read_table(os.path.join(base, f"{name}.parquet")).to_pandas()


def _trimmed(value):
    return value.rstrip(" ") if isinstance(value, str) else value


def _mappings(spark, t):
    """Invented new keys: a mark before every code, and higher room numbers in even hotels."""
    marked = lambda table, column: t[table].select(F.rtrim(column).alias("old")).distinct().withColumn("new", F.concat(F.lit("*"), "old"))
    rooms = t["room"].where("hotel_id % 2 = 0").select("hotel_id", F.col("room_no").alias("old"), (F.col("room_no") + 5000).alias("new")).distinct()
    return {"guest": marked("guest", "guest_id"), "offer": marked("discount", "offer_code"), "booking": marked("booking", "booking_code"), "room": rooms}


def test_key_changes_reach_every_reference(spark, base, tmp_path):
    t, store = load(spark, base), SnapshotStore(spark, root=str(tmp_path))
    mappings = _mappings(spark, t)
    new = {k: {(r.hotel_id if k == "room" else None, r.old): r.new for r in df.collect()} for k, df in mappings.items()}
    got = M.cascade_keys(t, mappings, M.STAY_CELLS, store).collect()
    cells, of_table, bare = set(), defaultdict(list), {"room": ["hotel_id", "room_no"], "guest": ["guest_id"], "discount": ["offer_code"]}
    for cell in M.STAY_CELLS:
        of_table[cell.table].append(cell)
    for table, found in of_table.items():
        frame = _frame(base, table)
        written = store.read(table).toPandas()
        assert len(written) == len(frame)
        for row in frame.to_dict("records"):
            for cell in found:
                value = _trimmed(row[cell.column])
                changed = new[cell.key].get((row["hotel_id"] if cell.within else None, value))
                if changed is not None:
                    key = "|".join(str(row[c]) for c in bare.get(table, ["seq"]))
                    cells.add((table, cell.column, key, str(value), str(changed)))
    assert {tuple(r) for r in got} == cells and len(got) == len(cells)

    totals = lambda tables: sorted((r.seq, r.total) for r in booking_total_columns(booking_totals(tables)).collect())
    after = t.with_tables(**{table: store.read(table) for table in of_table})
    assert totals(after) == totals(t)


def test_deletes_stop_at_references(spark, base, tmp_path):
    t, store = load(spark, base), SnapshotStore(spark, root=str(tmp_path))
    asked = {table: t[table].select(column) for table, column in M.DELETABLE.items()}
    asked["guest"] = asked["guest"].unionByName(spark.createDataFrame([("nobody",)], "guest_id string"))
    got = {(r.table_name, r.row_key): r.deleted for r in M.restrict_deletes(t, asked, store).collect()}
    expected = {}
    for table, column in M.DELETABLE.items():
        used = {_trimmed(v) for other, c in M.REFERENCES[table] for v in _frame(base, other)[c]}
        keys = [_trimmed(v) for v in _frame(base, table)[column]]
        expected |= {(table, str(k)): k not in used for k in keys}
        left = [_trimmed(r[column]) for r in store.read(table).collect()]
        assert sorted(left) == sorted(k for k in keys if k in used)
    assert got == expected


def test_written_tables_feed_the_next_job(spark, base, tmp_path):
    stores = [SnapshotStore(spark, root=str(tmp_path), run_id=name) for name in ("raw", "paid", "reset")]
    first = ingest(load(spark, base), stores[0]).collect()
    loaded = load(spark, stores[0].folder)
    contents = lambda: {name: sorted(map(str, loaded[name].collect())) for name in TABLES}
    before = contents()
    assert ingest(load(spark, base), stores[0]).collect() == first
    loaded = load(spark, stores[0].folder)
    assert contents() == before and all(len(before[r.table_name]) == r.rows_written for r in first)

    paid = {(r.employee_id, r.role): r.salary for r in payroll_accrual(loaded, stores[1]).collect()}
    staff = load(spark, stores[1].folder)["staff_role"]
    assert {(r.employee_id, r.role): r.salary for r in staff.collect()} == paid
    stores[2].write(salary_reset(staff), "staff_role")
    for r in load(spark, stores[2].folder)["staff_role"].collect():
        assert r.salary == (paid[r.employee_id, r.role] if r.role == "manager" else 0)


def test_every_file_of_a_table_is_checked(spark, tmp_path):
    good = spark.createDataFrame([("a", "x", 1)], "offer_code string, description string, percent smallint")
    path = str(tmp_path / "discount.parquet")
    good.repartition(3).write.parquet(path)
    good.write.mode("append").parquet(path)
    assert load(spark, str(tmp_path))["discount"].count() == 2
    good.drop("description").write.mode("append").parquet(path)
    with pytest.raises(SchemaMismatch):
        load(spark, str(tmp_path))["discount"]


def test_a_table_of_another_shape_is_refused(spark, tmp_path):
    spark.createDataFrame([("a", 1)], "offer_code string, percent int").write.parquet(str(tmp_path / "discount.parquet"))
    with pytest.raises(SchemaMismatch):
        load(spark, str(tmp_path))["discount"]


def test_key_changes_are_looked_up_once(spark, data_root, tmp_path):
    t = load(spark, os.path.join(data_root, "sf0.001"))
    report = M.cascade_employee_ids(t, M.prefix_swap_mapping(t["employee"]), SnapshotStore(spark, root=str(tmp_path)))
    assert not report.isEmpty()
    # The report is taken from rows in which the new keys stand already.
    assert "Join" not in report._jdf.queryExecution().optimizedPlan().toString()
