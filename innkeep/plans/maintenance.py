"""Key maintenance: changes of keys that follow every reference, and deletes that references block.

Parquet tables have no referential actions, so these are explicit jobs that write
new snapshots of every table they touch.  All changes and deletes of a run are
judged on the tables as given, so none depends on another.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from innkeep.functions.text import code
from innkeep.operators.rows import materialise
from innkeep.plans.integrity import row_key
from innkeep.schema import CODE_COLUMNS
from innkeep.sources.snapshots import SnapshotStore
from innkeep.sources.tables import Tables


class Cell(NamedTuple):
    """A column that holds a key or refers to one; `within` names columns that are part of the key."""

    table: str
    column: str
    key: str
    within: tuple[str, ...] = ()


# Where each key occurs, the table that owns it first.
EMPLOYEE_CELLS = (
    Cell("employee", "employee_id", "employee"), Cell("staff_role", "employee_id", "employee"), Cell("staff_role", "manager_id", "employee"),
    Cell("reception_shift", "employee_id", "employee"), Cell("reception_shift", "substitute_id", "employee"),
    Cell("cleaning_shift", "employee_id", "employee"), Cell("cleaning_shift", "substitute_id", "employee"),
)
STAY_CELLS = (
    Cell("guest", "guest_id", "guest"), Cell("booking", "guest_id", "guest"),
    Cell("discount", "offer_code", "offer"), Cell("guest", "offer_code", "offer"),
    Cell("booking", "booking_code", "booking"), Cell("parking", "booking_code", "booking"), Cell("dining", "booking_code", "booking"),
    Cell("room", "room_no", "room", ("hotel_id",)), Cell("booking", "room_no", "room", ("hotel_id",)),
    Cell("cleaning_shift", "room_no", "room", ("hotel_id",)),
)


def _plain(column: str) -> Column:
    """A key value as it compares: codes without trailing blanks."""
    return code(column) if column in CODE_COLUMNS else F.col(column)


def _mapped(df: DataFrame, mapping: DataFrame, cell: Cell) -> DataFrame:
    """Adds `_new_<column>`: the new key where the cell holds an old one."""
    renamed = mapping.select(
        F.col("old").alias("_old"), F.col("new").alias(f"_new_{cell.column}"), *[F.col(c).alias(f"_within_{c}") for c in cell.within]
    )
    same = [_plain(cell.column) == F.col("_old"), *[F.col(c) == F.col(f"_within_{c}") for c in cell.within]]
    return df.join(renamed, reduce(Column.__and__, same), "left").drop("_old", *[f"_within_{c}" for c in cell.within])


def cascade_keys(t: Tables, mappings: Mapping[str, DataFrame], cells: Iterable[Cell], store: SnapshotStore) -> DataFrame:
    """Replaces old keys with new ones in every cell that holds them, all at once.

    `mappings` gives old and new keys by the name used in `cells`, along with the columns a
    cell names in `within`.  Old keys are distinct and new ones unused.  Writes a new snapshot
    of each table and returns one row per changed cell.  Feeds keep redelivered copies; the
    report names each request once.
    """
    mappings = {key: materialise(mapping) for key, mapping in mappings.items()}
    changes, of_table = [], {}
    for cell in cells:
        of_table.setdefault(cell.table, []).append(cell)
    for table, found in of_table.items():
        df = t[table]
        for cell in found:
            df = _mapped(df, mappings[cell.key], cell)
        df = materialise(df)  # the table and the report of each column are taken from it
        new = {cell.column: F.col(f"_new_{cell.column}") for cell in found}
        for column, value in new.items():
            report = df.where(value.isNotNull()).select(
                F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), row_key(table).alias("row_key"),
                _plain(column).cast("string").alias("old_value"), value.cast("string").alias("new_value"),
            )
            changes.append(report.distinct())
        store.write(df.select(*[F.coalesce(new[c], c).alias(c) if c in new else F.col(c) for c in t[table].columns]), table)
    return reduce(DataFrame.unionByName, changes)


def cascade_employee_ids(t: Tables, mapping: DataFrame, store: SnapshotStore) -> DataFrame:
    """Changes employee ids wherever staff appear; `mapping` has old_id and new_id."""
    return cascade_keys(t, {"employee": mapping.select(F.col("old_id").alias("old"), F.col("new_id").alias("new"))}, EMPLOYEE_CELLS, store)


def prefix_swap_mapping(employee: DataFrame, old_prefix: str = "B", new_prefix: str = "Z") -> DataFrame:
    """Old-to-new ids that swap a leading letter, keeping only new ids not yet in use."""
    ids = employee.select(code("employee_id").alias("old_id")).distinct()
    proposed = ids.where(F.col("old_id").startswith(old_prefix)).withColumn(
        "new_id", F.concat(F.lit(new_prefix), F.substring("old_id", len(old_prefix) + 1, 1 << 20))
    )
    return proposed.join(ids.select(F.col("old_id").alias("new_id")), "new_id", "left_anti")


def restrict_room_delete(t: Tables, requests: DataFrame, store: SnapshotStore) -> DataFrame:
    """Deletes requested rooms that no booking or cleaning row refers to.

    `requests` has columns hotel_id and room_no.  Returns one row per distinct
    requested room that exists, with `deleted`; writes the new room snapshot.
    """
    room_key = ["hotel_id", "room_no"]
    wanted = requests.select(*room_key).distinct().join(t["room"].select(*room_key), room_key, "left_semi")
    referenced = t["booking"].select(*room_key).unionByName(t["cleaning_shift"].select(*room_key))
    blocked = wanted.join(referenced, room_key, "left_semi").withColumn("deleted", F.lit(False))
    free = wanted.join(referenced, room_key, "left_anti").withColumn("deleted", F.lit(True))
    outcome = store.write(blocked.unionByName(free), "room_delete_outcome")
    removed = outcome.where(F.col("deleted")).select(*room_key)
    store.write(t["room"].join(removed, room_key, "left_anti").select(*t["room"].columns), "room")
    return outcome


# What blocks the deletion of a key: the columns that refer to it.
DELETABLE = {"guest": "guest_id", "discount": "offer_code", "promotion": "promo_date", "booking": "booking_code"}
REFERENCES = {
    "guest": [("booking", "guest_id")], "discount": [("guest", "offer_code")], "promotion": [("booking", "promo_date")],
    "booking": [("parking", "booking_code"), ("dining", "booking_code")],
}


def restrict_deletes(t: Tables, requests: Mapping[str, DataFrame], store: SnapshotStore) -> DataFrame:
    """Deletes the requested keys that no row refers to, valid or not.

    `requests` gives, for tables of DELETABLE, a DataFrame with the key column.  Returns one row
    per requested key that exists, with `deleted`, and writes the tables without the deleted
    rows.  All rows with one key go or stay together.
    """
    outcomes = []
    for table, asked in requests.items():
        column = DELETABLE[table]
        key = _plain(column).alias("key")
        there = asked.select(key).distinct().join(t[table].select(key), "key", "left_semi")
        used = reduce(DataFrame.unionByName, [t[other].select(_plain(c).alias("key")) for other, c in REFERENCES[table]])
        judged = there.join(used.distinct().withColumn("used", F.lit(True)), "key", "left").select("key", F.col("used").isNull().alias("deleted"))
        judged = store.write(judged, f"{table}_deletes")
        gone = judged.where("deleted").select(F.col("key").alias("_gone"))
        store.write(t[table].join(gone, _plain(column) == F.col("_gone"), "left_anti"), table)
        outcomes.append(judged.select(F.lit(table).alias("table_name"), F.col("key").cast("string").alias("row_key"), "deleted"))
    return reduce(DataFrame.unionByName, outcomes)
