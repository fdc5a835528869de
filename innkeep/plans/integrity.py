"""Integrity rules as data-quality jobs: one violation row per broken rule and row.

Parquet tables cannot enforce NOT NULL, CHECK, keys or references, so each rule
is declared here as data and evaluated as a DataFrame plan.  A violation row is
(table_name, rule, detail, row_key): row_key is the seq for feed rows, and the
key columns joined by '|' for reference-table rows.  A redelivered request
yields one violation, not one per copy: copies are identical, so their violation
rows are identical too, and feed violations are de-duplicated.  That shuffles the
few violation rows instead of whole feeds; only the unique-key check reduces its
input to one row per seq, on the key columns alone, before counting.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from innkeep.functions.text import code, sitting_seconds
from innkeep.operators.rows import once_per_seq
from innkeep.schema import CODE_COLUMNS, FEEDS, ROLES, ROW_KEYS, SCHEMAS, SLOTS, TABLES
from innkeep.sources.snapshots import SnapshotStore
from innkeep.sources.tables import Tables, load

VIOLATION_COLUMNS = ["table_name", "rule", "detail", "row_key"]

# Required columns per table.  staff_role also needs manager_id unless the row is a manager's.
_ALL = object()
NOT_NULL: dict[str, object] = {
    "employee": _ALL,
    "room": _ALL,
    "promotion": _ALL,
    "staff_role": ["employee_id", "role", "first_name", "last_name", "salary", "hotel_id"],
    "discount": ["offer_code", "percent"],
    "guest": ["guest_id", "first_name", "last_name"],
    "booking": [c for c in SCHEMAS["booking"].fieldNames() if c != "promo_date"],
    "parking": ["seq", "requested_at", "hotel_id", "spot", "booking_code"],
    "dining": [c for c in SCHEMAS["dining"].fieldNames() if c != "cover_price"],
    "reception_shift": ["seq", "requested_at", "hotel_id", "day", "slot", "employee_id"],
    "cleaning_shift": [c for c in SCHEMAS["cleaning_shift"].fieldNames() if c != "substitute_id"],
}

# Unique keys: (table, key columns).  The detail is the columns joined by '+'.
# Codes compare without trailing blanks; sitting times compare as seconds.
UNIQUE: list[tuple[str, list[str]]] = [
    ("employee", ["employee_id"]),
    ("staff_role", ["employee_id", "role"]),
    ("discount", ["offer_code"]),
    ("guest", ["guest_id"]),
    ("guest", ["offer_code"]),
    ("room", ["hotel_id", "room_no"]),
    ("promotion", ["promo_date"]),
    ("booking", ["hotel_id", "check_in", "check_out", "room_no"]),
    ("booking", ["booking_code"]),
    ("parking", ["spot", "booking_code"]),
    ("dining", ["hotel_id", "day", "sitting_time", "table_no"]),
    ("reception_shift", ["hotel_id", "day", "slot"]),
    ("cleaning_shift", ["hotel_id", "day", "room_no"]),
]


def key_value(column: str) -> Column:
    """The comparable value of a key column."""
    if column in CODE_COLUMNS:
        return code(column)
    if column == "sitting_time":
        return sitting_seconds(column)
    return F.col(column)


def _between_open(c: str, lo, hi) -> Column:
    return (F.col(c) > lo) & (F.col(c) < hi)


def _row_checks() -> list[tuple[str, str, Column]]:
    """(table, detail, predicate that must hold); a NULL predicate passes."""
    rate = F.col("hourly_rate") >= 0
    return [
        ("discount", "percent", _between_open("percent", 0, 100)),
        ("promotion", "percent", _between_open("percent", 0, 100)),
        ("staff_role", "salary",
         F.when(F.col("role").isin("manager", "cleaner"), F.col("salary").between(0, 999999))),
        ("room", "room_no", F.col("room_no") > 0),
        ("room", "beds", F.col("beds") > 0),
        ("room", "nightly_rate", F.col("nightly_rate") >= 0),
        ("room", "deposit", F.col("deposit").between(0, 1000)),
        ("booking", "check_in<check_out", F.col("check_in") < F.col("check_out")),
        ("booking", "guests", F.col("guests") > 0),
        ("booking", "total", F.col("total") >= 0),
        ("parking", "spot", F.col("spot") > 0),
        ("parking", "daily_rate", F.col("daily_rate") >= 0),
        ("dining", "seats", F.col("seats") > 0),
        ("dining", "cover_price", F.col("cover_price") >= 0),
        ("reception_shift", "hourly_rate", rate),
        ("cleaning_shift", "hourly_rate", rate),
    ]


DOMAINS: list[tuple[str, str, tuple[str, ...]]] = [
    ("reception_shift", "slot", SLOTS),
    ("staff_role", "role", ROLES),
]

# Declared text widths; codes are measured without trailing blanks.
NAME_WIDTH = 30
WIDTHS: dict[str, int] = {
    "first_name": NAME_WIDTH, "last_name": NAME_WIDTH, "description": 100, "title": 50, "slot": 10,
    "employee_id": 16, "guest_id": 16, "manager_id": 16, "substitute_id": 16, "booking_code": 8, "offer_code": 5,
}
NAME_TABLES = ("employee", "staff_role", "guest")

# References: (child, detail, child columns, parent table, parent columns, parent role).
REFERENCES: list[tuple[str, str, list[str], str, list[str], str | None]] = [
    ("staff_role", "employee_id", ["employee_id"], "employee", ["employee_id"], None),
    ("staff_role", "manager_id", ["manager_id"], "staff_role", ["employee_id"], "manager"),
    ("guest", "offer_code", ["offer_code"], "discount", ["offer_code"], None),
    ("booking", "hotel_id+room_no", ["hotel_id", "room_no"], "room", ["hotel_id", "room_no"], None),
    ("booking", "promo_date", ["promo_date"], "promotion", ["promo_date"], None),
    ("booking", "guest_id", ["guest_id"], "guest", ["guest_id"], None),
    ("parking", "booking_code", ["booking_code"], "booking", ["booking_code"], None),
    ("dining", "booking_code", ["booking_code"], "booking", ["booking_code"], None),
    ("reception_shift", "employee_id", ["employee_id"], "staff_role", ["employee_id"],
     "receptionist"),
    ("reception_shift", "substitute_id", ["substitute_id"], "staff_role", ["employee_id"],
     "receptionist"),
    ("cleaning_shift", "hotel_id+room_no", ["hotel_id", "room_no"], "room", ["hotel_id", "room_no"], None),
    ("cleaning_shift", "employee_id", ["employee_id"], "staff_role", ["employee_id"], "cleaner"),
    ("cleaning_shift", "substitute_id", ["substitute_id"], "staff_role", ["employee_id"], "cleaner"),
]


def row_key(table: str) -> Column:
    if table in FEEDS:
        return F.col("seq").cast("string")
    return F.concat_ws("|", *[F.col(c).cast("string") for c in ROW_KEYS[table]])


def rows_of(t: Tables, table: str) -> DataFrame:
    """Rows as stored, redelivered copies included (see `_once_per_request`)."""
    return t[table]


def _once_per_request(violations: DataFrame, table: str, collapse: bool = True) -> DataFrame:
    """Feed violations keyed by seq: copies of one request collapse to one row.

    With `collapse` False the caller de-duplicates the union of all rules itself.
    """
    return violations.distinct() if collapse and table in FEEDS else violations


def _violations(df: DataFrame, table: str, rule: str, detail, cond: Column, collapse: bool = True) -> DataFrame:
    detail_col = detail if isinstance(detail, Column) else F.lit(detail)
    return _once_per_request(df.where(cond).select(
        F.lit(table).alias("table_name"), F.lit(rule).alias("rule"), detail_col.alias("detail"),
        row_key(table).alias("row_key"),
    ), table, collapse)


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _unpivot_flags(df: DataFrame, table: str, rule: str, flags: dict[str, Column],
                   collapse: bool = True) -> DataFrame:
    """One pass over a table: an array of failed details per row, exploded."""
    failed = F.filter(
        F.array(*[F.when(cond, F.lit(name)) for name, cond in flags.items()]), lambda x: x.isNotNull()
    )
    return _once_per_request(
        df.select(row_key(table).alias("row_key"), failed.alias("_failed"))
        .where(F.size("_failed") > 0)
        .select(F.lit(table).alias("table_name"), F.lit(rule).alias("rule"),
                F.explode("_failed").alias("detail"), "row_key"),
        table, collapse,
    )


def check_not_null(t: Tables, collapse: bool = True) -> DataFrame:
    parts = []
    for table in TABLES:
        spec = NOT_NULL[table]
        cols = SCHEMAS[table].fieldNames() if spec is _ALL else list(spec)
        flags = {c: F.col(c).isNull() for c in cols}
        if table == "staff_role":
            flags["manager_id"] = F.col("manager_id").isNull() & (F.col("role") != "manager")
        parts.append(_unpivot_flags(rows_of(t, table), table, "not_null", flags, collapse))
    return _union(parts)


def check_unique(t: Tables) -> DataFrame:
    parts = []
    for table, key_cols in UNIQUE:
        detail = "+".join(key_cols)
        names = [f"_k{i}" for i in range(len(key_cols))]
        rows = once_per_seq(t[table], key_cols) if table in FEEDS else t[table]
        keyed = rows.select("*", *[key_value(k).alias(n) for k, n in zip(key_cols, names)])
        complete = F.lit(True)
        for n in names:
            complete = complete & F.col(n).isNotNull()
        keyed = keyed.where(complete)
        clashing = keyed.groupBy(*names).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1).drop("_n")
        parts.append(_violations(keyed.join(clashing, names, "left_semi"), table, "unique", detail, F.lit(True)))
    return _union(parts)


def check_rows(t: Tables, collapse: bool = True) -> DataFrame:
    by_table: dict[str, dict[str, Column]] = {}
    for table, detail, pred in _row_checks():
        by_table.setdefault(table, {})[detail] = ~F.coalesce(pred, F.lit(True))
    return _union([
        _unpivot_flags(rows_of(t, table), table, "check", flags, collapse) for table, flags in by_table.items()
    ])


def check_domain(t: Tables, collapse: bool = True) -> DataFrame:
    return _union([
        _violations(rows_of(t, table), table, "domain", column,
                    F.col(column).isNotNull() & ~F.col(column).isin(*values), collapse)
        for table, column, values in DOMAINS
    ])


def _width_flags(table: str) -> dict[str, Column]:
    flags = {}
    for column in SCHEMAS[table].fieldNames():
        if column not in WIDTHS:
            continue
        if column in ("first_name", "last_name") and table not in NAME_TABLES:
            continue
        value = code(column) if column in CODE_COLUMNS else F.col(column)
        flags[column] = F.length(value) > WIDTHS[column]
    return flags


def check_type_bounds(t: Tables, collapse: bool = True) -> DataFrame:
    parts = []
    for table in TABLES:
        flags = _width_flags(table)
        if flags:
            parts.append(_unpivot_flags(rows_of(t, table), table, "length", flags, collapse))
    return _union(parts)


def check_foreign_keys(t: Tables, collapse: bool = True) -> DataFrame:
    parts = []
    for child, detail, child_cols, parent, parent_cols, parent_role in REFERENCES:
        names = [f"_r{i}" for i in range(len(child_cols))]

        def keyed(df: DataFrame, cols: list[str]) -> list[Column]:
            return [
                (code(c) if c in CODE_COLUMNS else F.col(c)).alias(n) for c, n in zip(cols, names)
            ]

        rows = rows_of(t, child).select("*", *keyed(t[child], child_cols))
        present = F.lit(True)
        for n in names:
            present = present & F.col(n).isNotNull()
        parents = t[parent] if parent_role is None else t[parent].where(F.col("role") == parent_role)
        parent_keys = parents.select(*keyed(parents, parent_cols)).distinct()
        orphans = rows.where(present).join(parent_keys, names, "left_anti")
        parts.append(_violations(orphans, child, "foreign_key", detail, F.lit(True), collapse))
    return _union(parts)


def integrity_violations(t: Tables) -> DataFrame:
    """Every rule at once; one de-duplication of the union serves all feed rules."""
    return _union([
        check_not_null(t, False), check_unique(t), check_rows(t, False), check_domain(t, False),
        check_type_bounds(t, False), check_foreign_keys(t, False),
    ]).distinct()


# -------------------------------------------------------------------- jobs

def check_not_null_job(spark: SparkSession, base: str) -> DataFrame:
    return check_not_null(load(spark, base))


def check_unique_job(spark: SparkSession, base: str) -> DataFrame:
    return check_unique(load(spark, base))


def check_rows_job(spark: SparkSession, base: str) -> DataFrame:
    return check_rows(load(spark, base))


def check_domain_job(spark: SparkSession, base: str) -> DataFrame:
    return check_domain(load(spark, base))


def check_type_bounds_job(spark: SparkSession, base: str) -> DataFrame:
    return check_type_bounds(load(spark, base))


def check_foreign_keys_job(spark: SparkSession, base: str) -> DataFrame:
    return check_foreign_keys(load(spark, base))


def integrity_audit_job(spark: SparkSession, base: str, store: SnapshotStore | None = None) -> DataFrame:
    """Evaluates every rule and writes the violation table; returns it as stored."""
    store = store or SnapshotStore(spark)
    return store.write(integrity_violations(load(spark, base)), "violations", partition_by=["table_name"])
