"""Staff pay and workload.

Receptionists earn six paid hours per reception shift they hold; cleaners earn one
paid hour per room they clean.  Only the holder is paid: substitutes are stored
and never read.  Balances are the stored salary plus pay accrued from shift rows;
the month-end reset zeroes receptionist and cleaner balances and leaves managers.
Shift feeds are read once per seq and ids compare without trailing blanks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from innkeep.functions.money import money
from innkeep.functions.text import code, loose_name
from innkeep.operators.rows import once_per_seq
from innkeep.plans.billing import priced_stays
from innkeep.plans.reports import month_pieces, code_equals, within
from innkeep.schema import CLEANING_CAP, MONEY, SHIFT_HOURS
from innkeep.sources.snapshots import SnapshotStore
from innkeep.sources.tables import Tables, load

# Paid hours per row of each shift feed, and the role that holds its shifts.
PAID_HOURS = {"reception_shift": SHIFT_HOURS, "cleaning_shift": 1}
ROLE_OF_FEED = {"reception_shift": "receptionist", "cleaning_shift": "cleaner"}
FEED_OF_ROLE = {v: k for k, v in ROLE_OF_FEED.items()}


def paid_shifts(shifts: DataFrame, feed: str) -> DataFrame:
    """Shift rows once per seq that carry a rate: holder id (`eid`), day and pay."""
    rows = once_per_seq(shifts, ["employee_id", "day", "hotel_id", "hourly_rate"])
    return rows.where(F.col("hourly_rate").isNotNull()).select(
        code("employee_id").alias("eid"), "day", "hotel_id",
        (F.col("hourly_rate").cast(MONEY) * F.lit(PAID_HOURS[feed])).alias("pay"),
    )


def pay_per_holder(shifts: DataFrame, feed: str) -> DataFrame:
    return paid_shifts(shifts, feed).groupBy("eid").agg(
        F.count(F.lit(1)).alias("n"), F.sum("pay").alias("earned")
    )


def balances(staff: DataFrame, shifts: DataFrame, feed: str) -> DataFrame:
    """One row per staff_role row of the feed's role: rows paid and the new balance."""
    role = ROLE_OF_FEED[feed]
    return (
        staff.where(F.col("role") == role).withColumn("eid", code("employee_id"))
        .join(pay_per_holder(shifts, feed), "eid", "left")
        .select(
            "employee_id", "role", "manager_id", "hotel_id",
            F.coalesce("n", F.lit(0)).cast("bigint").alias("count"),
            money(F.col("salary") + F.coalesce("earned", F.lit(0))).alias("salary"),
        )
    )


def reception_pay(t: Tables) -> DataFrame:
    return balances(t["staff_role"], t["reception_shift"], "reception_shift")


def cleaning_pay(t: Tables) -> DataFrame:
    return balances(t["staff_role"], t["cleaning_shift"], "cleaning_shift")


def monthly_payroll(t: Tables) -> DataFrame:
    parts = []
    for feed, role in ROLE_OF_FEED.items():
        per_month = paid_shifts(t[feed], feed).groupBy("eid", F.trunc("day", "month").alias("month")).agg(
            F.count(F.lit(1)).alias("shifts"), F.sum("pay").alias("pay")
        )
        staff = t["staff_role"].where(F.col("role") == role).select(
            "employee_id", "role", code("employee_id").alias("eid")
        )
        parts.append(staff.join(per_month, "eid", "inner").select(
            "employee_id", "role", "month", F.col("shifts").cast("bigint"), money(F.col("pay")).alias("pay")
        ))
    return parts[0].unionByName(parts[1])


def receptionist_monthly_shifts(t: Tables) -> DataFrame:
    rows = once_per_seq(t["reception_shift"], ["employee_id", "day", "slot"])
    return rows.groupBy(code("employee_id").alias("employee_id"), F.trunc("day", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("shifts"),
        (F.count(F.lit(1)) * SHIFT_HOURS).cast("bigint").alias("hours"),
        F.count(F.when(F.col("slot") == "night", 1)).alias("night_shifts"),
    )


def cleaner_daily_workload(t: Tables, cap: int = CLEANING_CAP) -> DataFrame:
    rows = once_per_seq(t["cleaning_shift"], ["employee_id", "day", "hotel_id"])
    return (
        rows.groupBy(code("employee_id").alias("employee_id"), "day")
        .agg(F.count(F.lit(1)).alias("rooms"), F.countDistinct("hotel_id").alias("hotels"))
        .withColumn("over_cap", F.col("rooms") > cap)
    )


def cleaning_overload(t: Tables, cap: int = CLEANING_CAP) -> DataFrame:
    rows = once_per_seq(t["cleaning_shift"], ["employee_id", "day"])
    return (
        rows.groupBy(code("employee_id").alias("employee_id"), "day")
        .agg(F.count(F.lit(1)).alias("rooms"))
        .where(F.col("rooms") > cap)
    )


def reception_double_shifts(t: Tables) -> DataFrame:
    rows = once_per_seq(t["reception_shift"], ["employee_id", "day", "slot"])
    return (
        rows.groupBy(code("employee_id").alias("employee_id"), "day")
        .agg(F.countDistinct("slot").alias("slots"), F.count(F.lit(1)).alias("shifts"))
        .where(F.col("slots") >= 2)
    )


def substitute_coverage(t: Tables) -> DataFrame:
    """Shifts whose holder holds a clashing shift the same day, and whether cover was named.

    A reception shift clashes with any other shift of its holder that day: a
    second front-desk slot, or a room to clean.  A cleaning shift clashes with a
    reception shift of its holder that day; several rooms in a day are ordinary
    cleaning work (see cleaning_overload for too many).  Days count across
    hotels.  `has_substitute` tells whether the shift names a substitute, who
    could take it over.  Requests are read once per seq; rows without a holder
    are no one's clash and are left out.

    Per holder and day the shifts are counted with a partial aggregate, then the
    flagged days are joined back to their rows, so a holder with many shifts is
    spread over days and never lands whole in one task.
    """
    columns = ["hotel_id", "day", "employee_id", "substitute_id"]
    parts = [
        once_per_seq(t[feed], columns).select(F.lit(feed).alias("feed"), "seq", *columns)
        for feed in ("reception_shift", "cleaning_shift")
    ]
    rows = (
        parts[0].unionByName(parts[1]).where(F.col("employee_id").isNotNull())
        .withColumn("employee_id", code("employee_id"))
    )
    at_desk = F.col("feed") == "reception_shift"
    per_day = rows.groupBy("employee_id", "day").agg(
        F.count(F.when(at_desk, 1)).alias("reception_shifts"),
        F.count(F.when(~at_desk, 1)).alias("cleaning_shifts"),
    ).where(
        (F.col("reception_shifts") >= 2) | ((F.col("reception_shifts") >= 1) & (F.col("cleaning_shifts") >= 1))
    )
    named = F.col("substitute_id").isNotNull() & (F.length(code("substitute_id")) > 0)
    return rows.join(per_day, ["employee_id", "day"], "inner").select(
        "feed", "seq", "hotel_id", "day", "employee_id", "substitute_id",
        "reception_shifts", "cleaning_shifts", named.alias("has_substitute"),
    )


def staff_hours_by_hotel_month(t: Tables) -> DataFrame:
    """Shift hours per hotel, month and role, set against the room-nights sold there.

    Reception shifts count six hours and a cleaned room one hour, for the
    holder named on the request (requests read once per seq).  `holders` is the
    number of distinct people.  Room-nights sold spread each stay over the
    months its nights fall in, as in room_revenue_per_available_night; a
    hotel-month with shifts and no nights sold has no ratio.
    """
    parts = []
    for feed, role in ROLE_OF_FEED.items():
        rows = once_per_seq(t[feed], ["hotel_id", "day", "employee_id"])
        parts.append(rows.groupBy("hotel_id", F.trunc("day", "month").alias("month")).agg(
            F.lit(role).alias("role"),
            F.count(F.lit(1)).alias("shifts"),
            (F.count(F.lit(1)) * PAID_HOURS[feed]).cast("bigint").alias("hours"),
            F.countDistinct(code("employee_id")).alias("holders"),
        ))
    hours = parts[0].unionByName(parts[1])
    stays = priced_stays(t, []).select("hotel_id", "check_in", "check_out")
    sold = month_pieces(stays).groupBy("hotel_id", "month").agg(
        F.sum(F.col("nights_through") - F.col("nights_before")).cast("bigint").alias("nights_sold")
    )
    return hours.join(sold, ["hotel_id", "month"], "left").select(
        "hotel_id", "month", "role", "shifts", "hours", "holders", "nights_sold",
        (F.col("hours") / F.col("nights_sold")).alias("hours_per_night_sold"),
    )


def receptionist_shifts(t: Tables, employee_id: str, lo, hi) -> DataFrame:
    rows = t["reception_shift"].where(code_equals("employee_id", employee_id) & within(lo, hi, "day"))
    return once_per_seq(rows).select("seq", "hotel_id", "day", "slot")


def rooms_cleaned_per_day(t: Tables, employee_id: str, lo, hi) -> DataFrame:
    rows = t["cleaning_shift"].where(code_equals("employee_id", employee_id) & within(lo, hi, "day"))
    return once_per_seq(rows).groupBy("day").agg(F.count(F.lit(1)).alias("rooms_cleaned"))


def manager_team_payroll(t: Tables) -> DataFrame:
    team = reception_pay(t).unionByName(cleaning_pay(t)).where(F.col("manager_id").isNotNull())
    per_manager = team.groupBy(code("manager_id").alias("mid")).agg(
        F.count(F.lit(1)).alias("team"), F.sum("salary").alias("team_salary")
    )
    managers = t["staff_role"].where(F.col("role") == "manager").withColumn("mid", code("employee_id"))
    return managers.join(per_manager, "mid", "left").select(
        "employee_id", "hotel_id",
        F.coalesce("team", F.lit(0)).cast("bigint").alias("team"),
        money(F.coalesce("team_salary", F.lit(0))).alias("team_salary"),
        F.col("salary").alias("manager_salary"),
    )


def role_name_drift(t: Tables) -> DataFrame:
    """Role rows whose names differ from the employee register's, and whether only case or blanks differ."""
    register = t["employee"].select(
        code("employee_id").alias("eid"), F.col("first_name").alias("register_first"),
        F.col("last_name").alias("register_last"),
    )
    roles = t["staff_role"].select(
        "employee_id", "role", code("employee_id").alias("eid"),
        F.col("first_name").alias("role_first"), F.col("last_name").alias("role_last"),
    )
    same = (loose_name("role_first") == loose_name("register_first")) & (
        loose_name("role_last") == loose_name("register_last")
    )
    return (
        roles.join(register, "eid", "inner")
        .where((F.col("role_first") != F.col("register_first")) | (F.col("role_last") != F.col("register_last")))
        .select("employee_id", "role", "register_first", "register_last", "role_first", "role_last",
                same.alias("same_ignoring_case_and_blanks"))
    )


def salary_reset(staff: DataFrame) -> DataFrame:
    """Receptionist and cleaner balances become 0.00; every other row is unchanged."""
    reset = F.col("role").isin("receptionist", "cleaner")
    return staff.withColumn(
        "salary", F.when(reset, F.lit(0).cast("decimal(8,2)")).otherwise(F.col("salary"))
    ).select(*staff.columns)


# -------------------------------------------------------------------- jobs

def reception_pay_job(spark: SparkSession, base: str) -> DataFrame:
    return reception_pay(load(spark, base)).select("employee_id", F.col("count").alias("shifts"), "salary")


def cleaning_pay_job(spark: SparkSession, base: str) -> DataFrame:
    return cleaning_pay(load(spark, base)).select("employee_id", F.col("count").alias("rooms"), "salary")


def monthly_payroll_job(spark: SparkSession, base: str) -> DataFrame:
    return monthly_payroll(load(spark, base))


def receptionist_monthly_shifts_job(spark: SparkSession, base: str) -> DataFrame:
    return receptionist_monthly_shifts(load(spark, base))


def cleaner_daily_workload_job(spark: SparkSession, base: str) -> DataFrame:
    return cleaner_daily_workload(load(spark, base))


def cleaning_overload_job(spark: SparkSession, base: str, cap: int = CLEANING_CAP) -> DataFrame:
    return cleaning_overload(load(spark, base), cap)


def reception_double_shifts_job(spark: SparkSession, base: str) -> DataFrame:
    return reception_double_shifts(load(spark, base))


# The keyword arguments below are sample parameters for a demo run.
def receptionist_shifts_job(spark: SparkSession, base: str, employee_id: str = "GSGVWY74C52T832K",
                            lo="2024-01-01", hi="2024-12-31") -> DataFrame:
    return receptionist_shifts(load(spark, base), employee_id, lo, hi)


def rooms_cleaned_per_day_job(spark: SparkSession, base: str, employee_id: str = "CLDMIJ87B04P985I",
                              lo="2024-01-01", hi="2024-03-31") -> DataFrame:
    return rooms_cleaned_per_day(load(spark, base), employee_id, lo, hi)


def manager_team_payroll_job(spark: SparkSession, base: str) -> DataFrame:
    return manager_team_payroll(load(spark, base))


def role_name_drift_job(spark: SparkSession, base: str) -> DataFrame:
    return role_name_drift(load(spark, base))


def month_end_salary_reset_job(spark: SparkSession, base: str, store: SnapshotStore | None = None) -> DataFrame:
    """Writes the reset staff_role as a new snapshot and returns it as stored."""
    store = store or SnapshotStore(spark)
    return store.write(salary_reset(load(spark, base)["staff_role"]), "staff_role")


def substitute_coverage_job(spark: SparkSession, base: str) -> DataFrame:
    return substitute_coverage(load(spark, base))


def staff_hours_by_hotel_month_job(spark: SparkSession, base: str) -> DataFrame:
    return staff_hours_by_hotel_month(load(spark, base))
