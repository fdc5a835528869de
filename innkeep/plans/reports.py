"""Guest and owner reports over priced stays.

All reports read the raw tables and price stays on the fly (see billing), so a
report is always consistent with the current rates.  Period reports count only
stays wholly inside the period: a stay that crosses a bound counts nowhere and
nothing is prorated.  Name-based reports compare names exactly as given, so
namesakes collapse into one row.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from innkeep.functions.days import utc_day
from innkeep.functions.money import from_cents, money
from innkeep.functions.text import code
from innkeep.operators.rows import materialise
from innkeep.plans.billing import (
    applied_discounts, booking_total_columns, booking_totals, priced_stays, room_charges,
)
from innkeep.schema import MONEY
from innkeep.sources.tables import Tables, load


def _date(value) -> Column:
    if isinstance(value, str):
        value = dt.date.fromisoformat(value)
    return F.lit(value)


def code_equals(column: str, value: str) -> Column:
    """Trimmed code equals `value`; the prefix test lets Parquet skip row groups."""
    trimmed = value.rstrip(" ")
    return F.col(column).startswith(trimmed) & (code(column) == F.lit(trimmed))


def within(lo, hi, *cols: str) -> Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).between(_date(lo), _date(hi))
    return cond


def same_month(a: str, b: str) -> Column:
    return F.trunc(F.col(a), "month") == F.trunc(F.col(b), "month")


# ------------------------------------------------------------- stay lookups

def matching_codes(t: Tables, wanted: Column) -> DataFrame:
    """Codes of the bookings that a lookup is after.  The scan takes the filter."""
    return t["booking"].where(wanted).select(code("booking_code").alias("_wanted")).distinct()


def only_matching(t: Tables, wanted: Column) -> Tables:
    """The three charge feeds reduced to the codes of the wanted bookings, before anything is priced.

    All requests of a code stay, because the first one decides what is billed.  The codes are
    written first: Spark then knows their size, and broadcasts them only if they are few.
    """
    codes = materialise(matching_codes(t, wanted))
    feeds = ("booking", "parking", "dining")
    return t.with_tables(**{f: t[f].join(codes, code("booking_code") == codes["_wanted"], "left_semi") for f in feeds})


def checkout_bill(t: Tables, hotel_id: int, room_no: int, check_in, check_out) -> DataFrame:
    wanted = (
        (F.col("hotel_id") == hotel_id) & (F.col("room_no") == room_no)
        & (F.col("check_in") == _date(check_in)) & (F.col("check_out") == _date(check_out))
    )
    return booking_totals(only_matching(t, wanted)).where(wanted).select("booking_code", "total")


def guest_history(t: Tables, guest_id: str) -> DataFrame:
    wanted = code_equals("guest_id", guest_id)
    totals = booking_total_columns(booking_totals(only_matching(t, wanted)).where(wanted))
    return totals.select("check_in", "check_out", "total", "hotel_id", "room_no", "booking_code").orderBy(
        "check_in", "booking_code"
    )


# ------------------------------------------------------------ owner reports

def staff_salaries(t: Tables) -> DataFrame:
    staff = t["staff_role"].where(F.col("role").isin("receptionist", "cleaner"))
    return staff.select("first_name", "last_name", "salary").distinct().orderBy("last_name")


def period_revenue(t: Tables, lo, hi) -> DataFrame:
    wanted = within(lo, hi, "check_in", "check_out")
    stays = booking_totals(only_matching(t, wanted)).where(wanted)
    return stays.agg(money(F.sum("total")).alias("revenue"))


def big_spenders(t: Tables, threshold=1000) -> DataFrame:
    spenders = (
        booking_total_columns(booking_totals(t))
        .where(F.col("total") > F.lit(threshold).cast(MONEY))
        .select(F.col("guest_id").alias("gid")).distinct()
    )
    guests = t["guest"].withColumn("gid", code("guest_id"))
    return guests.join(spenders, "gid", "left_semi").select("first_name", "last_name").distinct()


def period_guests(t: Tables, lo, hi) -> DataFrame:
    stays = priced_stays(t, ["guests"]).where(within(lo, hi, "check_in", "check_out"))
    return stays.agg(
        F.sum("guests").cast("bigint").alias("guests"), F.count(F.lit(1)).cast("bigint").alias("bookings")
    )


def _codes(df: DataFrame) -> DataFrame:
    return df.select(code("booking_code").alias("code")).distinct()


def parking_and_dining_guests(t: Tables) -> DataFrame:
    stays = (
        priced_stays(t, ["guest_id"])
        .join(_codes(t["parking"]), "code", "left_semi")
        .join(_codes(t["dining"]), "code", "left_semi")
        .withColumn("gid", code("guest_id"))
    )
    guests = t["guest"].select(code("guest_id").alias("gid"), "first_name", "last_name")
    return stays.join(guests, "gid", "inner").select("first_name", "last_name", "booking_code").orderBy(
        "last_name"
    )


def monthly_revenue_by_hotel(t: Tables) -> DataFrame:
    stays = booking_totals(t).where(same_month("check_in", "check_out"))
    return stays.groupBy("hotel_id", F.trunc("check_in", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("stays"), money(F.sum("total")).alias("revenue")
    )


def monthly_guests_by_hotel(t: Tables) -> DataFrame:
    stays = priced_stays(t, ["guests"]).where(same_month("check_in", "check_out"))
    return stays.groupBy("hotel_id", F.trunc("check_in", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("bookings"), F.sum("guests").cast("bigint").alias("guests")
    )


def revenue_boundary_stays(t: Tables) -> DataFrame:
    stays = booking_totals(t).where(~same_month("check_in", "check_out"))
    return stays.select("seq", "booking_code", "hotel_id", "check_in", "check_out", "total")


def guest_lifetime_spend(t: Tables) -> DataFrame:
    stays = booking_totals(t).withColumn("gid", code("guest_id"))
    return stays.groupBy(F.col("gid").alias("guest_id")).agg(
        F.count(F.lit(1)).alias("stays"),
        F.sum("nights").cast("bigint").alias("nights"),
        money(F.sum("total")).alias("spend"),
        F.min("check_in").alias("first_check_in"),
        F.max("check_out").alias("last_check_out"),
    )


def extras_uptake_by_hotel_month(t: Tables) -> DataFrame:
    parked = _codes(t["parking"]).withColumn("p", F.lit(1))
    dined = _codes(t["dining"]).withColumn("d", F.lit(1))
    stays = priced_stays(t, []).join(parked, "code", "left").join(dined, "code", "left")
    has_p, has_d = F.col("p").isNotNull(), F.col("d").isNotNull()
    return stays.groupBy("hotel_id", F.trunc("check_in", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("stays"),
        F.count(F.when(has_p, 1)).alias("with_parking"),
        F.count(F.when(has_d, 1)).alias("with_dining"),
        F.count(F.when(has_p & has_d, 1)).alias("with_both"),
    )


def promotion_usage(t: Tables) -> DataFrame:
    used = applied_discounts(t).where(F.col("promo_date").isNotNull())
    applied = F.col("source") == "promotion"
    per_day = used.groupBy("promo_date").agg(
        F.count(F.lit(1)).alias("claims"),
        F.count(F.when(applied, 1)).alias("applied"),
        F.count(F.when(~F.col("promo_in_stay"), 1)).alias("outside_stay"),
        F.sum(F.when(applied, F.col("saving"))).alias("saving"),
    )
    return (
        t["promotion"].select("promo_date").join(per_day, "promo_date", "left")
        .select(
            "promo_date",
            F.coalesce("claims", F.lit(0)).cast("bigint").alias("claims"),
            F.coalesce("applied", F.lit(0)).cast("bigint").alias("applied"),
            F.coalesce("outside_stay", F.lit(0)).cast("bigint").alias("outside_stay"),
            money(F.coalesce("saving", F.lit(0))).alias("saving"),
        )
    )


def discount_code_usage(t: Tables) -> DataFrame:
    holders = t["guest"].where(F.col("offer_code").isNotNull()).select(
        code("guest_id").alias("gid"), code("offer_code").alias("offer")
    )
    holder_counts = holders.groupBy("offer").agg(F.count(F.lit(1)).alias("holders"))
    offered = applied_discounts(t).where(F.col("source") == "offer").select(
        code("guest_id").alias("gid"), "saving"
    )
    per_code = offered.join(holders, "gid", "inner").groupBy("offer").agg(
        F.count(F.lit(1)).alias("stays"), F.sum("saving").alias("saving")
    )
    return (
        t["discount"].withColumn("offer", code("offer_code"))
        .join(holder_counts, "offer", "left")
        .join(per_code, "offer", "left")
        .select(
            "offer_code", "percent",
            F.coalesce("holders", F.lit(0)).cast("bigint").alias("holders"),
            F.coalesce("stays", F.lit(0)).cast("bigint").alias("stays"),
            money(F.coalesce("saving", F.lit(0))).alias("saving"),
        )
    )


def guest_namesakes(t: Tables) -> DataFrame:
    return (
        t["guest"].groupBy("first_name", "last_name")
        .agg(F.countDistinct(code("guest_id")).alias("ids"))
        .where(F.col("ids") >= 2)
    )


# ------------------------------------------------------ returning guests

def guest_stay_gaps(t: Tables) -> DataFrame:
    """Per guest id, each stay with the days since the guest's previous stay ended.

    Stays are ordered by check-in day, then arrival (seq).  `gap_days` is the
    check-in day minus the previous stay's check-out day: large gaps show lapsed
    guests, small ones regulars, and a negative gap means the two stays overlap.
    A guest's first stay has no previous stay.  Stays without a guest id belong
    to nobody's history and are left out.

    One guest (a travel agency) can hold a large share of all stays, so no window
    runs over a whole guest.  Stays are ordered within (guest, check-in day), and
    the step across days runs over one row per guest and day, which the calendar
    bounds.
    """
    stays = (
        priced_stays(t, ["guest_id"]).where(F.col("guest_id").isNotNull())
        .select(code("guest_id").alias("guest_id"), "seq", "booking_code", "hotel_id", "check_in", "check_out")
    )
    last_of_day = stays.groupBy("guest_id", "check_in").agg(F.max(F.struct("seq", "check_out")).alias("last"))
    across_days = Window.partitionBy("guest_id").orderBy("check_in")
    day_before = last_of_day.select(
        "guest_id", "check_in", F.lag("last.check_out").over(across_days).alias("day_before_out")
    )
    within_day = Window.partitionBy("guest_id", "check_in").orderBy("seq")
    ordered = (
        stays.withColumn("earlier_seq", F.lag("seq").over(within_day))
        .withColumn("earlier_out", F.lag("check_out").over(within_day))
        .join(day_before, ["guest_id", "check_in"], "inner")
    )
    previous_out = F.when(F.col("earlier_seq").isNotNull(), F.col("earlier_out")).otherwise(F.col("day_before_out"))
    return ordered.select(
        "guest_id", "seq", "booking_code", "hotel_id", "check_in", "check_out",
        previous_out.alias("previous_check_out"),
        F.datediff("check_in", previous_out).alias("gap_days"),
    )


def guest_cohort_retention(t: Tables, horizons: tuple[int, ...] = (90, 365)) -> DataFrame:
    """Per month of a guest's first check-in: how many guests came back, and how soon.

    A guest returns when a later stay checks in on a later day than the first
    one; a second room taken the same day is not a return.  For each horizon h,
    `returned_<h>d` counts the guests whose next check-in day is at most h days
    after the first.  Cohorts near the end of the data have had less time to
    return.  Stays without a guest id are left out.

    Work per guest is bounded by the calendar: stays are first reduced to
    distinct (guest, check-in day) rows, so even a guest holding a large share
    of all stays contributes at most one row per day to the join.
    """
    days = (
        priced_stays(t, ["guest_id"]).where(F.col("guest_id").isNotNull())
        .select(code("guest_id").alias("guest_id"), "check_in").distinct()
    )
    first = days.groupBy("guest_id").agg(F.min("check_in").alias("first_check_in"))
    later = (
        days.join(first, "guest_id", "inner").where(F.col("check_in") > F.col("first_check_in"))
        .groupBy("guest_id").agg(F.min("check_in").alias("next_check_in"))
    )
    guests = first.join(later, "guest_id", "left").withColumn(
        "wait", F.datediff("next_check_in", "first_check_in")
    )
    counts = [F.count(F.when(F.col("wait") <= h, 1)).alias(f"returned_{h}d") for h in horizons]
    return guests.groupBy(F.trunc("first_check_in", "month").alias("cohort_month")).agg(
        F.count(F.lit(1)).alias("guests"),
        F.count("next_check_in").alias("returned"),
        *counts,
    )


def booking_lead_time_by_hotel_month(t: Tables) -> DataFrame:
    """Days from request to check-in per hotel and check-in month, to staff ahead of arrivals.

    Lead is the check-in day minus the UTC day the first request for the stay
    was made; a request made after check-in has a negative lead.  The median
    and 90th percentile are exact, interpolated between neighbouring values.
    Spark keeps one count per distinct lead value for them, and leads are whole
    days bounded by the calendar, so a hotel-month of any size stays small.
    """
    stays = priced_stays(t, ["requested_at"]).withColumn(
        "lead_days", F.datediff("check_in", utc_day("requested_at"))
    )
    return stays.groupBy("hotel_id", F.trunc("check_in", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("bookings"),
        F.avg("lead_days").alias("mean_lead_days"),
        F.percentile("lead_days", 0.5).alias("median_lead_days"),
        F.percentile("lead_days", 0.9).alias("p90_lead_days"),
        F.count(F.when(F.col("lead_days") < 0, 1)).alias("requested_after_check_in"),
    )


# ---------------------------------------------------- revenue per room-night

def month_pieces(stays: DataFrame) -> DataFrame:
    """Each stay split at month starts: one row per month it has nights in.

    `nights_before` and `nights_through` count the stay's nights before the piece
    and up to its end, so a piece holds `nights_through - nights_before` nights.
    A stay of at most 60 nights touches at most three months.
    """
    months = F.sequence(
        F.trunc("check_in", "month"), F.trunc(F.date_sub("check_out", 1), "month"), F.expr("interval 1 month")
    )
    pieces = stays.withColumn("month", F.explode(months))
    return pieces.withColumns({
        "nights_before": F.datediff(F.greatest("check_in", "month"), "check_in"),
        "nights_through": F.datediff(F.least("check_out", F.add_months("month", 1)), "check_in"),
    })


def room_revenue_per_available_night(t: Tables) -> DataFrame:
    """Room revenue per available room-night (RevPAR) and occupancy, per hotel and month.

    A stay's room charge is spread over its nights and each month receives the
    share of the nights that fall in it.  Shares are whole cents: the first k
    nights of a stay carry floor(charge x k / nights) cents, so the shares of one
    stay add up to its charge exactly.  A hotel offers each of its rooms on every
    day of the month.  Requests are counted as made, before admission, so a
    double-booked room can push occupancy above 1.  Only hotel-months with at
    least one night sold are reported.
    """
    stays = room_charges(t, stays=priced_stays(t, ["guest_id", "promo_date"])).select(
        "hotel_id", "check_in", "check_out", "nights",
        (F.col("room_charge") * 100).cast("bigint").alias("charge_cents"),
    )
    pieces = month_pieces(stays)

    def upto(nights: str):
        return F.floor(F.col("charge_cents") * F.col(nights) / F.col("nights"))

    sold = pieces.groupBy("hotel_id", "month").agg(
        F.sum(F.col("nights_through") - F.col("nights_before")).cast("bigint").alias("nights_sold"),
        F.sum(upto("nights_through") - upto("nights_before")).cast("bigint").alias("revenue_cents"),
    )
    rooms = t["room"].groupBy("hotel_id").agg(F.count(F.lit(1)).alias("rooms"))
    available = F.col("rooms") * F.dayofmonth(F.last_day("month"))
    per_hotel = sold.join(rooms, "hotel_id", "inner").withColumn("available_nights", available.cast("bigint"))
    # Half-up rounding to cents, in integers.
    revpar_cents = F.floor(
        (F.col("revenue_cents") * 2 + F.col("available_nights")) / (F.col("available_nights") * 2)
    )
    return per_hotel.select(
        "hotel_id", "month", "rooms", "available_nights", "nights_sold",
        (F.col("nights_sold") / F.col("available_nights")).alias("occupancy"),
        from_cents(F.col("revenue_cents")).alias("room_revenue"),
        from_cents(revpar_cents).alias("revpar"),
    )


# -------------------------------------------------------------------- jobs
# The keyword arguments of the jobs below are sample parameters for a demo run.

def checkout_bill_job(spark: SparkSession, base: str, hotel_id: int = 1005, room_no: int = 209,
                      check_in="2023-01-03", check_out="2023-01-04") -> DataFrame:
    return checkout_bill(load(spark, base), hotel_id, room_no, check_in, check_out)


def guest_history_job(spark: SparkSession, base: str, guest_id: str = "09641966383") -> DataFrame:
    return guest_history(load(spark, base), guest_id)


def staff_salaries_job(spark: SparkSession, base: str) -> DataFrame:
    return staff_salaries(load(spark, base))


def period_revenue_job(spark: SparkSession, base: str, lo="2024-01-01", hi="2024-12-31") -> DataFrame:
    return period_revenue(load(spark, base), lo, hi)


def big_spenders_job(spark: SparkSession, base: str, threshold=1000) -> DataFrame:
    return big_spenders(load(spark, base), threshold)


def period_guests_job(spark: SparkSession, base: str, lo="2024-09-01", hi="2024-09-30") -> DataFrame:
    return period_guests(load(spark, base), lo, hi)


def parking_and_dining_guests_job(spark: SparkSession, base: str) -> DataFrame:
    return parking_and_dining_guests(load(spark, base))


def monthly_revenue_by_hotel_job(spark: SparkSession, base: str) -> DataFrame:
    return monthly_revenue_by_hotel(load(spark, base))


def monthly_guests_by_hotel_job(spark: SparkSession, base: str) -> DataFrame:
    return monthly_guests_by_hotel(load(spark, base))


def revenue_boundary_stays_job(spark: SparkSession, base: str) -> DataFrame:
    return revenue_boundary_stays(load(spark, base))


def guest_lifetime_spend_job(spark: SparkSession, base: str) -> DataFrame:
    return guest_lifetime_spend(load(spark, base))


def extras_uptake_by_hotel_month_job(spark: SparkSession, base: str) -> DataFrame:
    return extras_uptake_by_hotel_month(load(spark, base))


def promotion_usage_job(spark: SparkSession, base: str) -> DataFrame:
    return promotion_usage(load(spark, base))


def discount_code_usage_job(spark: SparkSession, base: str) -> DataFrame:
    return discount_code_usage(load(spark, base))


def guest_namesakes_job(spark: SparkSession, base: str) -> DataFrame:
    return guest_namesakes(load(spark, base))


def guest_stay_gaps_job(spark: SparkSession, base: str) -> DataFrame:
    return guest_stay_gaps(load(spark, base))


def room_revenue_per_available_night_job(spark: SparkSession, base: str) -> DataFrame:
    return room_revenue_per_available_night(load(spark, base))


def guest_cohort_retention_job(spark: SparkSession, base: str) -> DataFrame:
    return guest_cohort_retention(load(spark, base))


def booking_lead_time_by_hotel_month_job(spark: SparkSession, base: str) -> DataFrame:
    return booking_lead_time_by_hotel_month(load(spark, base))
