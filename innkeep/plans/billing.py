"""Stay pricing: room nights with the better of two discounts, parking and dining.

A stay is priced from the facts, never from the total the client typed in:

* room charge  = nightly rate x nights, less the larger of the claimed promotion's
  percent and the guest's personal offer percent (the two never stack);
* parking      = daily rate x nights of the whole stay, per parking row;
* dining       = cover price x seats, per table reservation;
* total        = the three added together.

Plan shape: the booking feed is reduced to one row per booking code (lowest seq)
by a partial aggregate keyed on the code, and the parking and dining feeds are
aggregated per code before they are joined, so the two code-keyed joins reuse the
same hash partitioning and never fan out.  Only then are rooms and guest offers
joined.  The promotion calendar holds at most one row per day, a bound that does
not grow with the data, so it is the only side that is always broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from innkeep.functions.money import discounted, discounted_float32, money
from innkeep.functions.text import code
from innkeep.operators.rows import lowest_seq_per, once_per_seq
from innkeep.schema import MONEY
from innkeep.sources.tables import Tables, load

BOOKING_COLUMNS = [
    "seq", "booking_code", "hotel_id", "room_no", "check_in", "check_out", "guests", "guest_id",
]


def first_requests(booking: DataFrame) -> DataFrame:
    """One row per booking code (trailing blanks ignored): the lowest-seq request."""
    return lowest_seq_per(booking, [code("booking_code")], ["code"])


def priced_stays(t: Tables, columns: list[str] | None = None) -> DataFrame:
    """Stays that can be priced: first request per code, dated forwards, in a known room.

    Columns: the booking row, `code` (booking code without trailing blanks),
    `nights`, `beds` and `nightly_rate` of the room.  With `columns`, only those
    booking columns are carried (the key, dates and room are always kept), so
    the scan and the per-code reduction read no more than the caller needs.
    """
    booking = t["booking"]
    if columns is not None:
        needed = ["seq", "booking_code", "hotel_id", "room_no", "check_in", "check_out"]
        booking = booking.select(*needed, *[c for c in columns if c not in needed])
    return in_rooms(first_requests(booking).where(F.col("check_out") > F.col("check_in")), t)


def in_rooms(stays: DataFrame, t: Tables) -> DataFrame:
    """Stays in known rooms, with `beds` and `nightly_rate` of the room and `nights`."""
    rooms = t["room"].select("hotel_id", "room_no", "beds", "nightly_rate")
    return stays.join(rooms, ["hotel_id", "room_no"], "inner").withColumn("nights", F.datediff("check_out", "check_in"))


def accepted_stays(t: Tables) -> DataFrame:
    """Accepted bookings with `code` and `offer_percent`, to be priced as they are: their codes differ and they are dated forwards.

    Only codes and guest ids are sorted by guest, not whole stays.
    """
    stays = t["booking"].withColumn("code", code("booking_code"))
    offers = stays.select("code", code("guest_id").alias("gid")).join(guest_offers(t), "gid").select("code", "offer_percent")
    return stays.join(offers, "code", "left")


def guest_offers(t: Tables) -> DataFrame:
    """Personal offer percent per guest id (trimmed), for guests holding a known code."""
    guests = (
        t["guest"].where(F.col("offer_code").isNotNull())
        .select(code("guest_id").alias("gid"), code("offer_code").alias("offer"))
    )
    codes = t["discount"].select(code("offer_code").alias("offer"), F.col("percent").alias("offer_percent"))
    return guests.join(codes, "offer", "inner").select("gid", F.col("offer_percent").cast("int"))


def promotions(t: Tables) -> DataFrame:
    # The calendar holds at most one row per day: its size is bounded by the
    # number of days covered, not by the data volume, so broadcasting is safe.
    return F.broadcast(
        t["promotion"].select("promo_date", F.col("percent").cast("int").alias("promo_percent"))
    )


def with_discounts(stays: DataFrame, t: Tables) -> DataFrame:
    """Adds promo_percent, offer_percent (unless it is there) and applied_percent (larger, 0 when none)."""
    if "offer_percent" not in stays.columns:
        stays = stays.withColumn("gid", code("guest_id")).join(guest_offers(t), "gid", "left")
    return (
        stays.join(promotions(t), "promo_date", "left")
        .withColumn(
            "applied_percent",
            F.coalesce(F.greatest("promo_percent", "offer_percent"), F.lit(0)).cast("int"),
        )
    )


def _room_charge_column(rounding: str):
    base = F.col("nightly_rate").cast(MONEY) * F.col("nights")
    if rounding == "exact":
        return discounted(base, F.col("applied_percent"))
    if rounding == "float32":
        return discounted_float32(base, F.col("applied_percent"))
    raise ValueError(f"unknown rounding {rounding!r}")


def room_charges(t: Tables, rounding: str = "exact", stays: DataFrame | None = None) -> DataFrame:
    """Priced stays with their discounts and `room_charge`."""
    stays = priced_stays(t) if stays is None else stays
    return with_discounts(stays, t).withColumn("room_charge", _room_charge_column(rounding))


def parking_per_code(parking: DataFrame) -> DataFrame:
    """Per booking code: parking rows with a rate (once per seq) and their rate sum."""
    return (
        once_per_seq(parking, ["booking_code", "daily_rate"]).where(F.col("daily_rate").isNotNull())
        .groupBy(code("booking_code").alias("code"))
        .agg(F.count(F.lit(1)).alias("spots"), F.sum(F.col("daily_rate").cast(MONEY)).alias("rate_sum"))
    )


def dining_per_code(dining: DataFrame) -> DataFrame:
    """Per booking code: priced reservations (once per seq) and their cover total."""
    return (
        once_per_seq(dining, ["booking_code", "cover_price", "seats"]).where(F.col("cover_price").isNotNull())
        .groupBy(code("booking_code").alias("code"))
        .agg(
            F.count(F.lit(1)).alias("meals"),
            F.sum(F.col("cover_price").cast(MONEY) * F.col("seats")).alias("dining_sum"),
        )
    )


def with_extras(stays: DataFrame, parking: DataFrame | None, dining: DataFrame | None) -> DataFrame:
    """Adds spots and parking_charge, and meals and dining_charge, by booking code.

    `nights` is needed for parking; it may be added after this join.
    """
    if parking is not None:
        stays = stays.join(parking_per_code(parking), "code", "left").withColumn(
            "spots", F.coalesce("spots", F.lit(0)).cast("bigint")
        )
    if dining is not None:
        stays = (
            stays.join(dining_per_code(dining), "code", "left")
            .withColumn("meals", F.coalesce("meals", F.lit(0)).cast("bigint"))
            .withColumn("dining_charge", money(F.coalesce(F.col("dining_sum"), F.lit(0))))
        )
    return stays


def parking_charge_column():
    return money(F.coalesce(F.col("rate_sum") * F.col("nights"), F.lit(0)))


def booking_totals(t: Tables, rounding: str = "exact", stays: DataFrame | None = None) -> DataFrame:
    """Amount due per priced stay, with the three charges and their total."""
    if stays is None:
        stays = first_requests(t["booking"]).where(F.col("check_out") > F.col("check_in"))
    # Code-keyed joins first: they share the partitioning of the per-code reduction.
    stays = with_extras(stays, t["parking"], t["dining"])
    stays = in_rooms(stays, t).withColumn("parking_charge", parking_charge_column())
    priced = room_charges(t, rounding, stays=stays)
    return priced.withColumn(
        "total", money(F.col("room_charge") + F.col("parking_charge") + F.col("dining_charge"))
    )


def booking_total_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "seq", "booking_code", "hotel_id", "room_no", "check_in", "check_out", "guests",
        code("guest_id").alias("guest_id"), "room_charge", "parking_charge", "dining_charge", "total",
    )


def applied_discounts(t: Tables) -> DataFrame:
    """Per stay: both candidate discounts, the one used, and the money it took off."""
    priced = room_charges(t)
    promo, offer = F.col("promo_percent"), F.col("offer_percent")
    source = (
        F.when(offer.isNotNull() & (promo.isNull() | (offer > promo)), F.lit("offer"))
        .when(promo.isNotNull(), F.lit("promotion"))
        .otherwise(F.lit("none"))
    )
    in_stay = F.when(
        F.col("promo_date").isNotNull(),
        F.col("promo_date").between(F.col("check_in"), F.col("check_out")),
    )
    base = money(F.col("nightly_rate").cast(MONEY) * F.col("nights"))
    return priced.select(
        "seq", "code", "guest_id", "promo_date", "check_in", "check_out", "booking_code",
        promo.cast("int").alias("promo_percent"), offer.cast("int").alias("offer_percent"),
        source.alias("source"), in_stay.alias("promo_in_stay"),
        money(base - F.col("room_charge")).alias("saving"), "room_charge",
    )


# ---------------------------------------------------------------- jobs

def room_charge_job(spark: SparkSession, base: str) -> DataFrame:
    return room_charges(load(spark, base)).select(
        "seq", "booking_code", "nights", "applied_percent", "room_charge"
    )


def room_charge_float32_job(spark: SparkSession, base: str) -> DataFrame:
    return room_charges(load(spark, base), rounding="float32").select(
        "seq", "booking_code", "nights", "applied_percent", "room_charge"
    )


def parking_charge_job(spark: SparkSession, base: str) -> DataFrame:
    t = load(spark, base)
    stays = with_extras(priced_stays(t), t["parking"], None)
    return stays.select("seq", "booking_code", "spots", parking_charge_column().alias("parking_charge"))


def dining_charge_job(spark: SparkSession, base: str) -> DataFrame:
    t = load(spark, base)
    stays = with_extras(priced_stays(t), None, t["dining"])
    return stays.select("seq", "booking_code", "meals", "dining_charge")


def booking_total_job(spark: SparkSession, base: str) -> DataFrame:
    return booking_total_columns(booking_totals(load(spark, base)))


def applied_discount_job(spark: SparkSession, base: str) -> DataFrame:
    return applied_discounts(load(spark, base)).select(
        "seq", "promo_percent", "offer_percent", "source", "promo_in_stay", "saving"
    )
