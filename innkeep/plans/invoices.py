"""Bills of admitted stays in detail: their lines, what changes did to them, and how parking was used."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from innkeep.functions.money import money
from innkeep.functions.text import code
from innkeep.operators.rows import materialise
from innkeep.plans.admission import AdmissionRun
from innkeep.plans.billing import accepted_stays, booking_totals, in_rooms, room_charges
from innkeep.plans.changes import ChangeRun
from innkeep.schema import MONEY
from innkeep.sources.snapshots import SnapshotStore
from innkeep.sources.tables import Tables, load


def accepted_tables(run: AdmissionRun) -> Tables:
    """The run's tables with only accepted bookings, parking and dining rows."""
    return run.t.with_tables(**{feed: run.accepted(feed) for feed in ("booking", "parking", "dining")})


def _line(name: str, item_seq: str, quantity: Column, unit_price: Column) -> list[Column]:
    price = unit_price.cast(MONEY)
    return [
        F.col("stay_seq"), F.col("stay_code").alias("booking_code"), F.lit(name).alias("line"), F.col(item_seq).alias("item_seq"),
        quantity.cast("int").alias("quantity"), price.alias("unit_price"), money(price * quantity.cast("int")).alias("amount"),
    ]


def invoice_lines(t: Tables) -> DataFrame:
    """One row per billed item of each stay: room nights, discount, parking spots and restaurant reservations.

    `t` holds accepted rows only.  The amounts of a stay add up to its total.
    """
    stays = room_charges(t, stays=in_rooms(accepted_stays(t), t)).withColumns({"stay_seq": F.col("seq"), "stay_code": F.col("booking_code")})
    # Every kind of line reads the stays, so they are priced once.
    stays = materialise(stays.select("code", "seq", "stay_seq", "stay_code", "nights", "nightly_rate", "applied_percent", "room_charge"))
    full_price = F.col("nightly_rate").cast(MONEY) * F.col("nights")
    of_stay = stays.select("code", "stay_seq", "stay_code", "nights")
    parking = t["parking"].select(code("booking_code").alias("code"), "seq", "daily_rate").join(of_stay, "code")
    dining = t["dining"].select(code("booking_code").alias("code"), "seq", "seats", "cover_price").join(of_stay, "code")
    lines = [
        stays.select(*_line("room", "seq", F.col("nights"), F.col("nightly_rate"))),
        stays.where("applied_percent != 0").select(*_line("discount", "seq", F.lit(1), F.col("room_charge") - full_price)),
        parking.select(*_line("parking", "seq", F.col("nights"), F.col("daily_rate"))),
        dining.select(*_line("dining", "seq", F.col("seats"), F.col("cover_price"))),
    ]
    return lines[0].unionByName(lines[1]).unionByName(lines[2]).unionByName(lines[3])


def changed_bills(run: ChangeRun) -> DataFrame:
    """Old and new total of each stay with an accepted change; writes the booking table with the new totals.

    The new total has the new dates and room, the same discount percent, and the same parking and dining rows.
    """
    accepted = accepted_tables(run.admission)
    changed = accepted.with_tables(booking=run.bookings())
    billed = booking_totals(changed, stays=accepted_stays(changed))
    billed = run.store.write(billed.select(*run.t["booking"].columns), "booking")
    moved = run.booking_changes().where("accepted").select(code("booking_code").alias("code")).distinct()
    # Only the stays that moved are priced a second time.
    before = {f: accepted[f].join(moved, code("booking_code") == moved["code"], "left_semi") for f in ("booking", "parking", "dining")}
    before = accepted.with_tables(**before)
    old = booking_totals(before, stays=accepted_stays(before)).select("seq", F.col("total").alias("old_total"))
    return billed.join(old, "seq").select(
        "seq", "booking_code", "old_total", F.col("total").alias("new_total"), money(F.col("total") - F.col("old_total")).alias("difference")
    )


def spot_utilisation(parking: DataFrame, bookings: DataFrame) -> DataFrame:
    """Occupied nights over spots in use, per hotel and month, from accepted parking rows and their stays."""
    stays = bookings.select(code("booking_code").alias("code"), F.explode(F.sequence("check_in", F.date_sub("check_out", 1))).alias("night"))
    held = parking.select("hotel_id", "spot", code("booking_code").alias("code")).join(stays, "code").select("hotel_id", "spot", "night").distinct()
    per_spot = held.groupBy("hotel_id", F.trunc("night", "month").alias("month"), "spot").agg(F.count(F.lit(1)).alias("nights"))
    found = per_spot.groupBy("hotel_id", "month").agg(F.sum("nights").alias("spot_nights"), F.count(F.lit(1)).alias("spots_in_use"))
    return found.withColumn("utilisation", F.col("spot_nights") / (F.col("spots_in_use") * F.day(F.last_day("month"))))


# -------------------------------------------------------------------- jobs

def stay_invoice_lines_job(spark: SparkSession, base: str, store: SnapshotStore | None = None) -> DataFrame:
    store = store or SnapshotStore(spark)
    return store.write(invoice_lines(accepted_tables(AdmissionRun(load(spark, base), store))), "stay_invoice_lines")


def changed_stay_bills_job(spark: SparkSession, base: str, store: SnapshotStore | None = None) -> DataFrame:
    return changed_bills(ChangeRun(load(spark, base), store or SnapshotStore(spark)))


def parking_spot_utilisation_job(spark: SparkSession, base: str, store: SnapshotStore | None = None) -> DataFrame:
    run = AdmissionRun(load(spark, base), store or SnapshotStore(spark))
    return spot_utilisation(run.accepted("parking"), run.accepted("booking"))
