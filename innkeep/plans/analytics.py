"""Estimates and models: distinct guests, stay-length quantiles, rate cards, occupancy.

All of them are single grouped aggregates with a partial (map-side) step, so a
hotel or month holding a large share of the rows never lands whole in one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from innkeep.functions.days import utc_day
from innkeep.functions.text import code
from innkeep.plans.admission import AdmissionRun
from innkeep.plans.billing import priced_stays
from innkeep.sources.snapshots import SnapshotStore
from innkeep.sources.tables import Tables, load


def approx_distinct_guests(t: Tables) -> DataFrame:
    """Distinct guests per hotel and check-in month, counted exactly for every group.

    Guests are made distinct before the shuffle, so a month with one busy guest stays small.
    """
    rows = t["booking"].select("hotel_id", F.trunc("check_in", "month").alias("month"), code("guest_id").alias("gid"))
    counted = rows.distinct().groupBy("hotel_id", "month").agg(F.count("gid").cast("double").alias("guests_estimate"))
    return counted.select("hotel_id", "month", "guests_estimate")


# Rank accuracy of the quantile summary: rank error at most n / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


def stay_length_quantiles(t: Tables) -> DataFrame:
    stays = priced_stays(t)
    return stays.groupBy("hotel_id").agg(
        F.count(F.lit(1)).alias("stays"),
        F.percentile_approx("nights", [0.5, 0.9], QUANTILE_ACCURACY).alias("q"),
    ).select(
        "hotel_id", "stays", F.col("q")[0].cast("int").alias("median_nights"),
        F.col("q")[1].cast("int").alias("p90_nights"),
    )


def nightly_rate_fit(t: Tables) -> DataFrame:
    """Least squares of nightly rate on beds per hotel, with the fit's RMSE."""
    rooms = t["room"].where(F.col("beds") > 0).select(
        "hotel_id", F.col("beds").cast("double").alias("x"), F.col("nightly_rate").cast("double").alias("y")
    )
    stats = rooms.groupBy("hotel_id").agg(
        F.count(F.lit(1)).alias("rooms"), F.avg("x").alias("mx"), F.avg("y").alias("my"),
        F.var_pop("x").alias("vx"), F.var_pop("y").alias("vy"), F.covar_pop("x", "y").alias("cxy"),
    )
    sloped = F.col("vx") > 0
    per_bed = F.when(sloped, F.col("cxy") / F.col("vx"))
    mse = F.when(sloped, F.col("vy") - F.col("cxy") * F.col("cxy") / F.col("vx")).otherwise(F.col("vy"))
    return stats.select(
        "hotel_id", "rooms",
        F.when(sloped, F.col("my") - per_bed * F.col("mx")).otherwise(F.col("my")).alias("intercept"),
        per_bed.alias("per_bed"),
        F.sqrt(F.greatest(mse, F.lit(0.0))).alias("rmse"),
    )


def occupancy_forecast(accepted: DataFrame, rooms: DataFrame, as_of: dt.date, horizon: int = 28) -> DataFrame:
    """Rooms expected to be occupied per hotel on each of the `horizon` nights after `as_of`.

    Additive pickup: a night L days out will have the rooms booked so far (`on_books`) plus those that the hotel
    used to sell for one night in its last L days (`expected_pickup`), averaged over all nights since its first stay.
    `demand_rooms` is that sum; `forecast_rooms` is the part of it that fits into the hotel.  Every hotel with rooms
    has a row for every night, also with nothing booked.  Requests made after `as_of` are not looked at.
    """
    as_of_col = F.lit(as_of)
    nights = accepted.withColumn("asked", utc_day("requested_at")).where(F.col("asked") <= as_of_col).select(
        "hotel_id", "asked", F.explode(F.sequence(F.col("check_in"), F.date_sub(F.col("check_out"), 1))).alias("night"),
    )
    past = nights.where(F.col("night") <= as_of_col)
    lead = F.greatest(F.datediff("night", "asked"), F.lit(0))
    sold_late = [F.count_if(lead < days).alias(f"_{days}") for days in range(1, horizon + 1)]
    history = past.groupBy("hotel_id").agg((F.datediff(as_of_col, F.min("night")) + 1).alias("_nights"), *sold_late)
    ahead = F.array(*[F.struct(F.lit(days).alias("lead_days"), (F.coalesce(F.col(f"_{days}") / F.col("_nights"), F.lit(0.0))).alias("pickup"))
                      for days in range(1, horizon + 1)])
    totals = rooms.groupBy("hotel_id").agg(F.count(F.lit(1)).alias("rooms_total"))
    grid = totals.join(history, "hotel_id", "left").select("hotel_id", "rooms_total", F.inline(ahead)).withColumn(
        "night", F.date_add(as_of_col, F.col("lead_days"))
    )
    future = nights.where((F.col("night") > as_of_col) & (F.col("night") <= F.date_add(as_of_col, horizon)))
    on_books = future.groupBy("hotel_id", "night").agg(F.count(F.lit(1)).alias("_booked"))
    booked = F.coalesce("_booked", F.lit(0))
    demand = booked + F.col("pickup")
    return grid.join(on_books, ["hotel_id", "night"], "left").select(
        "hotel_id", "night", "lead_days", booked.alias("on_books"), F.col("pickup").alias("expected_pickup"),
        demand.alias("demand_rooms"), F.least(demand, F.col("rooms_total").cast("double")).alias("forecast_rooms"),
        "rooms_total",
    )


def default_as_of(booking: DataFrame, fraction: float = 0.8) -> dt.date:
    """The day by which `fraction` of the requests had been made."""
    secs = booking.select(F.unix_seconds("requested_at").alias("s")).approxQuantile("s", [fraction], 0.001)[0]
    return dt.datetime.fromtimestamp(secs, dt.timezone.utc).date()


# -------------------------------------------------------------------- jobs

def approx_distinct_guests_by_hotel_month_job(spark: SparkSession, base: str) -> DataFrame:
    return approx_distinct_guests(load(spark, base))


def approx_stay_length_quantiles_job(spark: SparkSession, base: str) -> DataFrame:
    return stay_length_quantiles(load(spark, base))


def nightly_rate_fit_job(spark: SparkSession, base: str) -> DataFrame:
    return nightly_rate_fit(load(spark, base))


def occupancy_forecast_job(spark: SparkSession, base: str, as_of: dt.date | None = None, horizon: int = 28,
                           store: SnapshotStore | None = None) -> DataFrame:
    t = load(spark, base)
    run = AdmissionRun(t, store or SnapshotStore(spark))
    accepted = run.accepted("booking")
    day = as_of or default_as_of(t["booking"])
    return occupancy_forecast(accepted, t["room"], day, horizon)
