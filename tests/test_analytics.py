"""Estimates against exact answers computed by DuckDB on the same tables."""

import datetime as dt
import math
import os

import pytest

from compare import duck
from innkeep.plans import analytics
from innkeep.sources.tables import load


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def base(request, data_root):
    return os.path.join(data_root, request.param)


def test_distinct_guests_are_exact(spark, base):
    got = {(r.hotel_id, r.month): r.guests_estimate
           for r in analytics.approx_distinct_guests(load(spark, base)).collect()}
    exact = dict(((h, m), n) for h, m, n in duck(base, """
        SELECT hotel_id, CAST(date_trunc('month', check_in) AS DATE), count(DISTINCT rtrim(guest_id))
        FROM booking GROUP BY 1, 2""").values)
    assert got == exact


def test_stay_length_quantiles_within_rank_error(spark, base):
    got = {r.hotel_id: r for r in analytics.stay_length_quantiles(load(spark, base)).collect()}
    sql = open(os.path.join(os.path.dirname(analytics.__file__), "sql", "stays.sql")).read()
    nights = duck(base, sql + "SELECT hotel_id, list(nights ORDER BY nights) FROM stays GROUP BY 1").values
    assert set(got) == {h for h, _ in nights}
    for hotel, xs in nights:
        n = len(xs)
        assert got[hotel].stays == n
        for value, p in ((got[hotel].median_nights, 0.5), (got[hotel].p90_nights, 0.9)):
            target = math.ceil(p * n)
            ranks = [i + 1 for i, x in enumerate(xs) if x == value]
            slack = 0 if n < 100 else 0.01 * n
            assert any(abs(r - target) <= slack for r in ranks)


def test_rate_fit_matches_least_squares(spark, base):
    got = {r.hotel_id: r for r in analytics.nightly_rate_fit(load(spark, base)).collect()}
    rows = duck(base, """
        SELECT hotel_id, count(*), regr_intercept(nightly_rate, beds), regr_slope(nightly_rate, beds),
               avg(nightly_rate), var_pop(nightly_rate)
        FROM room WHERE beds > 0 GROUP BY 1""").values
    for hotel, n, a, b, mean, var in rows:
        r = got[hotel]
        assert r.rooms == n
        if b is None or math.isnan(b):
            assert r.per_bed is None and math.isclose(r.intercept, float(mean), rel_tol=1e-9)
        else:
            assert math.isclose(r.per_bed, b, rel_tol=1e-6) and math.isclose(r.intercept, a, rel_tol=1e-6)


def test_occupancy_forecast_adds_late_sales_to_the_books(spark):
    # Hotels, requests and stays are made up for this test.
    def at(day, hour=12):
        return dt.datetime(2031, *day, hour, tzinfo=dt.timezone.utc)

    stays = [
        (7, at((2, 20)), dt.date(2031, 3, 1), dt.date(2031, 3, 3)),   # sold 9 and 10 days ahead
        (7, at((3, 4)), dt.date(2031, 3, 5), dt.date(2031, 3, 6)),    # sold 1 day ahead
        (7, at((3, 8)), dt.date(2031, 3, 8), dt.date(2031, 3, 9)),    # sold on the day
        (7, at((3, 10), 23), dt.date(2031, 3, 12), dt.date(2031, 3, 13)),
        (7, at((3, 11), 0), dt.date(2031, 3, 11), dt.date(2031, 3, 12)),  # not known yet on March 10
    ]
    accepted = spark.createDataFrame(stays, "hotel_id long, requested_at timestamp, check_in date, check_out date")
    rooms = spark.createDataFrame([(7, 1), (8, 1), (8, 2)], "hotel_id long, room_no int")
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        rows = analytics.occupancy_forecast(accepted, rooms, dt.date(2031, 3, 10), horizon=3).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    got = {(r.hotel_id, r.night.day): (r.on_books, round(r.demand_rooms, 6), round(r.forecast_rooms, 6)) for r in rows}
    # Ten nights of history: one room-night was sold on the day, two less than two days ahead.
    assert got == {
        (7, 11): (0, 0.1, 0.1), (7, 12): (1, 1.2, 1.0), (7, 13): (0, 0.2, 0.2),
        (8, 11): (0, 0.0, 0.0), (8, 12): (0, 0.0, 0.0), (8, 13): (0, 0.0, 0.0),
    }
