"""Handing out vacated rooms to the cleaners of their hotel.

Most cleaners work in one hotel.  Their free places on a day and the day's rooms are numbered
per hotel, and equal numbers meet, so each hotel and day is settled in its own row.  Cleaners of
several hotels can take a room in only one of them at a time.  The rooms still open in hotels
that share cleaners are therefore handed out together, one day at a time.
"""

from __future__ import annotations

from collections import defaultdict

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from innkeep.functions.text import code
from innkeep.operators.admission import linked_groups, ship_package
from innkeep.operators.rows import materialise
from innkeep.plans.admission import AdmissionRun
from innkeep.schema import CLEANING_CAP
from innkeep.sources.snapshots import SnapshotStore
from innkeep.sources.tables import load

ROOM_DAY = ["hotel_id", "day", "room_no"]


def rooms_to_clean(bookings: DataFrame, shifts: DataFrame) -> DataFrame:
    """(hotel_id, day, room_no): rooms that a guest leaves that day and nobody is down to clean."""
    vacated = bookings.select("hotel_id", F.col("check_out").alias("day"), "room_no").distinct()
    return vacated.join(shifts.select(*ROOM_DAY), ROOM_DAY, "left_anti")


def free_cleaners(days: DataFrame, cleaners: DataFrame, shifts: DataFrame, cap: int = CLEANING_CAP) -> DataFrame:
    """(hotel_id, day, eid, held): cleaners who can take more rooms on the given days of their hotels.

    `held` counts the rooms they clean that day already, in any hotel.
    """
    load_of = shifts.groupBy(code("employee_id").alias("eid"), "day").agg(F.count(F.lit(1)).alias("held"))
    there = days.join(cleaners, "hotel_id").join(load_of, ["eid", "day"], "left")
    return there.withColumn("held", F.coalesce("held", F.lit(0))).where(F.col("held") < cap)


def _by_number(rooms: DataFrame, cleaners: DataFrame, shifts: DataFrame, cap: int) -> DataFrame:
    """Rooms with the cleaner whose free place has the same number; the cleaner with the fewest rooms comes first.

    A hotel's cleaners are one list, and so are the rooms of a hotel and day.  The places are numbered inside
    the row of that day, so they never become rows of their own.
    """
    crews = cleaners.groupBy("hotel_id").agg(F.sort_array(F.collect_list("eid")).alias("crew"))
    load_of = shifts.groupBy(code("employee_id").alias("eid"), "day").agg(F.count(F.lit(1)).cast("int").alias("held"))
    busy = load_of.join(cleaners, "eid").groupBy("hotel_id", "day").agg(F.map_from_entries(F.collect_list(F.struct("eid", "held"))).alias("busy"))
    days = rooms.groupBy("hotel_id", "day").agg(F.sort_array(F.collect_list("room_no")).alias("room_nos"))
    days = days.join(busy, ["hotel_id", "day"], "left").join(crews, "hotel_id", "left")
    held = lambda eid: F.coalesce(F.try_element_at("busy", eid), F.lit(0))
    nth_places = lambda nth: F.filter("crew", lambda eid: held(eid) < nth)
    places = F.flatten(F.transform(F.sequence(F.lit(1), F.lit(cap)), nth_places))
    numbered = days.withColumn("places", places).select("hotel_id", "day", "places", F.posexplode("room_nos").alias("number", "room_no"))
    return numbered.select(*ROOM_DAY, F.get("places", F.col("number")).alias("eid"))


def _hand_out(cap: int):
    def run(rooms: pd.DataFrame, cleaners: pd.DataFrame) -> pd.DataFrame:
        held, of_hotel = {}, defaultdict(list)
        for c in cleaners.sort_values("eid").itertuples():
            held[c.eid] = c.held
            of_hotel[c.hotel_id].append(c.eid)
        rooms = rooms.sort_values(["hotel_id", "room_no"])
        takers = []
        for hotel in rooms["hotel_id"]:
            taker = min(of_hotel[hotel], key=held.get, default=None)
            if taker is not None and held[taker] >= cap:
                taker = None
            if taker is not None:
                held[taker] += 1
            takers.append(taker)
        return rooms[ROOM_DAY].assign(eid=pd.Series(takers, index=rooms.index, dtype=object))

    return run


def cleaning_roster(bookings: DataFrame, shifts: DataFrame, staff: DataFrame, cap: int = CLEANING_CAP) -> DataFrame:
    """One row per room to clean, with the cleaner who gets it, or none when all of the hotel's cleaners are full.

    `bookings` and `shifts` are accepted ones.  Nobody gets more than `cap` rooms a day, those of `shifts` included.
    """
    ship_package()
    cleaners = staff.where("role = 'cleaner' and hotel_id is not null").select(code("employee_id").alias("eid"), "hotel_id").distinct()
    several = cleaners.groupBy("eid").agg((F.count(F.lit(1)) > 1).alias("shared"))
    cleaners = materialise(cleaners.join(several, "eid"))
    given = materialise(_by_number(rooms_to_clean(bookings, shifts), cleaners.where("not shared"), shifts, cap))
    shared = cleaners.where("shared").select("hotel_id", "eid")
    hotels = shared.withColumn("node", F.col("hotel_id").cast("string"))
    groups = materialise(linked_groups(hotels, "node", [["eid"]]).select("hotel_id", "group").distinct())
    open_rooms = given.where("eid is null").join(groups, "hotel_id")
    schema = given.select(*ROOM_DAY, "eid").schema
    # Shared cleaners take rooms of any hotel in their group, so they are needed on every day with an open room there.
    open_days = open_rooms.select("group", "day").distinct().join(groups, "group").select("hotel_id", "day", F.col("group").alias("crew"))
    crews = materialise(free_cleaners(open_days, shared, shifts, cap))
    late = open_rooms.groupBy("group", "day").cogroup(crews.groupBy("crew", "day")).applyInPandas(_hand_out(cap), schema)
    settled = given.join(groups.withColumn("linked", F.lit(True)), "hotel_id", "left").where("eid is not null or linked is null")
    return settled.select(*ROOM_DAY, F.col("eid").alias("employee_id")).unionByName(late.withColumnRenamed("eid", "employee_id"))


# -------------------------------------------------------------------- jobs

def fill_cleaning_roster_job(spark: SparkSession, base: str, store: SnapshotStore | None = None) -> DataFrame:
    """Writes the roster for the rooms that accepted bookings vacate."""
    t, store = load(spark, base), store or SnapshotStore(spark)
    run = AdmissionRun(t, store)
    return store.write(cleaning_roster(run.accepted("booking"), run.accepted("cleaning_shift"), t["staff_role"]), "cleaning_roster")
