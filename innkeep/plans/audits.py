"""Allocation audits: double bookings, capacity, spot and table clashes, feed hygiene.

Audits read whole tables and report every row involved in a broken rule; arrival
order plays no part (compare admission, which judges requests in seq order).

Room conflicts are found without listing pairs.  Within a room, ranges whose
codes are all distinct form islands with a running maximum (see
`operators.intervals.islands`); an island of two or more rows is one connected
group of conflicts.  The few rows that break that picture - a code repeated
within the room (rows of one code never clash with each other) and ranges whose
check-out precedes check-in - are linked to islands and to each other with small
joins, and the resulting graph is closed with label propagation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from innkeep.functions.text import code, sitting_seconds
from innkeep.operators.components import component_labels
from innkeep.operators.intervals import band_pairs, islands, overlap_pairs, overlaps
from innkeep.operators.rows import materialise, once_per_seq
from innkeep.plans.billing import first_requests
from innkeep.schema import FEEDS, TABLE_GAP_S
from innkeep.sources.tables import Tables, load

ROOM = ["hotel_id", "room_no"]


def dated_bookings(t: Tables) -> DataFrame:
    """Booking requests once per seq with both dates present."""
    return (
        once_per_seq(t["booking"], ["booking_code", *ROOM, "check_in", "check_out"])
        .where(F.col("check_in").isNotNull() & F.col("check_out").isNotNull())
        .select("seq", "booking_code", code("booking_code").alias("code"), *ROOM, "check_in", "check_out")
    )


def _node(kind: str, *parts) -> F.Column:
    return F.concat_ws("|", F.lit(kind), *[p.cast("string") for p in parts])


def overlap_groups(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Connected groups of rows with equal `keys`, different `code` and overlapping dates.

    Input columns: seq, code, the keys, check_in, check_out.  Output: every input
    row with `group_seq` (least seq of its group) and `size` (rows in the group).
    """
    rows = materialise(rows)
    repeated = (
        rows.groupBy(*keys, "code").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1)
        .select(*keys, "code", F.lit(True).alias("_repeated"))
    )
    flagged = rows.join(repeated, [*keys, "code"], "left").withColumn(
        "_special", F.coalesce("_repeated", F.lit(False)) | (F.col("check_in") > F.col("check_out"))
    ).drop("_repeated")
    flagged = materialise(flagged)
    normal = islands(flagged.where(~F.col("_special")), keys, "check_in", "check_out")
    normal = materialise(normal.withColumn("node", _node("I", *[F.col(k) for k in keys], F.col("island"))))
    special = flagged.where(F.col("_special")).withColumn(
        "node", _node("S", *[F.col(k) for k in keys], F.col("seq"))
    )

    spans = normal.groupBy(*keys, "island", "node").agg(F.max("check_out").alias("span_end"))
    s_cols = [F.col(c).alias(f"s_{c}") for c in special.columns]
    s = special.select(*s_cols)

    def key_eq(left: str, right: str) -> list:
        return [F.col(f"{left}{k}") == F.col(f"{right}{k}") for k in keys]

    # A forward special range meets an island when it overlaps the island's span.
    sp = spans.select(*[F.col(k).alias(f"i_{k}") for k in keys], F.col("island").alias("i_start"),
                      "span_end", F.col("node").alias("i_node"))
    to_island = s.where(F.col("s_check_in") <= F.col("s_check_out")).join(
        sp, key_eq("s_", "i_") + [overlaps(F.col("s_check_in"), F.col("s_check_out"),
                                           F.col("i_start"), F.col("span_end"))], "inner"
    ).select(F.col("s_node").alias("src"), F.col("i_node").alias("dst"))
    # A reversed range meets a row only when that row spans it: test members.
    members = normal.select(*[F.col(k).alias(f"m_{k}") for k in keys], F.col("check_in").alias("m_in"),
                            F.col("check_out").alias("m_out"), F.col("node").alias("m_node"))
    reversed_to_island = s.where(F.col("s_check_in") > F.col("s_check_out")).join(
        members, key_eq("s_", "m_") + [overlaps(F.col("s_check_in"), F.col("s_check_out"),
                                                F.col("m_in"), F.col("m_out"))], "inner"
    ).select(F.col("s_node").alias("src"), F.col("m_node").alias("dst")).distinct()
    t_cols = [F.col(c).alias(f"t_{c}") for c in special.columns]
    between_special = s.join(
        special.select(*t_cols),
        key_eq("s_", "t_") + [F.col("s_code") != F.col("t_code"),
                              overlaps(F.col("s_check_in"), F.col("s_check_out"),
                                       F.col("t_check_in"), F.col("t_check_out"))], "inner",
    ).select(F.col("s_node").alias("src"), F.col("t_node").alias("dst"))

    labels = component_labels(to_island.unionByName(reversed_to_island).unionByName(between_special))
    nodes = normal.select("seq", *keys, "node").unionByName(special.select("seq", *keys, "node"))
    labelled = nodes.join(labels, "node", "left").withColumn("label", F.coalesce("label", "node"))
    stats = labelled.groupBy(*keys, "label").agg(
        F.min("seq").alias("group_seq"), F.count(F.lit(1)).alias("size")
    )
    return (
        labelled.join(stats, [*keys, "label"], "inner").select("seq", "group_seq", "size")
        .join(rows, "seq", "inner")
    )


def room_overlap_groups(t: Tables) -> DataFrame:
    return overlap_groups(dated_bookings(t), ROOM)


def room_conflicts(t: Tables) -> DataFrame:
    return room_overlap_groups(t).where(F.col("size") >= 2).select(
        "seq", "booking_code", *ROOM, "check_in", "check_out"
    )


def overlap_groups_by_room(t: Tables) -> DataFrame:
    return room_overlap_groups(t).where(F.col("size") >= 2).select("seq", "group_seq", "size")


def room_conflict_pairs(t: Tables) -> DataFrame:
    pairs = overlap_pairs(dated_bookings(t), ROOM, "check_in", "check_out", cond=F.col("a_code") != F.col("b_code"))
    shared = F.datediff(F.least("a_check_out", "b_check_out"), F.greatest("a_check_in", "b_check_in")) + 1
    return pairs.select(
        F.col("a_seq").alias("seq_a"), F.col("b_seq").alias("seq_b"),
        F.col("a_hotel_id").alias("hotel_id"), F.col("a_room_no").alias("room_no"),
        F.greatest(shared, F.lit(0)).cast("int").alias("shared_days"),
    )


def over_capacity(t: Tables) -> DataFrame:
    rooms = t["room"].select(*ROOM, "beds")
    return (
        once_per_seq(t["booking"]).join(rooms, ROOM, "inner").where(F.col("guests") > F.col("beds"))
        .select("seq", "booking_code", *ROOM, "guests", "beds")
    )


def parking_stays(t: Tables) -> DataFrame:
    """Parking requests once per seq with the dates of their booking code's first request."""
    stays = first_requests(t["booking"]).where(
        F.col("check_in").isNotNull() & F.col("check_out").isNotNull()
    ).select("code", "check_in", "check_out")
    return (
        once_per_seq(t["parking"], ["hotel_id", "spot", "booking_code"]).withColumn("code", code("booking_code"))
        .join(stays, "code", "inner")
        .select("seq", "hotel_id", "spot", "code", "check_in", "check_out")
    )


def parking_conflicts(t: Tables) -> DataFrame:
    pairs = overlap_pairs(parking_stays(t), ["hotel_id", "spot"], "check_in", "check_out",
                          cond=F.col("a_code") != F.col("b_code"))
    return pairs.select(F.col("a_seq").alias("seq_a"), F.col("b_seq").alias("seq_b"),
                        F.col("a_hotel_id").alias("hotel_id"), F.col("a_spot").alias("spot"))


def parking_conflicts_endpoint(t: Tables, width: int = 7) -> DataFrame:
    """Ordered pairs where an earlier holder's check-in or check-out lies in the later stay."""
    rows = parking_stays(t)

    def bucket(c):
        return F.floor(F.unix_date(c) / F.lit(width)).cast("long")

    existing = rows.select(
        *[F.col(c).alias(f"a_{c}") for c in rows.columns],
        F.explode(F.array_distinct(F.array(bucket(F.col("check_in")), bucket(F.col("check_out"))))).alias("bucket"),
    )
    new = rows.select(
        *[F.col(c).alias(f"b_{c}") for c in rows.columns],
        F.explode(F.sequence(bucket(F.col("check_in")), bucket(F.greatest("check_in", "check_out")))).alias("bucket"),
    ).where(F.col("b_check_in") <= F.col("b_check_out"))
    in_inside = F.col("a_check_in").between(F.col("b_check_in"), F.col("b_check_out"))
    out_inside = F.col("a_check_out").between(F.col("b_check_in"), F.col("b_check_out"))
    meet_bucket = F.when(in_inside, bucket(F.col("a_check_in"))).otherwise(bucket(F.col("a_check_out")))
    pairs = existing.join(
        new, [existing["a_hotel_id"] == new["b_hotel_id"], existing["a_spot"] == new["b_spot"],
              existing["bucket"] == new["bucket"]], "inner",
    ).where(
        (F.col("a_seq") < F.col("b_seq")) & (F.col("a_code") != F.col("b_code"))
        & (in_inside | out_inside) & (existing["bucket"] == meet_bucket)
    )
    return pairs.select(F.col("a_seq").alias("seq_existing"), F.col("b_seq").alias("seq_new"),
                        F.col("a_hotel_id").alias("hotel_id"), F.col("a_spot").alias("spot"))


def table_conflicts(t: Tables, gap_s: int = TABLE_GAP_S) -> DataFrame:
    rows = (
        once_per_seq(t["dining"], ["hotel_id", "day", "table_no", "sitting_time"])
        .withColumn("sitting_s", sitting_seconds("sitting_time"))
        .where(F.col("sitting_s").isNotNull())
        .select("seq", "hotel_id", "day", "table_no", "sitting_s")
    )
    pairs = band_pairs(rows, ["hotel_id", "day", "table_no"], "sitting_s", gap_s).where(
        F.col("a_sitting_s") != F.col("b_sitting_s")
    )
    return pairs.select(
        F.col("a_seq").alias("seq_a"), F.col("b_seq").alias("seq_b"), F.col("a_hotel_id").alias("hotel_id"),
        F.col("a_day").alias("day"), F.col("a_table_no").alias("table_no"),
        F.abs(F.col("a_sitting_s") - F.col("b_sitting_s")).cast("int").alias("gap_s"),
    )


def duplicate_deliveries(t: Tables) -> DataFrame:
    parts = [
        t[feed].groupBy("seq").agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") > 1)
        .select(F.lit(feed).alias("table_name"), "seq", "copies")
        for feed in FEEDS
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def late_rows(feed: DataFrame, rows_per_chunk: int = 1_000_000, hour_us: int = 3_600_000_000) -> DataFrame:
    """Requests made more than an hour before the latest request that arrived earlier.

    The running maximum of requested_at in seq order is a prefix scan: seq is
    cut into contiguous chunks, each chunk is scanned in its own task, and the
    chunk maxima (one row per chunk) are scanned once to carry the maximum from
    earlier chunks.  No window spans the whole feed.
    """
    rows = once_per_seq(feed, ["requested_at"])
    bounds = rows.agg(F.min("seq").alias("lo"), F.max("seq").alias("hi"), F.count(F.lit(1)).alias("n")).first()
    if bounds["n"] == 0:
        return rows.select("seq", "requested_at", F.lit(None).cast("bigint").alias("lateness_us")).limit(0)
    chunks = max(1, bounds["n"] // rows_per_chunk)
    width = max(1, (bounds["hi"] - bounds["lo"]) // chunks + 1)
    chunked = rows.withColumn("chunk", F.floor((F.col("seq") - F.lit(bounds["lo"])) / F.lit(width)).cast("long"))
    per_chunk = chunked.groupBy("chunk").agg(F.max("requested_at").alias("chunk_max"))
    carried = per_chunk.withColumn(
        "carry", F.max("chunk_max").over(Window.orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1))
    ).select("chunk", "carry")
    inside = Window.partitionBy("chunk").orderBy("seq").rowsBetween(Window.unboundedPreceding, -1)
    scanned = chunked.withColumn("within", F.max("requested_at").over(inside)).join(carried, "chunk", "inner")
    latest = F.greatest("within", "carry")
    lateness = F.unix_micros(latest) - F.unix_micros(F.col("requested_at"))
    return scanned.withColumn("lateness_us", lateness).where(F.col("lateness_us") > hour_us).select(
        "seq", "requested_at", "lateness_us"
    )


def late_requests(t: Tables) -> DataFrame:
    parts = [late_rows(t[feed]).select(F.lit(feed).alias("table_name"), "*") for feed in FEEDS]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# -------------------------------------------------------------------- jobs

def room_conflicts_job(spark: SparkSession, base: str) -> DataFrame:
    return room_conflicts(load(spark, base))


def room_conflict_pairs_job(spark: SparkSession, base: str) -> DataFrame:
    return room_conflict_pairs(load(spark, base))


def overlap_groups_by_room_job(spark: SparkSession, base: str) -> DataFrame:
    return overlap_groups_by_room(load(spark, base))


def over_capacity_job(spark: SparkSession, base: str) -> DataFrame:
    return over_capacity(load(spark, base))


def parking_conflicts_job(spark: SparkSession, base: str) -> DataFrame:
    return parking_conflicts(load(spark, base))


def parking_conflicts_endpoint_job(spark: SparkSession, base: str) -> DataFrame:
    return parking_conflicts_endpoint(load(spark, base))


def table_conflicts_job(spark: SparkSession, base: str) -> DataFrame:
    return table_conflicts(load(spark, base))


def duplicate_deliveries_job(spark: SparkSession, base: str) -> DataFrame:
    return duplicate_deliveries(load(spark, base))


def late_requests_job(spark: SparkSession, base: str) -> DataFrame:
    return late_requests(load(spark, base))
