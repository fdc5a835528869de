"""Property checks on random small inputs built by the test."""

import datetime as dt
import re
from decimal import ROUND_HALF_UP, Decimal

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from innkeep.functions.money import discounted_float32
from innkeep.functions.text import sitting_seconds
from innkeep.plans.audits import overlap_groups
from pyspark.sql import functions as F

BASE = dt.date(2024, 1, 1)


def _components(rows):
    """Union-find over all pairs: the plain definition of the groups."""
    parent = {r[0]: r[0] for r in rows}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a in rows:
        for b in rows:
            if a[0] < b[0] and a[1] == b[1] and a[2] != b[2] and a[3] <= b[4] and b[3] <= a[4]:
                parent[find(a[0])] = find(b[0])
    groups = {}
    for r in rows:
        groups.setdefault(find(r[0]), []).append(r[0])
    return {s: (min(g), len(g)) for g in groups.values() for s in g}


stay = st.tuples(st.integers(0, 2), st.sampled_from(["A", "B", "C", "D", "E"]), st.integers(0, 40), st.integers(-3, 6))


@settings(max_examples=12, deadline=None)
@given(st.lists(stay, min_size=1, max_size=25))
def test_overlap_groups_equal_pairwise_union_find(spark, stays):
    rows = [(i, room, c, start, start + length) for i, (room, c, start, length) in enumerate(stays)]
    df = spark.createDataFrame(
        [(seq, c, 1, room, BASE + dt.timedelta(days=a), BASE + dt.timedelta(days=b)) for seq, room, c, a, b in rows],
        "seq long, code string, hotel_id long, room_no int, check_in date, check_out date",
    )
    got = {r.seq: (r.group_seq, r.size) for r in overlap_groups(df, ["hotel_id", "room_no"]).collect()}
    assert got == _components(rows)


def _py_sitting(text):
    t = text.strip(" ")
    m = re.fullmatch(r"(\d{1,2}):(\d\d)", t) or re.fullmatch(r"(\d\d):(\d\d):(\d\d)", t)
    if not m or not t.isascii():
        return None
    h, mi, s = (list(map(int, m.groups())) + [0])[:3]
    return 3600 * h + 60 * mi + s if h < 24 and mi < 60 and s < 60 else None


@settings(max_examples=10, deadline=None)
@given(st.lists(st.one_of(
    st.from_regex(r"\A ?[0-9]{1,2}:[0-9]{2}(:[0-9]{2})? ?\Z"), st.text(max_size=6)), min_size=1, max_size=30))
def test_sitting_seconds_match_plain_parser(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.s for r in df.select(sitting_seconds("t").alias("s")).collect()]
    assert got == [_py_sitting(t) for t in texts]


@settings(max_examples=10, deadline=None)
@given(st.lists(st.tuples(st.integers(100, 99999), st.integers(1, 60), st.integers(0, 99)), min_size=1, max_size=30))
def test_float32_charge_matches_numpy(spark, rows):
    df = spark.createDataFrame([(Decimal(c) / 100, n, p) for c, n, p in rows], "rate decimal(6,2), nights int, p int")
    got = [r.x for r in df.select(discounted_float32(F.col("rate") * F.col("nights"), F.col("p")).alias("x")).collect()]
    expected = []
    for c, n, p in rows:
        base = Decimal(c) / 100 * n
        if p == 0:
            expected.append(base.quantize(Decimal("0.01")))
            continue
        f = float(np.float32(1) - np.float32(p) / np.float32(100))
        expected.append(Decimal("%.15g" % (float(base) * f)).quantize(Decimal("0.01"), ROUND_HALF_UP))
    assert got == expected
