"""Mixes sources to target weights by repeating or skipping whole documents.

Each source gets a target number of words.  Its documents are wanted target / size times
each, in general not a whole number.  Pivotal rounding makes the numbers whole: two
documents meet, and words move from one to the other at random until one of the two
numbers is whole.  The odds are such that no document's expected number changes, and the
total changes not at all.  The documents meet in small groups; the one of each group left
with a fraction goes on to a group of the next level, up to one per source, which chance
decides.  Documents that are large for their source go first.  What they take too much or too
little is spread over the smaller ones, so a source misses its target by less than one of its
smaller documents.  Reruns agree because chance comes from hashes.  All of it is columns,
aggregates and joins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from innkeep.llm.workspace import Workspace, unused_name

WEIGHTS = (5, 2, 1)
SHARE, MOST = 1.5, 2.0
LARGE = (0.15, 0.04, 0.01)  # shares of a source's target: documents above the first are decided first, and so on
GROUP = 32  # documents that meet in one group, on average
_NEAR = 1e-9


def word_count(text: Column) -> Column:
    return F.regexp_count(F.coalesce(text, F.lit("")), F.lit(r"[^ \x09-\x0D]+")).cast("long")


def source_targets(units: DataFrame, weights: tuple = WEIGHTS, share: float = SHARE, most: float = MOST) -> DataFrame:
    """(source, source_size, target) for units (source, size).

    Sources in code point order, null last, take the weights in turn and share `share`
    times all words.  A target stops at `most` times its source's size, and the others
    share the excess by weight.  The table has one row per source.
    """
    sizes = units.groupBy("source").agg(F.sum("size").alias("source_size"), F.sum("n").alias("rows"))
    turn = Window.orderBy(F.col("source").asc_nulls_last())
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    weighed = sizes.withColumn("weight", F.element_at(cycle, ((F.row_number().over(turn) - 1) % len(weights) + 1).cast("int")))
    weighed = weighed.withColumn("limit", F.col("source_size") * most)
    # In order of limit / weight, the sources that reach their limit come first.
    order = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    everyone = Window.partitionBy()
    until = order.rowsBetween(Window.unboundedPreceding, -1)
    free = F.sum("source_size").over(everyone) * share - F.coalesce(F.sum("limit").over(until), F.lit(0.0))
    level = free / (F.sum("weight").over(everyone) - F.coalesce(F.sum("weight").over(until), F.lit(0.0)))
    levels = weighed.withColumn("level", level)
    # The level of the first source that stays below its limit holds for all after it.
    below = F.when(F.col("level") * F.col("weight") <= F.col("limit"), F.col("level"))
    final = F.first(below, ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    target = F.coalesce(F.least(final * F.col("weight"), F.col("limit")), F.col("limit"))
    return levels.select("source", "source_size", "rows", target.cast("double").alias("target"))


def _chance(*parts: Column) -> Column:
    """A number from 0 to 1 that depends on the parts only."""
    return F.shiftrightunsigned(F.xxhash64(*parts), 11) / F.lit(float(1 << 53))


def _meet(held: Column, new: Column) -> Column:
    """Moves words between the fractions of two documents until one of them is 0 or 1."""
    a, b, s, t = held["part"], new["part"], held["weight"], new["weight"]
    up = F.least((1 - a) * s, b * t)      # words that can move from new to held
    down = F.least(a * s, (1 - b) * t)    # and from held to new
    moved = F.when(_chance(held["unit"], new["unit"]) * (up + down) < down, up).otherwise(-down)
    return F.struct((a + moved / s).alias("a"), (b - moved / t).alias("b"))


def _fold(members: Column) -> Column:
    """Lets the members of a group meet one after another; the last element may keep a fraction."""
    whole = lambda x: (x <= _NEAR) | (x >= 1 - _NEAR)
    put = lambda unit, part: F.struct(
        unit["unit"].alias("unit"), unit["weight"].alias("weight"), part.alias("part")
    )

    def step(done: Column, new: Column) -> Column:
        held = F.element_at(done, -1)
        rest = F.slice(done, F.lit(1), F.size(done) - 1)

        def settle(met: Column) -> Column:
            first, second = put(held, met["a"]), put(new, met["b"])
            return F.when(whole(met["a"]), F.concat(rest, F.array(first, second))).otherwise(F.concat(rest, F.array(second, first)))

        return F.element_at(F.transform(F.array(_meet(held, new)), settle), 1)

    return F.aggregate(F.slice(members, F.lit(2), F.size(members)), F.slice(members, 1, 1), step)


def copies(docs: DataFrame, weights: tuple = WEIGHTS, share: float = SHARE, most: float = MOST) -> DataFrame:
    """(unit, doc_id, size, n, source, source_size, target, copies) for documents (doc_id, text, source).

    A unit is a document, or `n` repeated rows of one, which are taken equally often.
    Documents without words are taken never.  `copies` is a whole number of at most `most`
    rounded up, and none is taken more than `most` times if that is whole.
    """
    work = Workspace(docs.sparkSession)
    sized = docs.select("doc_id", "source", word_count(F.col("text")).alias("size"), unit_key().alias("unit"))
    units = work.keep(sized.groupBy("unit", "doc_id", "source", "size").agg(F.count(F.lit(1)).alias("n")), "units")
    totals = work.keep(source_targets(units.withColumn("size", F.col("size") * F.col("n")), weights, share, most), "targets")
    words = F.col("size") * F.col("n")
    turn = sum(((words <= F.col("target") * share).cast("int") for share in LARGE), F.lit(0))
    wanted = units.join(totals, units["source"].eqNullSafe(totals["source"])).select(units["*"], "source_size", "target", turn.alias("turn"))
    filled = wanted.where((F.col("size") > 0) & (F.col("target") > 0))

    # What each source still wants, and how many words it has left to take it from.
    plan, decided = totals.select("source", F.col("target").alias("open"), F.col("source_size").alias("left")), None
    turns = sorted(r["turn"] for r in filled.select("turn").distinct().collect())
    for number in turns:
        now = filled.where(F.col("turn") == number).select("source", "unit", words.cast("double").alias("weight"))
        rate = F.least(F.greatest(F.col("open") / F.col("left"), F.lit(0.0)), F.lit(float(most)))
        rated = now.join(plan, now["source"].eqNullSafe(plan["source"])).select(now["*"], rate.alias("rate"))
        found = work.keep(_whole_numbers(work.keep(rated, f"rated{number}"), work, number), f"decided{number}")
        decided = found if decided is None else decided.unionByName(found)
        if number != turns[-1]:
            spent = found.groupBy("source").agg(F.sum(F.col("copies") * F.col("weight")).alias("took"), F.sum("weight").alias("had"))
            rest = lambda whole, part: (F.col(whole) - F.coalesce(part, F.lit(0.0))).alias(whole)
            after = plan.join(spent, plan["source"].eqNullSafe(spent["source"]), "left")
            plan = work.keep(after.select(plan["source"], rest("open", "took"), rest("left", "had")), f"plan{number}")
    if decided is None:
        return wanted.select("unit", "doc_id", "size", "n", "source", "source_size", "target", F.lit(0).cast("long").alias("copies"))
    return wanted.join(decided.select("unit", "copies"), "unit", "left").select(
        "unit", "doc_id", "size", "n", "source", "source_size", "target", F.coalesce("copies", F.lit(0)).cast("long").alias("copies")
    )


def _whole_numbers(rated: DataFrame, work: Workspace, turn: int) -> DataFrame:
    """(source, unit, weight, copies) for units (source, unit, weight, rate): each rate rounded up or down."""
    rated = rated.withColumn("base", F.floor(F.col("rate") + _NEAR)).withColumn("part", F.greatest(F.col("rate") - F.col("base"), F.lit(0.0)))
    open_units = rated.where(F.col("part") > _NEAR).select("source", "unit", "weight", "part")
    settled, level, left = None, 0, open_units.count()
    while left:
        folded = work.keep(_rounded(open_units, level), f"level{turn}_{level}")
        done = folded.where(~F.col("open")).select("unit", "part")
        settled = done if settled is None else settled.unionByName(done)
        open_units = folded.where("open").select("source", "unit", "weight", "part")
        now = open_units.count()
        if now == left:  # one per source is left: chance decides each
            last = open_units.select("unit", (_chance(F.col("unit"), F.lit(-1)) < F.col("part")).cast("double").alias("part"))
            settled, now = settled.unionByName(last), 0
        left, level = now, level + 1
    if settled is None:
        return rated.select("source", "unit", "weight", F.col("base").alias("copies"))
    taken = settled.where(F.col("part") > 0.5).select("unit", F.lit(1).alias("extra"))
    return rated.join(taken, "unit", "left").select("source", "unit", "weight", (F.col("base") + F.coalesce("extra", F.lit(0))).alias("copies"))


def _rounded(open_units: DataFrame, level: int) -> DataFrame:
    """One level of the tree: units with their new fraction, at most one open per group."""
    count = open_units.groupBy("source").agg(F.count(F.lit(1)).alias("_n"))
    source = F.col("s.source").eqNullSafe(F.col("c.source"))
    groups = F.greatest(F.ceil(F.col("_n") / GROUP), F.lit(1))
    placed = open_units.alias("s").join(count.alias("c"), source).select(
        "s.*", F.pmod(F.xxhash64("unit", F.lit(level)), groups).alias("group")
    )
    # The largest meet first, so that what stays open is small.
    member = F.struct((-F.col("weight")).alias("order"), "unit", "weight", "part")
    met = placed.groupBy("source", "group").agg(F.array_sort(F.collect_list(member)).alias("members"))
    plain = F.transform("members", lambda m: F.struct(m["unit"].alias("unit"), m["weight"].alias("weight"), m["part"].alias("part")))
    each = met.withColumn("members", plain).select("source", F.explode(_fold(F.col("members"))).alias("m")).select("source", "m.*")
    return each.withColumn("open", (F.col("part") > _NEAR) & (F.col("part") < 1 - _NEAR))


def unit_key() -> Column:
    """Tells documents apart by all that a mix looks at; repeated rows get the same key."""
    return F.xxhash64("doc_id", "source", "text", F.col("doc_id").isNull(), F.col("source").isNull())


def mixed(docs: DataFrame, **settings) -> DataFrame:
    """The documents of the mix, each row as often as it is taken, with their own columns."""
    unit, times, copy = (unused_name(docs, name) for name in ("unit", "times", "copy"))
    number = copies(docs, **settings).where("copies > 0").select(F.col("unit").alias(unit), F.col("copies").alias(times))
    repeated = docs.withColumn(unit, unit_key()).join(number, unit)
    each = F.explode(F.sequence(F.lit(1), F.col(times).cast("int")))
    return repeated.withColumn(copy, each).select(*[F.col(f"`{c}`") for c in docs.columns])
