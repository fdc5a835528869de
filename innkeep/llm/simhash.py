"""SimHash fingerprints of documents, and a search for fingerprints within a Hamming radius.

Terms are runs of five words (all words of a shorter text).  Each occurrence votes for
or against every bit of a 64-bit fingerprint by the bits of its hash, so a term weighs
as often as it occurs.  The search cuts fingerprints into blocks: two that differ in at
most r bits agree in all but r blocks.  One table for each choice of the agreeing blocks,
keyed by these bits, therefore finds every such pair.  All of it is columns and joins.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WORD_BREAK = r"[ \t-\r]+"
SHINGLE = 5
BITS = 64
_LANES = 0x0000000100000001  # bits i and i + 32 of a hash, each in a 32-bit counter


def terms(text: Column, words: int = SHINGLE) -> Column:
    """Hashes of all runs of `words` words; of all words together if there are fewer; none without words."""
    hashes = F.transform(F.array_remove(F.split(text, WORD_BREAK), ""), lambda w: F.xxhash64(w))

    def runs(h: Column) -> Column:
        joined = lambda i: F.xxhash64(*[F.get(h, i + k) for k in range(words)])
        return F.when(F.size(h) >= words, F.transform(F.sequence(F.lit(0), F.size(h) - words), joined)).when(
            F.size(h) > 0, F.array(F.xxhash64(h))
        )

    # A one-element array binds the hashes to a name, so that they are computed once.
    return F.element_at(F.transform(F.array(hashes), runs), 1)


def fingerprints(texts: DataFrame, keys: list[str], text: str = "text") -> DataFrame:
    """(keys, fingerprint) with a 64-bit number for each row of `texts`; `keys` must tell rows apart.

    Texts without words get 0.  A bit is set if more than half of the terms have it.
    """
    exploded = texts.select(*keys, F.explode_outer(terms(F.col(text))).alias("h"))
    lanes = [F.sum(F.shiftrightunsigned("h", i).bitwiseAND(F.lit(_LANES))).alias(f"v{i}") for i in range(BITS // 2)]
    votes = exploded.groupBy(*keys).agg(F.count("h").alias("n"), *lanes)

    def bit(i: int) -> Column:
        lane = F.col(f"v{i % 32}")
        count = F.shiftrightunsigned(lane, 32) if i >= 32 else lane.bitwiseAND(F.lit(0xFFFFFFFF))
        return F.shiftleft((count * 2 > F.col("n")).cast("long"), i)

    whole = bit(0)
    for i in range(1, BITS):
        whole = whole.bitwiseOR(bit(i))
    return votes.select(*keys, F.when(F.col("n") > 0, whole).otherwise(F.lit(0)).cast("long").alias("fingerprint"))


def likeness(a: Column, b: Column) -> Column:
    """Estimated cosine of two texts' term counts, from 0 to 1, by the angle that the differing bits show."""
    return F.greatest(F.lit(0.0), F.cos(F.bit_count(a.bitwiseXOR(b)) * F.lit(3.141592653589793 / BITS)))


def within_radius(queries: DataFrame, prints: DataFrame, radius: int = 3, blocks: int = 6) -> DataFrame:
    """(query, match, distance) for all fingerprints of `prints` within `radius` bits of each query.

    Both tables have a column `fingerprint`; equal fingerprints are compared once.  A pair is
    found in the first table in which it agrees and skipped in the others.  More blocks make
    longer keys, which larger collections need, and more tables.
    """
    edges = [BITS * i // blocks for i in range(blocks + 1)]
    masks = [((1 << (b - a)) - 1) << a for a, b in zip(edges, edges[1:])]
    tables = [sum(x) for x in combinations(masks, blocks - radius)]
    signed = [t - (1 << 64) if t >= 1 << 63 else t for t in tables]

    def keyed(df: DataFrame, name: str) -> DataFrame:
        each = F.posexplode(F.array(*[F.col("fingerprint").bitwiseAND(F.lit(t)) for t in signed])).alias("table", "key")
        return df.select("fingerprint").distinct().select(F.col("fingerprint").alias(name), each)

    a, b = keyed(queries, "query"), keyed(prints, "match")
    differ = F.col("query").bitwiseXOR(F.col("match"))
    earlier = F.lit(False)
    for i, t in enumerate(signed):
        earlier = earlier | ((F.lit(i) < F.col("table")) & (differ.bitwiseAND(F.lit(t)) == 0))
    found = a.join(b, ["table", "key"]).where((F.bit_count(differ) <= radius) & ~earlier)
    return found.select("query", "match", F.bit_count(differ).alias("distance"))


def ordered(docs: DataFrame) -> DataFrame:
    """(doc_id, text, key, tie): null texts are empty, null ids come first, rows of one id go by a hash of their text."""
    text = F.coalesce("text", F.lit(""))
    key = F.coalesce(F.col("doc_id").cast("long"), F.lit(-(1 << 63)))
    return docs.select("doc_id", text.alias("text"), key.alias("key"), F.xxhash64(text).alias("tie"))


def range_starts(rows: DataFrame, pieces: int) -> list[int]:
    """First keys of about `pieces` ranges with equally many rows."""
    share = [i / pieces for i in range(pieces)]
    found = rows.agg(F.percentile_approx("key", share, max(10_000, 4 * pieces)).alias("cuts"), F.min("key").alias("least")).first()
    return sorted({found["least"], *found["cuts"]}) if found["cuts"] else [0]


def with_next(rows: DataFrame, starts: list[int], column: str, name: str) -> DataFrame:
    """Adds `name`, the value of `column` in the row that follows by key and tie; after the last comes the first.

    The first row of a range is also sent to the range before it, so each range is ordered on its own.
    """
    # Two steps of about sqrt(ranges) comparisons find a row's range.
    width = max(1, int(len(starts) ** 0.5))
    groups = [starts[i : i + width] for i in range(0, len(starts), width)]
    array = lambda xs: F.array(*[F.lit(x).cast("long") for x in xs])
    group = F.size(F.filter(array([g[0] for g in groups]), lambda x: x <= F.col("key")))
    members = F.element_at(F.array(*[array(g) for g in groups]), F.col("_group"))
    inside = F.size(F.filter(members, lambda x: x <= F.col("key")))
    placed = rows.withColumn("_group", group).withColumns(
        {"_range": (F.col("_group") - 1) * width + inside - 1, "_first": F.array_contains(members, F.col("key"))}
    )
    before = F.when(F.col("_range") == 0, len(starts) - 1).otherwise(F.col("_range") - 1)
    own = F.struct(F.col("_range").alias("range"), F.lit(False).alias("guest"))
    guest = F.struct(before.alias("range"), F.lit(True).alias("guest"))
    sent = placed.withColumn("_to", F.explode(F.when(F.col("_first"), F.array(own, guest)).otherwise(F.array(own))))
    order = Window.partitionBy("_to.range").orderBy("_to.guest", "key", "tie")
    return sent.withColumn(name, F.lead(column).over(order)).where("not _to.guest").select(*rows.columns, name)


def edited_fingerprints(docs: DataFrame, pieces: int) -> DataFrame:
    """Fingerprints of every text and of its edited form, which ends in the beginning of the next document.

    The last half of a text, rounded down, gives way to as many characters of the next one
    by doc_id, or all it has.  One row per document, repeated rows included.
    """
    rows = ordered(docs)
    starts = range_starts(rows, pieces)
    size = F.length("text")
    half = F.floor(size / 2).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), size - half), F.substring("next_text", F.lit(1), half))
    texts = with_next(rows, starts, "text", "next_text").select(
        F.monotonically_increasing_id().alias("row"), "doc_id", "key", "tie", size.cast("long").alias("n_chars"), "text", edited.alias("edited")
    )
    keys = ["row", "doc_id", "key", "tie", "n_chars", "edited_sha256"]
    kinds = F.explode(F.array(F.struct(F.lit(0).alias("kind"), "text"), F.struct(F.lit(1).alias("kind"), F.col("edited").alias("text"))))
    each = texts.withColumn("edited_sha256", F.sha2("edited", 256)).select(*keys, kinds.alias("t")).select(*keys, "t.kind", "t.text")
    found = fingerprints(each, [*keys, "kind"])
    of = lambda kind: F.max(F.when(F.col("kind") == kind, F.col("fingerprint")))
    both = found.groupBy(*keys).agg(of(0).alias("fingerprint"), of(1).alias("edited_fingerprint")).drop("row")
    return with_next(both, starts, "fingerprint", "next_fingerprint")
