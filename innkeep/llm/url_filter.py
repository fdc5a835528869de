"""Verdicts on page addresses by rules and, where none fits, by the words in them.

Host names often join words ("cheappills").  A unigram model with a Viterbi search splits
each name into its likeliest words.  Word counts come from the pages' own text; a name gets
only the counts of its own substrings, by a join, so no task needs the whole vocabulary.
Multinomial naive Bayes then compares the words with those typical of unwanted sites.
"""

from __future__ import annotations

import math

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from innkeep.operators.admission import ship_package

# Words typical of gambling, adult, pharmacy, advertising and spam hosts.
UNWANTED_WORDS = (
    "ads adserver adult backlinks bet bets betting bingo bonus cams casino cheap cialis click clicks crack dating doubleclick drugs "
    "escort farm free gambling hookup jackpot keygen loan loans lottery meds nude payday pharmacy pills poker popup porn prize "
    "promo replica roulette seo sex slots spam track tracker tracking viagra warez win winner xxx"
).split()
LONGEST = 24           # letters of a word
SEED_SHARE = 0.5       # share of unwanted hosts' words that come from the list; the rest is ordinary language
PRIOR = math.log(0.1 / 0.9)


def host_and_path(url: str = "url") -> tuple[Column, Column]:
    """Host in lower case and path; both empty without '://'."""
    part = lambda i: F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", i), F.lit(""))
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.translate(part(1), upper, upper.lower()), part(2)


def fitting_rule(rules: tuple[tuple[str, str], ...]) -> tuple[Column, Column]:
    """(rule, verdict) of the longest rule that fits columns host and path, else nulls.

    A rule such as ("block", "example.org/es/") fits the host and its subdomains if the path
    starts with the rule's path.
    """
    rule = verdict = None
    for kind, text in sorted(rules, key=lambda r: -len(r[1])):
        host, slash, path = text.partition("/")
        fits = ((F.col("host") == host) | F.col("host").endswith("." + host)) & F.col("path").startswith(slash + path)
        rule = F.when(fits, text) if rule is None else rule.when(fits, text)
        verdict = F.when(fits, kind) if verdict is None else verdict.when(fits, kind)
    return rule, verdict


def names(text: Column) -> Column:
    """Runs of letters in lower case."""
    return F.array_remove(F.split(F.lower(text), r"[^\p{L}]+"), "")


def split_name(name: str, counts: dict[str, int], total: int) -> list[str]:
    """The likeliest words that make up `name`; a stretch without known words costs more with each letter."""
    best = [(0.0, 0)]
    for end in range(1, len(name) + 1):
        options = []
        for start in range(max(0, end - LONGEST), end):
            n = counts.get(name[start:end], 0)
            chance = math.log(n / total) if n else -math.log(total) - 2.3 * (end - start)
            options.append((best[start][0] + chance, start))
        best.append(max(options))
    words, end = [], len(name)
    while end:
        start = best[end][1]
        words.append(name[start:end])
        end = start
    return words[::-1]


def name_scores(found: DataFrame, text: DataFrame) -> DataFrame:
    """(name, words, score) for the distinct names in `found` (name), with word counts from `text` (html).

    The score is the logarithm of how much likelier the words are on an unwanted host.
    """
    ship_package()
    parts = lambda n: F.explode(F.flatten(F.transform(F.sequence(F.lit(1), F.length(n)), lambda i: F.transform(
        F.sequence(F.lit(1), F.least(F.lit(LONGEST), F.length(n) - i + 1)), lambda k: F.substring(n, i, k)))))
    distinct = found.distinct()
    pieces = distinct.select("name", parts(F.col("name")).alias("word")).distinct()
    markup = r"(?s)<(script|style)\b.*?</\1>|<[^>]*>|&\w+;"
    counts = text.select(F.explode(names(F.regexp_replace("html", markup, " "))).alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    total = int((counts.agg(F.sum("n")).first()[0] or 0) + len(UNWANTED_WORDS))
    seeds = list(UNWANTED_WORDS)
    known = pieces.join(counts, "word", "left").withColumn("n", F.coalesce("n", F.lit(0)) + F.col("word").isin(seeds).cast("int"))
    gathered = known.groupBy("name").agg(F.collect_list(F.when(F.col("n") > 0, F.struct("word", "n"))).alias("counts"))
    seed = set(seeds)

    @F.arrow_udf("struct<words:array<string>,score:double>")
    def judge(name: pa.Array, counts: pa.Array) -> pa.Array:
        out = []
        for word, known in zip(name.to_pylist(), counts.to_pylist()):
            n = {x["word"]: x["n"] for x in known}
            words = split_name(word, n, total)
            odds = [math.log(1 - SEED_SHARE + SEED_SHARE / len(seed) * total / n[w]) if w in seed else math.log(1 - SEED_SHARE) / 4 for w in words]
            out.append({"words": words, "score": sum(odds)})
        return pa.array(out, pa.struct([("words", pa.list_(pa.string())), ("score", pa.float64())]))

    return gathered.select("name", judge("name", "counts").alias("j")).select("name", "j.words", "j.score")


def judge_urls(pages: DataFrame, rules: tuple[tuple[str, str], ...]) -> DataFrame:
    """(page_id, host, path, rule, verdict, score) for every row of `pages` (page_id, url, html).

    Without a fitting rule the verdict is block if the words of host and path make an
    unwanted site likelier than not.  An empty host and path is allowed.  The last two
    labels of a host name its registry, not its content, and do not count.
    """
    host, path = host_and_path()
    urls = pages.select("page_id", host.alias("host"), path.alias("path"))
    labels = F.split("host", r"\.")
    own = F.array_join(F.slice(labels, F.lit(1), F.greatest(F.size(labels) - 1, F.lit(1))), " ")
    places = lambda df, column, text: df.select(column).distinct().select(column, F.explode(names(text)).alias("name"))
    hosts, paths = places(urls, "host", own), places(urls, "path", F.col("path"))
    scores = name_scores(hosts.select("name").unionByName(paths.select("name")), pages)
    of = lambda df, column: df.join(scores, "name").groupBy(column).agg(F.sum("score").alias(f"{column}_score"))
    rule, ruled = fitting_rule(rules)
    score = F.coalesce("host_score", F.lit(0.0)) + F.coalesce("path_score", F.lit(0.0)) + PRIOR
    joined = urls.join(of(hosts, "host"), "host", "left").join(of(paths, "path"), "path", "left")
    return joined.select(
        "page_id", "host", "path", rule.alias("rule"),
        F.coalesce(ruled, F.when(score > 0, "block").otherwise("allow")).alias("verdict"), score.alias("score"),
    )
