"""Text operators on small invented rows, against plain versions of the same rule."""

import ctypes
import gzip
import io
import os
import re

import numpy as np
import pyarrow as pa
import pytest

import corpus_pipeline
from innkeep.llm import labelled, main_text, mixing, near_duplicates, packing, quality, simhash, toxicity, url_filter, vector_links, warc
from innkeep.llm.queries import tokenizer_definition
from innkeep.llm.words import split_words

DOCS = "doc_id long, text string, lang string, source string, extra string"
BASE = " ".join(f"word{i} tale{i % 7}" for i in range(60))


@pytest.fixture(scope="module")
def docs(spark):
    """Nulls, an empty text, copies, a repeated row and a long text."""
    rows = [
        (1, BASE, "en", "a", "x"), (2, BASE + " end", "en", "a", None), (3, BASE.upper(), "en", "b", "x"),
        (4, None, None, None, None), (5, "", "en", "b", ""), (6, "alone", "en", None, "x"), (6, "alone", "en", None, "x"),
        (None, "no id here", "en", "a", "x"), (7, "long " * 9000, "en", "c", "x"), (8, " \n\t ", "en", "c", "x"),
    ]
    return spark.createDataFrame(rows, DOCS)


def test_packing_places_every_token_once(docs):
    from tokenizers import Tokenizer

    plain = Tokenizer.from_str(tokenizer_definition())
    rows = packing.pack(docs, tokenizer_definition()).collect()
    expected = sorted(len(plain.encode(r.text or "", add_special_tokens=False).ids) + 1 for r in docs.collect())
    whole = {}
    for r in rows:
        key = (r.doc_id, r.piece) if r.doc_id != 6 else (r.doc_id, r.sequence_id, r.offset)
        whole.setdefault(r.doc_id if r.doc_id != 6 else key, []).append(r.length)
    assert sorted(sum(x) for x in whole.values()) == expected
    sequences = {}
    for r in rows:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for parts in sequences.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= 4096
    assert len(sequences) == -(-sum(expected) // 4096)


def test_words_are_tokenised_as_in_the_whole_text():
    from tokenizers import Tokenizer

    texts = ["It's (fine), isn't it?! A\u0301b \u03a3\u0391\u03a3. x%%% <|endoftext|> 12a\u00a0b", None, "", "caf\u00e9\u2028caf\u00e9..."]
    ids, begins = packing.WordTokenizer(tokenizer_definition())(pa.array(texts), 1)
    plain = Tokenizer.from_str(tokenizer_definition())
    for text, a, b in zip(texts, begins, begins[1:]):
        assert ids[a:b].tolist() == [*plain.encode(text or "", add_special_tokens=False).ids, 1]


def test_plan_fills_gaps_exactly():
    plan = packing.plan_sequences({7: 2, 5: 1, 3: 3, 2: 2, 1: 1}, 10)
    assert plan[:, 3].max() + 1 == 4  # 33 tokens


def plain_groups(rows, width):
    """Sorted (doc_id, set size, component) by comparing every pair of rows, and the sort key."""
    sets = []
    for r in rows:
        w = re.findall(r"[^\x20\x09-\x0D]+", (r.text or "").lower())
        sets.append({tuple(w[i : i + width]) for i in range(max(1, len(w) - width + 1))} if w else set())
    order = sorted(range(len(rows)), key=lambda i: (rows[i].doc_id is not None, rows[i].doc_id or 0))
    root = list(range(len(rows)))
    for i in order:
        for j in order:
            a, b = sets[i], sets[j]
            if a and b and 100 * len(a & b) >= 80 * len(a | b):
                low, high = root[i], root[j]
                root = [low if x == high else x for x in root]
    groups = {}
    for i in order:
        groups.setdefault(root[i], []).append(i)
    least = {i: rows[g[0]].doc_id for g in groups.values() for i in g}
    key = lambda x: tuple((v is not None, v or 0) for v in x)
    return sorted(((rows[i].doc_id, len(sets[i]), least[i]) for i in order), key=key), key


def test_word_ids_equal_the_plain_tokenizer():
    """Made-up texts with marks, digits, contractions, control strings and letters that change when normalised."""
    from tokenizers import Tokenizer

    definition = tokenizer_definition()
    texts = [
        "It's 10.5% of 2,000! don't. a<|endoftext|>. <|startoftext|>", "0 00 a0b x.y.z", "na\u00efve, \u03a3\u0391\u03a3. e\u0301. x.\u0301y",
        "\u00a0x\u2003y. \u0130. \u2160. \u0958. \u6f22,\u5b57", "", None, "x" * 3000 + "." * 50, "\u0660\u0660 \uff10 \ufb01!",
    ]
    ids, begins = packing.WordTokenizer(definition)(pa.array(texts, pa.string()), 1)
    plain = Tokenizer.from_str(definition)
    for text, first, last in zip(texts, begins, begins[1:]):
        assert ids[first:last].tolist() == [*plain.encode(text or "", add_special_tokens=False).ids, 1]


@pytest.mark.parametrize("width", [1, 2, 5])
def test_near_duplicates_equal_brute_force(docs, width):
    expected, key = plain_groups(docs.collect(), width)
    found = near_duplicates.near_duplicates(docs, width=width).collect()
    assert sorted(((r.doc_id, r.n_shingles, r.component_id) for r in found), key=key) == expected


@pytest.mark.parametrize("tile", [4, 512])
def test_copies_just_below_the_limit_meet_in_tiles(spark, monkeypatch, tile):
    """Many edits of one text, most of them too far from each other to be linked."""
    monkeypatch.setattr(near_duplicates, "TILE_ROWS", tile)
    rng = np.random.default_rng(5)
    rows = []
    for i in range(150):
        words = BASE.split()
        for at in rng.choice(len(words), int(rng.integers(3, 9)), replace=False):
            words[at] = f"edit{i}x{at}"
        rows.append((i, " ".join(words), "en", "a", ""))
    docs = spark.createDataFrame(rows, DOCS)
    expected, key = plain_groups(docs.collect(), 2)
    assert 10 < len({x[2] for x in expected}) < 140
    found = near_duplicates.near_duplicates(docs, width=2).collect()
    assert sorted(((r.doc_id, r.n_shingles, r.component_id) for r in found), key=key) == expected


def test_shared_elements_counts_common_elements():
    sets = [{1, 2, 3}, {2, 3, 4}, {9}, {1, 2, 3, 4, 9}]
    row = np.repeat(np.arange(4), [len(x) for x in sets])
    element = np.array([e for x in sets for e in sorted(x)], dtype=np.uint64)
    found = near_duplicates.shared_elements(row, element, np.array([0, 1]), np.array([2, 3]))
    assert found.tolist() == [[0, 3], [0, 3]]


def test_only_copies_are_dropped(spark):
    other, third = BASE.replace("word", "term"), BASE.replace("word", "name")
    rows = [
        (None, "one text"), (None, "another text"), (None, "another text"), (3, "a third text"), (3, "a fourth text"),
        (5, BASE), (5, BASE + " end"), (6, BASE), (7, other), (8, other + " end"), (8, third), (9, None), (9, None),
    ]
    docs = spark.createDataFrame([(i, t, "en", "a", "x") for i, t in rows], DOCS)
    found = corpus_pipeline.drop_near_copies(spark, docs, "")
    assert found.columns == docs.columns
    left = [(r.doc_id, r.text) for r in found.collect()]
    assert len([x for x in left if x[0] == 5]) == 1
    assert sorted((str(x) for x in left if x[0] != 5)) == sorted(map(str, [
        (None, "one text"), (None, "another text"), (3, "a third text"), (3, "a fourth text"), (7, other), (8, third), (9, None),
    ]))


def test_signatures_estimate_similarity():
    rng = np.random.default_rng(1)
    shared, own = rng.integers(0, 1 << 63, 600, dtype=np.uint64), rng.integers(0, 1 << 63, 200, dtype=np.uint64)
    row = np.repeat([0, 1], [700, 700])
    sign = near_duplicates.signatures(row, np.concatenate([shared, own[:100], shared, own[100:]]), 2, 1024)
    assert abs((sign[0] == sign[1]).mean() - 600 / 800) < 0.06


def test_mix_meets_targets_and_limits(docs, spark):
    rows = [(i, "w " * (1 + i % 9), "en", "abcd"[i % 4] if i % 5 else None, "") for i in range(400)]
    found = mixing.copies(spark.createDataFrame(rows, DOCS)).collect()
    assert sum(r.n for r in found) == 400
    taken = {}
    for r in found:
        assert 0 <= r.copies <= 2
        taken[r.source] = taken.get(r.source, 0) + r.copies * r.size * r.n
    targets = {r.source: r.target for r in found}
    assert all(abs(taken[s] - t) <= 9 for s, t in targets.items())
    assert sum(targets.values()) == pytest.approx(1.5 * sum(r.size * r.n for r in found))
    assert sum(r.n for r in mixing.copies(docs).collect()) == docs.count()
    assert mixing.mixed(docs).columns == docs.columns


def test_small_documents_make_up_for_large_ones(spark):
    """One document holds a third of its source, and three hold a tenth each."""
    sizes = [600, 180, 180, 180] + [7 + i % 11 for i in range(55)]
    rows = [(100 * s + i, "w " * n, "en", f"source{s}", "") for s in range(12) for i, n in enumerate(sizes)]
    taken, target = {}, {}
    for r in mixing.copies(spark.createDataFrame(rows, DOCS)).collect():
        assert 0 <= r.copies <= 2
        taken[r.source] = taken.get(r.source, 0) + r.copies * r.size
        target[r.source] = r.target
    assert all(abs(taken[s] - t) <= 0.05 * t for s, t in target.items())


def test_own_columns_survive(spark, docs):
    """Columns named like those that the jobs add for themselves."""
    named = docs.selectExpr("*", "1 AS key", "2 AS _key", "3 AS unit", "4 AS times", "5 AS copy", "6 AS _copies", "7 AS n", "8 AS `row`")
    for found in (mixing.mixed(named), corpus_pipeline.drop_near_copies(spark, named, "")):
        assert found.columns == named.columns
        assert {tuple(r)[5:] for r in found.collect()} == {(1, 2, 3, 4, 5, 6, 7, 8)}


def test_edited_fingerprints(docs):
    rows = {r.doc_id: r for r in simhash.edited_fingerprints(docs, pieces=3).collect()}
    assert len(rows) == 9 and simhash.edited_fingerprints(docs, pieces=3).count() == 10
    assert rows[4].fingerprint == rows[5].fingerprint == rows[8].fingerprint == 0
    assert rows[1].next_fingerprint == rows[2].fingerprint
    assert rows[8].next_fingerprint == rows[None].fingerprint


def test_search_finds_all_within_radius(spark):
    rng = np.random.default_rng(2)
    start = int(rng.integers(0, 1 << 62))
    prints = [start]
    for bits in (1, 2, 3, 4, 5) * 8:
        x = start
        for b in rng.choice(63, bits, replace=False):
            x ^= 1 << int(b)
        prints.append(x)
    df = spark.createDataFrame([(p,) for p in prints], "fingerprint long")
    found = sorted((r.query, r.match) for r in simhash.within_radius(df, df).collect())
    assert found == sorted((a, b) for a in set(prints) for b in set(prints) if (a ^ b).bit_count() <= 3)


def test_linked_vectors_equal_brute_force(spark):
    rng = np.random.default_rng(3)
    center = rng.normal(size=(4, 16))
    x = np.repeat(center, 20, axis=0) + rng.normal(size=(80, 16)) * 0.12
    x[5], x[6] = x[4], 3 * x[4]
    rows = [(i, x[i].tolist(), i % 2) for i in range(80)]
    rows += [(80, None, 0), (81, [0.0] * 16, 0), (82, [float("nan")] * 16, 0), (83, x[4].tolist(), None), (84, [None] * 16, 1)]
    found = vector_links.linked_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int"), tile=9)
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    linked = (unit @ unit.T >= 0.98) & (np.arange(80)[:, None] % 2 == np.arange(80) % 2)
    np.fill_diagonal(linked, False)
    least = vector_links.least_reached(linked)
    expected = [(i, int(linked[i].sum()), int(least[i])) for i in range(80)] + [(i, 0, i) for i in range(80, 85)]
    assert linked.any() and sorted((r.vec_id, r.n_links, r.component_id) for r in found.collect()) == expected


def test_archives_round_trip(spark):
    same = "<p>" + "same " * 300
    # The noise makes gzip store bytes as they are, among them the magic of a member.
    noise = "".join(chr(c) for c in np.random.default_rng(4).integers(0x100, 0x7FF, 3000)) + "\x1f\u008b\x08" * 50
    rows = [(1, "http://a", same), (2, "http://b", same), (3, None, None), (4, "http://c", noise), (5, "http://d\r\nx", "short")]
    manifest, folder = warc.archive(spark.createDataFrame(rows, "page_id long, url string, html string"))
    for step in (100, 1 << 20):
        found = {r.page_id: r for r in warc.read_archives(manifest, folder, step).collect()}
        assert sorted(found) == [1, 2, 3, 4, 5]
        assert (found[1].record_type, found[1].refers_to, found[1].payload) == ("revisit", 2, None)
        assert all(bytes(found[i].payload) == (html or "").encode() for i, _, html in rows if i != 1)


def test_several_tasks_read_archives(spark):
    from pyspark.sql import functions as F

    pages = spark.range(200).select(F.col("id").alias("page_id"), F.lit("http://a").alias("url"), F.repeat(F.lit("text "), 20).alias("html"))
    manifest, folder = warc.archive(pages.repartition(4))
    found = warc.read_archives(manifest, folder, 1000).groupBy(F.spark_partition_id()).count().collect()
    assert len(found) > 1 and sum(r["count"] for r in found) == 200


def test_reader_skips_magic_inside_a_member():
    member = warc.record(1, "u", b"x", "00" * 20, None)
    fake = gzip.compress(b"no record")
    source = pa.PythonFile(io.BytesIO(fake + member + b"\x1f\x8b\x08"), mode="r")
    assert [h["X-Page-ID"] for h, _ in warc.records_in(source, 0, len(fake) + len(member) + 3)] == ["1"]


def test_main_text():
    # An invented page with everything around an article.
    page = """<html><head><title>t</title></head><body><header>Site</header><nav><a href=x>Home</a></nav>
    <article><h1>A title</h1><p>First &amp; longest paragraph of this page, with <a href=y>a link</a>
    and more words.<p>Second paragraph<br>goes on here.</article>
    <div class="comments"><p>I disagree with all of this, and I write a lot about why that is so.</p></div>
    <aside>More</aside><form><p>Mail</p></form><footer>Imprint</footer><script>var a = "<p>";</script>"""
    assert main_text.extract(page) == (
        "A title\n\nFirst & longest paragraph of this page, with a link and more words.\n\nSecond paragraph goes on here."
    )
    assert main_text.extract(None) == main_text.extract("<nav>x</nav>") == ""


LONG = "".join(f"<p>{'many words ' * 50}{i}</p>" for i in range(5))


@pytest.mark.parametrize("wrap", ["<article>%s</article>", "<main><section>%s</section></main>", "<div>%s</div>"])
def test_main_text_keeps_the_whole_article(wrap):
    inside = f"<h1>The title</h1>Bare <b>lead</b> text<p>A short lead.</p><div><section>{LONG}</section></div><p>The end."
    menu = "<ul>" + "<li><a href=x>Elsewhere</a></li>" * 5 + "</ul>"
    found = main_text.extract(f"<body>{menu}{wrap % inside}</body>").split("\n\n")
    assert found[:3] == ["The title", "Bare lead text", "A short lead."]
    assert len(found) == 9 and found[-1] == "The end."


def test_main_text_keeps_short_paragraphs_beside_a_long_list():
    points = "".join(f"<li>{'a point ' * 40}{i}</li>" for i in range(20))
    found = main_text.extract(f"<body><article><p>First.</p><p>Second.</p><ul>{points}</ul><p>Last.</p></article></body>").split("\n\n")
    assert found[:2] == ["First.", "Second."] and found[-1] == "Last." and len(found) == 23


@pytest.mark.parametrize("page", [
    "<html><head><title>t</title><meta charset=x><body><p>Article.</p>",
    "<head><title>t</title><p>Article.</p>",
    "<head><title>t</title>Article.",
    '<p class="ad">Buy<p>Article.',
    '<div><p class="ad">Buy</div>Article.',
    "<div><nav><ul><li>Home</div><p>Article.",
    '<ul><li class="ad"><p>Buy<li>Article.</ul>',
    '<table><tr class="ad"><td>Buy<tr><td>Article.</table>',
    '<table><tr><td class="ad"><p>Buy<td>Article.</table>',
    "<nav><a href=x>Home</span></a> Menu</nav>Article.",
])
def test_unwanted_elements_end_without_an_end_tag(page):
    assert main_text.extract(page) == "Article."


@pytest.mark.parametrize("page", [
    '<div class="content has-sidebar"><h1>Title</h1><p>Article.</div>',
    '<div id="page" class="no-comments"><h1>Title</h1><p>Article.</div>',
    '<div class="article-header"><h1>Title</h1></div><p>Article.',
    '<div class="widget"><article><h1>Title</h1><p>Article.</article></div><p class="ad">Buy this and that and more of it',
    '<div class="social"><h1>Title</h1><p>Article.</div><div class="ad_300x250">Buy</div>',
    '<h1>Title</h1><p class="share-price">Article.<p class="comments-area">I see',
])
def test_names_do_not_drop_the_article(page):
    assert main_text.extract(page) == "Title\n\nArticle."


def test_unwanted_names():
    unwanted = "ad AD-slot ad_300x250 banner2 cookie-banner comment-list site-header sidebar-left navigation"
    assert all(map(main_text.unwanted_name, unwanted.split()))
    wanted = "has-sidebar no-comments with-footer-bar article-header entry-header share-price header-text content lead 12"
    assert not any(map(main_text.unwanted_name, wanted.split()))


def test_url_filter(spark):
    urls = ["https://WWW.Example.org/es/1?q", "http://cheappills.example.net/en/1", "http://gardens.example.net/en/1", None, "nothing", "x://a.org"]
    text = "<p>" + "gardens and more gardens " * 500  # ordinary language to compare with
    pages = spark.createDataFrame([(i, u, text) for i, u in enumerate(urls)], "page_id long, url string, html string")
    rules = (("allow", "org/"), ("block", "example.org/es/"))
    found = [(r.host, r.path, r.rule, r.verdict) for r in url_filter.judge_urls(pages, rules).orderBy("page_id").collect()]
    assert found == [
        ("www.example.org", "/es/1", "example.org/es/", "block"), ("cheappills.example.net", "/en/1", None, "block"),
        ("gardens.example.net", "/en/1", None, "allow"), ("", "", None, "allow"), ("", "", None, "allow"), ("a.org", "", None, "allow"),
    ]


def test_ordinal_grades():
    texts = [f"{'good ' * g}{'bad!! ' * (4 - g)}w{i}" for i in range(60) for g in (0, 2, 4)]
    grade = np.tile([0, 1, 2], 60)
    words = split_words(pa.array(texts))
    model = quality.fit_grades(quality.text_features(words), grade, np.ones(len(grade)), 3)
    score = quality._Scorer(model["w"])(pa.array(texts))
    assert (np.diff(model["cuts"]) > 0).all()
    assert (np.searchsorted(model["cuts"], score) == grade).mean() > 0.95


def test_rare_abuse_enters_the_dictionary():
    # Invented words: one stands in 8 of 400 toxic documents and nowhere else, one is as rare but found in both kinds.
    toxic = [{"common", f"t{i}"} | ({"rareslur", "neutral"} if i < 8 else set()) for i in range(400)]
    ordinary = [{"common", f"o{i}"} | ({"neutral"} if i < 60 else set()) for i in range(3000)]
    assert toxicity.train_dictionaries(toxic, ordinary)[1].split() == ["rareslur"]


def test_classifiers_on_held_out_labels(spark, data_root):
    from innkeep.llm.queries import grade_documents, score_toxicity

    base = os.path.join(data_root, "sf0.1")
    labels = spark.read.parquet(f"{base}/labels.parquet")
    langs = spark.read.parquet(f"{base}/documents.parquet").select("doc_id", "lang")
    scored = score_toxicity(spark, base).join(labels, "doc_id").join(langs, "doc_id")
    toxic = scored.where("held_out").select("toxic", "predicted", "lang").collect()
    assert sum(r.toxic == r.predicted for r in toxic) / len(toxic) > 0.95
    for lang in ("en", "de", "fr", "es"):
        found = [r.predicted for r in toxic if r.toxic and r.lang == lang]
        assert sum(found) / len(found) > 0.8, lang
    junk = grade_documents(spark, base).join(labels, "doc_id").where("held_out").select("quality", "kept").collect()
    assert sum(r.quality == r.kept for r in junk) / len(junk) > 0.97


def test_empty_tables(spark, docs):
    none = docs.limit(0)
    assert packing.pack(none, tokenizer_definition()).count() == 0
    assert near_duplicates.near_duplicates(none).count() == 0
    assert mixing.copies(none).count() == 0
    assert simhash.edited_fingerprints(none, 4).count() == 0
    model = toxicity.fit_toxicity(none, spark.createDataFrame([], "doc_id long, toxic int"))
    assert docs.select(toxicity.toxicity(docs, model)).count() == 10


@pytest.mark.parametrize("page, found", [
    ("<body><form><div><p>%s</p><input><p>%s</p></div></form></body>", 2), ("<body><form><article><p>%s</p><p>%s</p></article></form></body>", 2),
    ("<body><header>Site</header><main><header><h1>%s</h1></header><p>%s</p></main></body>", 2),
    ("<body><div><header>Site</header><div><header><h1>%s</h1></header><p>%s</p></div></div></body>", 2),
    ("<body><form><label>Name</label><input><label>%s</label></form><p>%s</p></body>", 1), ("<body><form><label>%s %s</label></form></body>", 0),
])
def test_main_text_keeps_forms_and_headers_that_hold_the_article(page, found):
    texts = ["A title or a first paragraph.", "The rest of the article, which is longer than that. " * 3]
    assert main_text.extract(page % tuple(texts)) == "\n\n".join(t.strip() for t in texts[2 - found :])


def test_scores_do_not_depend_on_how_a_batch_is_cut(monkeypatch):
    from innkeep.llm import words

    texts = pa.array([BASE, None, "", "short", BASE * 3])
    whole = words.by_slice(texts, lambda part: np.array(part.to_pylist(), dtype=object))
    monkeypatch.setattr(words.slices, "__defaults__", ("text", 100))
    assert words.by_slice(texts, lambda part: np.array(part.to_pylist(), dtype=object)).tolist() == whole.tolist() == texts.to_pylist()
    assert len(words.by_slice(pa.array([], pa.string()), len)) == 0


@pytest.mark.skipif(not hasattr(ctypes.CDLL(None), "malloc_trim"), reason="the C library has no way to return memory")
def test_fitting_leaves_no_freed_memory_behind():
    def resident():
        with open("/proc/self/statm") as f:
            return int(f.read().split()[1]) * os.sysconf("SC_PAGE_SIZE") >> 20

    @labelled.returns_memory
    def fit():
        return [bytes(2000) for _ in range(100_000)][::1000]  # what stays keeps the C library from shrinking its heap

    before = resident()
    kept = fit()
    assert len(kept) == 100 and resident() - before < 50
