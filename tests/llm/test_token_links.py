"""Token links against a plain loop over whole texts, with both tokenizers run on the whole text."""

import hashlib
import os
from collections import Counter, defaultdict

import numpy as np
import pytest

from innkeep.llm import token_links
from innkeep.llm.queries import ALIGNED_FILES


@pytest.fixture(scope="module")
def definitions():
    return tuple(open(os.path.join(os.environ["TOKENIZER_DIR"], name), "rb").read() for name in ALIGNED_FILES)


TEXTS = [
    "Plain words, then more words.", "", None, " leading and  double   spaces ", "tab\there\nline \n new\r\n", "café naïve 中文字符 \U0001f600\U0001f600",
    "a ▁ sign", "<s> </s> <0x41> <|endoftext|> are plain text here", "no break   space ", "x" * 5000, "unbelievable antidisestablishmentarianism " * 400,
    "it's 12345 !!!???  ...", "Plain words, then more words.", " ", "\x00 zero", "́combining é",
]


def _groups(model, text):
    """Token ids of A and B between common ends, or nothing if the tokens do not spell the text."""
    if not text:
        return []
    a, b = model.a.encode_ordinary(" " + text), model.b.encode(text)
    spelt = [[model.a.decode_single_token_bytes(i) for i in a], [model.bytes_b[i] for i in b]]
    if any(b"".join(x) != (" " + text).encode() for x in spelt):
        return []
    ends = [np.cumsum([len(t) for t in x]).tolist() for x in spelt]
    groups, i, j = [], 0, 0
    for cut in sorted(set(ends[0]) & set(ends[1])):
        k, m = ends[0].index(cut) + 1, ends[1].index(cut) + 1
        groups.append((a[i:k], b[j:m]))
        i, j = k, m
    return groups


def test_links_equal_a_plain_loop(spark, definitions):
    model = token_links.TokenizerPair(definitions)
    rows = [(i, t, "x") for i, t in enumerate(TEXTS)] + [(None, "no id", None), (3, TEXTS[3], "x")]
    groups = [_groups(model, t) for _, t, _ in rows]
    links = [[(x, y) for a, b in g for x in a for y in b] for g in groups]
    count = Counter(pair for found in links for pair in set(found))
    highest = defaultdict(int)
    for (x, _), n in count.items():
        highest[x] = max(highest[x], n)
    expected = []
    for (doc, _, _), g, found in zip(rows, groups, links):
        written = ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in g)
        expected.append((
            doc, sum(len(a) for a, _ in g), sum(len(b) for _, b in g), len(g), len(found), sum(count[p] == highest[p[0]] for p in found),
            sum(count[p] for p in found), hashlib.sha256(written.encode()).hexdigest() if g else "",
        ))
    docs = spark.createDataFrame(rows, "doc_id long, text string, chunk string").repartition(3)
    got = token_links.token_links(docs, *definitions).collect()
    assert sorted(map(tuple, got), key=repr) == sorted(expected, key=repr)
    assert sum(not g for g in groups) == 3  # null, empty, and the text with the sign that stands for a space


def test_the_byte_vocabulary_gives_the_ids_of_its_other_file(definitions):
    from tokenizers import Tokenizer

    other = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    other.encode_special_tokens = True
    model = token_links.TokenizerPair(definitions)
    for text in filter(None, TEXTS):
        assert model.a.encode_ordinary(" " + text) == other.encode(" " + text, add_special_tokens=False).ids


def test_no_documents_give_no_rows(spark, definitions):
    assert token_links.token_links(spark.createDataFrame([], "doc_id long, text string"), *definitions).count() == 0


@pytest.mark.parametrize("stride", [1, 7, 2048])
def test_groups_do_not_depend_on_where_lanes_start(stride):
    chance = np.random.default_rng(4)
    tokens = []
    sizes = [int(n) for n in chance.integers(0, 60, 50)]
    for _ in range(2):
        ends = [np.unique(np.append(chance.integers(1, n + 1, n // 2), n)) if n else np.zeros(0, int) for n in sizes]
        before = np.cumsum([0, *sizes])
        tokens.append(token_links.Tokens(
            np.zeros(sum(map(len, ends)), int), np.cumsum([0, *map(len, ends)]), np.concatenate([e + b for e, b in zip(ends, before)])))
    a, b = tokens
    found = token_links.aligned_groups(a, b, stride)
    cuts = np.intersect1d(a.last, b.last)
    assert np.array_equal(a.last[found.a1 - 1], cuts) and np.array_equal(b.last[found.b1 - 1], cuts)
    assert np.array_equal(found.a0[1:], found.a1[:-1]) and np.array_equal(found.b0[1:], found.b1[:-1])
