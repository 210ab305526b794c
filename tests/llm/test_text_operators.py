"""Resampling, spelling groups and page texts against plain versions on small tables."""

from __future__ import annotations

import hashlib
import math
import re
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from wattleaf.llm import main_text, mixing, resampling, spelling

SAMPLE = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def features(text):
    words = SAMPLE.findall(lower(text))
    return [zlib.crc32(" ".join(words[i:i + n]).encode()) % resampling.BUCKETS
            for n in (1, 2, 3) for i in range(len(words) - n + 1)]


@pytest.mark.parametrize("at_once", [resampling.WORDS_AT_ONCE, 7])
def test_drawn_documents_match_the_formula(spark, docs, odd_texts, at_once, monkeypatch):
    monkeypatch.setattr(resampling, "WORDS_AT_ONCE", at_once)
    target = [odd_texts[7], None, "Two WORDS two"]
    own = [features(text) for text in odd_texts]
    s, t = Counter(b for f in own for b in f), Counter(b for text in target for b in features(text))
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1) * (s.total() + 10000.0) / ((s[b] + 1) * (t.total() + 10000.0))))
    want = []
    for i, f in enumerate(own):
        h = int(hashlib.sha256(f"42:{i}".encode()).hexdigest()[:8], 16)
        weight = sum(map(gain, f))
        want.append([i, len(f), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), None])
    able = sorted((row for row in want if row[1] >= 57), key=lambda row: (-row[3], row[0]))  # 20 words and more
    for rank, row in enumerate(able[:len(able) * 30 // 100], 1):
        row[4] = rank
    rows = resampling.resample(docs, spark.createDataFrame([(text,) for text in target], "text string"), percent=30)
    assert sorted(map(list, rows.collect())) == want


def test_features_with_equal_keys_stay_apart(monkeypatch):
    monkeypatch.setattr(resampling.xxhash, "xxh64_intdigest", lambda text: len(text) % 2)
    table = resampling.FeatureTable([b"a", b"b", b"a", b"cc", b"dd", b"cc"])
    assert len(set(table.slots)) == 4 and table.slots[0] == table.slots[2] and table.slots[3] == table.slots[5]
    assert table.count[table.slots].tolist() == [2, 1, 2, 2, 1, 2]


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


@pytest.mark.parametrize("block", [spelling.BLOCK, 3])
def test_spelling_groups_match_all_pairs(spark, block, monkeypatch):
    monkeypatch.setattr(spelling.near_words, "__defaults__", (block, 40))
    # Made-up words with typing errors.
    stems = ["Récolte", "meters", "meterss", "metres", "abcab", "ababab", "abababa", "aaaaaa", "aaaaa", "energies", "ènergie"]
    texts = [" ".join(w for i, w in enumerate(stems) for _ in range(1 + (i * n) % 9)) + f" {'xy' * n}zzz7meter-s" for n in range(30)]
    texts += [None, "", "Å×÷ñ ÀBCDE ÀbcdE", texts[3], "long " * 3 + "x" * 5000]
    counts = Counter()
    for i, text in enumerate(texts):
        for word in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            word = lower(word)
            h = zlib.crc32(f"{i}:{word}".encode())
            at = h % len(word)
            counts[word[:at] + word[at + 1:] if h % 5 == 0 else word] += 1
    counts = {w: n for w, n in counts.items() if n >= 3 and len(w) >= 5}
    near = {w: sorted((v for v in counts if one_edit(v, w)), key=lambda v: (-counts[v], v)) for w in counts}
    form = {w: near[w][0] if near[w] and counts[near[w][0]] >= 2 * counts[w] else None for w in counts}

    def root(word):
        return root(form[word]) if form[word] else word

    want = {(w, form[w], root(w), counts[w], len(near[w]), counts.get(form[w])) for w in counts}
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("word", F.lit(1))
    assert any(form.values()) and set(map(tuple, spelling.spelling_groups(table, damage=5).collect())) == want


# Made-up pages of two hosts: one names the roles of its elements, the other does not.
NAMED = """<!DOCTYPE html><html><head><title>{0}</title><script>if (a<b) "</p>"</script></head><body class="has-sidebar">
<header><h1>The site</h1></header><nav><ul><li><a href=/>Home</a><li>News {1}</ul></nav><div class="cookie-notice">We use {1}</div>
<article><header><h1>{0}</h1></header><p>First&nbsp;&amp; <b>bold<br>line<p>Tom &lt;p&gt; {1}<ul><li>one<li>two</ul>
<aside>Aside {1}</aside><form>Name <input></form><!-- note --></article><div id=comments><article class=comment>I say {1}</article></div>
<footer>&copy; {1}</footer>"""
PLAIN = """<body><div><a href=/>Home</a> <a href=/n>News</a></div><div><h2>{0}</h2><p>{1} and more text of this page</p>
<table><tr><td>a {1}<td>b</table><section>Join us</section></div><div><i>All rights</i></div></body>"""


def test_page_texts_leave_out_what_is_not_the_article(spark):
    rows, want = [(None, None, None), (1, "http://a.example", ""), (2, "", "just text")], {None: "", 1: "", 2: "just text"}
    for i in range(10, 20):
        rows.append((i, f"https://A.example:80/{i}", NAMED.format(f"Title {i}", f"word{i}")))
        want[i] = f"Title {i}\n\nFirst & bold line\n\nTom <p> word{i}\n\none\n\ntwo"
        rows.append((i + 10, f"//b.example/{i}?x#y", PLAIN.format(f"Title {i}", f"word{i}")))
        want[i + 10] = f"Title {i}\n\nword{i} and more text of this page\n\na word{i}\n\nb"
    pages = spark.createDataFrame([(*row, "x") for row in [*rows, rows[5]]], "page_id long, url string, html string, tree string")
    got = main_text.extract_texts(pages.repartition(4)).collect()
    assert len(got) == len(rows) + 1
    assert {r.page_id: r.text for r in got} == want
    assert all(r.n_chars == len(r.text) for r in got) and {r.url for r in got} == {row[1] for row in rows}


def test_long_and_broken_pages():
    page = "<article>" + "<div><p>a</p>" * 300 + "</b></ul><p>end &am"
    tree, texts = main_text.page_tree(page)
    assert main_text.main_text(page, tree, main_text.content_nodes(tree)).split("\n\n") == ["a"] * 300 + ["end &am"] == texts
    deep = "<div>" * 5000 + "<p>a<p>b<nav>c</nav>"
    tree, _ = main_text.page_tree(deep)
    assert main_text.main_text(deep, tree, main_text.content_nodes(tree)) == "a\n\nb"
    page = "<main>" + "<h2>t</h2><p>x <table><tr><td>1</table>" * 5000
    tree, _ = main_text.page_tree(page)
    assert main_text.main_text(page, tree, main_text.content_nodes(tree)) == "\n\n".join(["t", "x", "1"] * 5000)


def test_copies_in_a_mix_lie_apart(spark):
    # Made-up texts of one source, which the mix takes twice each.
    rows = spark.createDataFrame([(i, "w " * (i % 50 + 1), "a") for i in range(400)], "doc_id long, text string, source string")
    mixed = mixing.mix_sources(rows, share=2.0).withColumn("at", F.monotonically_increasing_id()).orderBy("at").collect()
    assert len(mixed) == 800
    last = {}
    for r in mixed:
        assert r.at - last.get(r.doc_id, -9) > 2
        last[r.doc_id] = r.at


def test_empty_tables(spark, docs):
    none = docs.where(F.lit(False))
    assert resampling.resample(none, docs).count() == spelling.spelling_groups(none).count() == 0
    assert resampling.resample(docs, none).count() == docs.count()
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    assert main_text.extract_texts(pages).count() == 0
