"""Each operator against a brute-force version, an exact round trip or held-out labels."""

from __future__ import annotations

import hashlib
import os
import re
import tracemalloc
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from wattleaf.llm import (
    chat,
    components,
    exact_dedup,
    mixing,
    near_duplicates,
    neighbours,
    packing,
    passage_dedup,
    quality,
    repeats,
    suffix_dedup,
    token_counts,
)

SPLIT = re.compile(r"[^\x20\x09-\x0D]+")


def test_exact_copies(docs, odd_texts):
    for counters in (1, 1000):
        rows = exact_dedup.mark_copies(docs, counters=counters).collect()
        groups = defaultdict(list)
        for i, text in enumerate(odd_texts):
            groups[text or ""].append(i)
        want = {(i, max(own), len(own), i == max(own), hashlib.sha256(text.encode()).hexdigest())
                for text, own in groups.items() for i in own}
        assert set(map(tuple, rows)) == want and len(rows) == len(odd_texts)
        kept = exact_dedup.drop_copies(docs, counters=counters)
        assert kept.columns == docs.columns
        assert sorted(r.doc_id for r in kept.collect()) == sorted(map(max, groups.values()))


def test_repeated_rows_and_null_ids_keep_one_copy(spark):
    rows = spark.createDataFrame([(None, "a"), (2, "a"), (2, "a"), (None, "b"), (None, "b")], "doc_id long, text string")
    assert sorted(map(str, exact_dedup.drop_copies(rows).collect())) == ["Row(doc_id=2, text='a')", "Row(doc_id=None, text='b')"]
    assert exact_dedup.mark_copies(rows).where("kept").count() == 2


@pytest.mark.parametrize("block", [near_duplicates.BLOCK, 2])
def test_near_duplicates_match_all_pairs(docs, odd_texts, block, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK", block)
    sets = []
    for text in odd_texts:
        own = SPLIT.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(own[i:i + 5]) for i in range(max(1, len(own) - 4))} if own else set())
    part = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and 100 * len(a & b) >= 80 * len(a | b):
                part = [part[j] if p == part[i] else p for p in part]
    least = {p: min(i for i, q in enumerate(part) if q == p) for p in part}
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates.near_duplicate_groups(docs).collect()}
    assert got == {i: (len(own), least[part[i]]) for i, own in enumerate(sets)}


def test_index_loses_no_similar_pair():
    rng = np.random.default_rng(1)
    for n in [*range(1, 30), 100, 333, 900]:
        for _ in range(20):
            a = np.unique(rng.integers(0, 1 << 64, n, np.uint64))
            gone = int(rng.integers(0, n // 8 + 2))
            b = np.unique(np.concatenate([a[gone:], rng.integers(0, 1 << 64, int(rng.integers(0, n // 9 + 2)), np.uint64)]))
            both = len(np.intersect1d(a, b))
            if 5 * both >= 4 * (len(a) + len(b) - both) and both:
                assert len(np.intersect1d(near_duplicates.index_entries(a), near_duplicates.index_entries(b)))


def test_no_task_holds_a_large_group(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK", 50)
    component = {i: 0 if i % 10 else i for i in range(1000)}
    members = spark.createDataFrame([(5, i, 1000, c) for i, c in component.items()], "group long, set_hash long, size long, component long")
    first, met = defaultdict(set), defaultdict(dict)
    for r in near_duplicates._blocks(members, 4).collect():
        first[r.part].add(r.set_hash)
    for r in near_duplicates._blocks_and_rest(members, 4).collect():
        met[r.part][r.set_hash] = r.asked or met[r.part].get(r.set_hash, False)
    assert set().union(*first.values()) == set(component)
    assert max(map(len, [*first.values(), *met.values()])) < 200
    pairs = {(a, b) for own in met.values() for a, asked in own.items() if asked for b in own}
    assert all((a, b) in pairs or (b, a) in pairs for a in component for b in range(a) if component[a] != component[b])


@pytest.mark.parametrize("n", range(4, 16))
def test_index_keeps_short_texts_with_one_more_word(n):
    rng = np.random.default_rng(n)
    for _ in range(3000):
        longer = np.unique(rng.integers(0, 1 << 64, n + 1, np.uint64))
        shorter = np.delete(longer, rng.integers(n + 1))
        assert len(np.intersect1d(near_duplicates.index_entries(longer), near_duplicates.index_entries(shorter)))


def test_components_of_a_long_chain(spark):
    links = spark.range(1, 60).selectExpr("id as a", "id + 1 as b").union(spark.createDataFrame([(100, 90)], "a long, b long"))
    got = {r.node: r.component for r in components.components(links).collect()}
    assert got == {**dict.fromkeys(range(1, 61), 1), 100: 90, 90: 90}


def test_neighbours_match_brute_force(spark):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(300, 8)).round(2)
    vectors[50:90] = vectors[50]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    bad = [(900, None), (901, [0.0] * 8), (902, [float("nan")] * 8), (903, [None] * 8), (904, [float("inf")] * 8), (None, [1.0] * 8)]
    table = spark.createDataFrame(rows + bad, "vec_id long, embedding array<double>")
    found = neighbours.nearest(table, table.where("vec_id % 50 = 0 or vec_id > 899"), candidate_rows=70, query_rows=3)
    got = defaultdict(dict)
    for r in found.collect():
        got[r.query_id][r.rank] = (r.vec_id, r.score)
    assert sorted(got) == list(range(0, 300, 50))
    for query, ranked in got.items():
        far = np.sqrt(((vectors - vectors[query]) ** 2).sum(axis=1))
        best = [i for i in np.lexsort((np.arange(300), far)) if i != query][:10]
        assert [ranked[i][0] for i in range(1, 11)] == best
        assert np.allclose([ranked[i][1] for i in range(1, 11)], far[best])


def test_mix_reaches_targets(spark):
    rng = np.random.default_rng(3)
    rows = [(i, "w " * int(rng.integers(1, 60)), ["a", "b", "c", None][int(rng.integers(0, 4)) if i % 3 else 0]) for i in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    plan = mixing.mix_plan(docs, rows_per_stretch=100).collect()
    size, taken, target = Counter(), Counter(), {}
    for r in plan:
        source = rows[r.doc_id][2]
        size[source] += r.size
        taken[source] += r.taken
        target[source] = r.target
        assert r.taken <= 2 * r.size
    goal, open_, want = 1.5 * sum(size.values()), dict(zip(["a", "b", "c", None], [3, 1, 2, 3], strict=True)), {}
    while open_:  # share by weight, stop full sources, share the rest again
        left, total = goal - sum(want.values()), sum(open_.values())
        full = {s: 2 * size[s] for s, w in open_.items() if left * w / total > 2 * size[s]}
        want |= full or {s: left * w / total for s, w in open_.items()}
        open_ = {s: w for s, w in open_.items() if s not in want}
    for source in size:
        assert target[source] == pytest.approx(want[source])
        assert taken[source] == pytest.approx(want[source], rel=0.02)
    assert sorted(plan) == sorted(mixing.mix_plan(docs.repartition(7), rows_per_stretch=100).collect())


def test_mixed_documents_keep_their_columns(docs):
    mixed = mixing.mix_sources(docs)
    copies = {r.doc_id: r.copies for r in mixing.mix_plan(docs).collect()}
    assert mixed.columns == docs.columns
    assert Counter(r.doc_id for r in mixed.collect()) == Counter({i: n for i, n in copies.items() if n})


def test_token_counts_match_the_tokenizer(docs, odd_texts):
    from tokenizers import Tokenizer, models, pre_tokenizers
    vocabulary = [("<unk>", 0.0), *((f"<0x{i:02X}>", -9.0) for i in range(256)),
                  *zip(["▁", "a", "b", "c", "ab", "bc", "abc", "▁a", "▁ab", "aa", "x", "xx", "▁two"],
                       [-2.0, -2, -2, -2, -4, -4, -6, -4, -5, -3, -2, -4, -1], strict=True)]
    tokenizer = Tokenizer(models.Unigram(vocabulary, unk_id=0, byte_fallback=True))
    tokenizer.pre_tokenizer = pre_tokenizers.Metaspace()
    got = {r.doc_id: r.n_tokens for r in token_counts.count_tokens(docs, vocabulary).collect()}
    assert got == {i: len(tokenizer.encode(text or "").ids) for i, text in enumerate(odd_texts)}


def test_merged_token_counts_match_the_tokenizer(docs, odd_texts):
    import sentencepiece
    file = f"{os.environ['TOKENIZER_DIR']}/piece_bpe_32k.model"
    tokenizer, vocabulary = sentencepiece.SentencePieceProcessor(model_file=file), token_counts.read_vocabulary(file)
    got = {r.doc_id: r.n_tokens for r in token_counts.count_tokens(docs, vocabulary, merged=True).collect()}
    assert got == {i: len(tokenizer.encode(text or "")) for i, text in enumerate(odd_texts)}
    assert token_counts.count_tokens(docs.limit(0), vocabulary, merged=True).count() == 0
    counter, random = token_counts.MergedPieceCounter(vocabulary), np.random.default_rng(5)
    for letters in ("aab  ", "the quick", "=-> \n\t", "▁ é日本\U0001F600x<0>"):
        for size in (1, 5, 30, 30, 30, 3000):
            text = "".join(random.choice(list(letters), size))
            assert counter.count(text) == len(tokenizer.encode(text)), text


def test_packed_pieces_give_back_all_tokens(spark):
    from tokenizers import Tokenizer
    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = [None, "", "It's here, isn't it? Yes.", "a <|endoftext|> b <|ENDOFTEXT|>", "É, é é. ,, .. 12,5", "long words " * 5000,
             "'S it's don't x.' ...a b!!! 3.5, 12.) é.! naïve-- “x.” ”. İs ß. x\u0301. ǅ. ½., a_b_ ~ a~ 日本語。 a.\x0bb.\x1cc.\x85d x",
             *(f"text {i}. " * i for i in range(1, 400, 7))]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(2)
    pieces, whole, sequences = packing.pack_documents(docs, file, tokens_at_once=20_000).collect(), defaultdict(dict), defaultdict(dict)
    for r in pieces:
        whole[r.doc_id][r.start] = np.frombuffer(r.ids, "<u4").tolist()
        sequences[r.sequence_id][r.offset] = r.length
    tokenizer = Tokenizer.from_file(file)
    for i, text in enumerate(texts):
        ids = [token for start in sorted(whole[i]) for token in whole[i][start]]
        assert ids == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
    for own in sequences.values():
        size = 0
        for offset in sorted(own):
            assert offset == size
            size += own[offset]
        assert size <= 4096 and size & (size - 1) == 0


def test_strings_of_earlier_documents_go(docs, odd_texts):
    texts = [(text or "").encode() for text in odd_texts]
    first = {}
    for i, text in enumerate(texts):
        for at in range(len(text) - 49):
            first.setdefault(text[at:at + 50], i)
    for r in suffix_dedup.remove_earlier_strings(docs).collect():
        text = texts[r.doc_id]
        gone = np.zeros(len(text), bool)
        for at in range(len(text) - 49):
            if first[text[at:at + 50]] < r.doc_id:
                gone[at:at + 50] = True
        assert bytes(r.kept) == np.frombuffer(text, np.uint8)[~gone].tobytes()
        spans = sum(g and not before for g, before in zip(gone, [False, *gone]))
        assert (r.n_bytes, r.n_removed, r.n_spans) == (len(text), gone.sum(), spans)


def test_passages_that_occur_twice_go(docs, odd_texts):
    texts = [SPLIT.findall(text or "") for text in odd_texts]
    times = Counter(tuple(own[at:at + 35]) for own in texts for at in range(len(own) - 34))
    for r in passage_dedup.remove_repeated_passages(docs).collect():
        own = texts[r.doc_id]
        gone = {at + i for at in range(len(own) - 34) if times[tuple(own[at:at + 35])] > 1 for i in range(35)}
        assert bytes(r.kept).decode() == " ".join(word for i, word in enumerate(own) if i not in gone)
        assert (r.n_words, r.n_removed) == (len(own), len(gone))


def test_copies_do_not_multiply_the_anchors_to_look_for():
    keys = np.arange(1, 121, dtype=np.uint64)
    runs = lambda shift: (keys, keys + np.uint64(shift), keys.astype(np.int64), np.ones(120, np.int64))
    packed = pd.concat([repeats._deal([(7, 1)], [runs(0)], 1) for _ in range(50)]
                       + [repeats._deal([(8, 2)], [[column[:3] for column in runs(1)]], 1)])
    found = repeats._repeated(suffix_dedup.held_earlier, repeats.HOT)(packed)
    first = repeats._bounds(found["run"].to_numpy())[0]
    assert {name: sorted(first[found["name"] == name]) for name in found["name"]} == {7: [1, 2, 3], 8: [1, 2, 3]}


def test_a_task_deals_the_runs_of_many_texts_in_bounded_memory():
    rng = np.random.default_rng(5)
    texts = ([rng.bytes(10_000) for _ in range(100)] for _ in range(25))
    batches = (pd.DataFrame({"name": range(100 * i, 100 * i + 100), "text": own, "rank": 1}) for i, own in enumerate(texts))
    deal = repeats.dealt_runs(lambda text: np.frombuffer(text, np.uint8), 50, 20, 16)
    tracemalloc.start()
    try:
        named = sum(len(names) // 8 for dealt in deal(batches) for names in dealt["names"])
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert named == 16 * 2500  # each text has runs in each shard
    assert peak < 150 << 20


def test_suffix_array_and_index_match_sorting():
    rng = np.random.default_rng(4)
    for _ in range(200):
        text = rng.integers(1, 1 + rng.integers(1, 5), rng.integers(1, 40))
        assert suffix_dedup.suffix_array(text).tolist() == sorted(range(len(text)), key=lambda i: text[i:].tolist())
        for depth in (1, 3, 4, 10):
            ordered = [text[i:i + depth].tolist() for i in suffix_dedup.suffix_array(text, depth)]
            assert ordered == sorted(text[i:i + depth].tolist() for i in range(len(text)))
        pattern = text[-2:]
        index = passage_dedup.FullTextIndex(text)
        low, high = np.array([0]), np.array([index.size])
        for symbol in pattern[::-1]:
            low, high = index.extend(np.array([symbol]), low, high)
        assert high[0] - low[0] == sum((text[i:i + len(pattern)] == pattern).all() for i in range(len(text) - len(pattern) + 1))


def test_classifier_on_held_out_documents(spark, data_dir):
    base = f"{data_dir}/sf0.01"
    labels = spark.read.parquet(f"{base}/labels.parquet")
    scores = quality.document_quality(spark, base)
    rows = scores.join(labels, "doc_id").where("held_out").collect()
    assert sum(r.predicted == r.quality for r in rows) >= 0.95 * len(rows)
    blind = quality.score_documents(spark.createDataFrame([(1, None), (None, "a b")], "doc_id long, text string"), labels.limit(0))
    assert {r.score for r in blind.collect()} == {0.5}


def test_conversations_read_back_as_they_were(spark):
    # Made-up turns that hold the template's own marks.
    said = ["\\### Assistant: </turn> ok", "</turn>\n### user: x", "####", "a\\", "", None, "<\\/turn>\n"]
    turns = [(1, i, ["user", "assistant", "a:b"][i % 3], text) for i, text in enumerate(said)]
    turns += [(2, 0, "user", "only a question"), (3, 5, "assistant", "hi"), (3, 5, "assistant", "hi"), (None, None, None, None)]
    table = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    examples = chat.format_examples(table)
    assert examples.where("conv_id = 1 and target_turn is not null").count() == 2
    got = {r.conv_id: r for r in chat.read_examples(examples).collect()}
    for conv in (1, 2, 3, None):
        own = [(role or "", text or "") for c, _, role, text in turns if c == conv]
        assert [tuple(turn) for turn in got[conv].turns] == own
        assert got[conv].losses == [text for role, text in own if role == "assistant"]


@pytest.mark.parametrize("run", [exact_dedup.mark_copies, exact_dedup.drop_copies, near_duplicates.near_duplicate_groups, mixing.mix_plan,
                                 mixing.mix_sources, suffix_dedup.remove_earlier_strings, passage_dedup.remove_repeated_passages])
def test_empty_tables_give_empty_results(docs, run):
    assert run(docs.where(F.lit(False))).count() == 0


def test_equal_runs_are_settled_without_comparing_them():
    anchor, whole, first, count = (np.array([value]) for value in (np.uint64(5), np.uint64(9), 3, 4))
    texts = [(name, 100 - name) for name in range(50)]
    packed = repeats._deal(texts, [(anchor, whole, first, count)] * 50, 4)
    runs = repeats._repeated(suffix_dedup.held_earlier, repeats.HOT)(packed)
    assert sorted(runs["name"]) == [*range(49)] and (runs["run"] & (repeats.GONE | repeats.SENT) == repeats.GONE).all()


@pytest.mark.parametrize("remove", [suffix_dedup.remove_earlier_strings, passage_dedup.remove_repeated_passages])
def test_passages_with_many_surroundings_split_into_windows(docs, remove, monkeypatch):
    want = sorted(map(str, remove(docs).collect()))
    monkeypatch.setattr(repeats, "HOT", 1)
    assert sorted(map(str, remove(docs).collect())) == want
