"""Each operator on small tables against a plain version of what it promises, odd rows included."""

from __future__ import annotations

import hashlib
import math
import os
import re
import string
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from kindred.llm import decontamination, encoding, fm_index, language_model, outliers, packing, passages, quality, simhash, suffix_array, token_shards
from kindred.llm.text import blocks
from kindred.session import new_run_dir
from tests.llm.rows import SCHEMA, documents

ROWS = documents()


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(ROWS, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="module")
def ids():
    """Token ids of every text by the tokenizer itself."""
    from tokenizers import Tokenizer

    own = Tokenizer.from_file(encoding.tokenizer_path())
    return {i: own.encode(t or "", add_special_tokens=False).ids for i, t, *_ in ROWS}


def by_id(frame, key="doc_id"):
    rows = frame.collect()
    found = {r[key]: r for r in rows}
    assert len(found) == len(rows) == len(ROWS)
    return found


def test_encoder_equals_the_tokenizer_on_odd_white_space_and_special_tokens(monkeypatch):
    from tokenizers import Tokenizer

    monkeypatch.setattr(encoding, "RECENT_WORDS", 3)
    own, plain = encoding.Encoder(encoding.tokenizer_path()), Tokenizer.from_file(encoding.tokenizer_path())
    texts = ["a  b\n\n c\t\td  ", "\xa0 x  y \x1c z,\x1c  'sx 12ab <|endoftext|> \r\n\r\n  q", "", "  ", "x\u3000\u3000 y \u2028 z", "a\xa0  b",
             "<|endoftext|>", "a<|endoftext|>b  <|endoftext|> c <|endoftext|>\n\nd <|endoftext |> <|endoftext|><|endoftext|>"]
    for order in (texts, texts[::-1] + ["new words too", *texts]):  # the second time most pieces are known
        block = next(blocks(iter([pa.record_batch([pa.array(order)], names=["text"])])))
        found, bounds = own.encode(block.data, block.bounds)
        for k, text in enumerate(order):
            assert found[bounds[k] : bounds[k + 1]].tolist() == plain.encode(text, add_special_tokens=False).ids
    assert 50256 in found


def test_token_shards_round_trip(spark, docs, ids):
    folder = new_run_dir(spark, "shards")
    segments = token_shards.write_index(token_shards.write_shards(docs, folder, encoding.tokenizer_path()), folder)
    got = by_id(token_shards.read_ids(token_shards.find(docs, folder, segments), folder), "key")
    start = 0
    for i in sorted(ids):
        assert got[i]["start"] == start and np.frombuffer(got[i]["ids"], "<u4").tolist() == [*ids[i], 0]
        start += len(ids[i]) + 1
    unknown = spark.createDataFrame([(-k,) for k in range(1, 50)] + [(None,)], "doc_id long")
    assert token_shards.find(unknown, folder, segments).count() == 0


def test_perfect_hash_gives_every_key_its_own_slot():
    for n in (1, 2, 3, 1000):
        hashes = np.unique(np.random.default_rng(n).integers(0, 1 << 63, n).astype(np.uint64))
        slots = token_shards.find_slots(hashes, token_shards.perfect_hash(hashes), len(hashes))
        assert sorted(slots.tolist()) == list(range(len(hashes)))


def test_packing_loses_no_token(docs, ids):
    pieces = packing.cut_pieces(docs, encoding.tokenizer_path(), with_ids=True).cache()
    packed = packing.pack(pieces)
    rows, of, sequence = packed.collect(), defaultdict(list), defaultdict(list)
    for r in rows:
        of[r["doc_id"]].append(r)
        sequence[r["sequence_id"]].append(r)
        assert r["ids_crc32"] == zlib.crc32(r["ids"])
    for i, expected in ids.items():
        parts = sorted(of[i], key=lambda r: r["start"])
        assert np.frombuffer(b"".join(r["ids"] for r in parts), "<u4").tolist() == [*expected, 1]
    for parts in sequence.values():
        at = 0
        for r in sorted(parts, key=lambda r: r["offset"]):
            assert r["offset"] == at
            at += r["length"]
        assert at <= 2048
    whole = {r["sequence_id"]: r["ids"] for r in packing.sequences(packed).collect()}
    assert all(whole[k] == b"".join(r["ids"] for r in sorted(v, key=lambda r: r["offset"])) for k, v in sequence.items())


def test_packing_plan_uses_each_piece_once_and_leaves_little_padding():
    counts = np.random.default_rng(0).integers(0, 400, 257)
    counts[[0, 7]] = 0, 50_000  # one length is very common
    used, sequences = np.zeros_like(counts), 0
    for combo, times in packing.plan(counts):
        assert sum(combo) <= 256
        np.add.at(used, combo, times)
        sequences += times
    assert used.tolist() == counts.tolist()
    assert (counts * np.arange(257)).sum() > 0.98 * 256 * sequences


def plain_fingerprint(text: str | None) -> int:
    import xxhash

    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    hashes = [xxhash.xxh64_intdigest(" ".join(words[k : k + 4]).encode(), 42) for k in range(max(1, len(words) - 3))] if words else []
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates_equal_all_pairs(docs):
    order = sorted((i, plain_fingerprint(t)) for i, t, *_ in ROWS)
    group = {i: i for i, _ in order}
    for _ in order:
        for i, a in order:
            group[i] = min(group[j] for j, b in order if (a ^ b).bit_count() <= 4)
    got = by_id(simhash.near_duplicates(docs))
    assert {i: (r["fingerprint"], r["component_id"]) for i, r in got.items()} == {i: (f"{f:016x}", group[i]) for i, f in order}


def test_trie_join_links_what_all_pairs_link():
    rng = np.random.default_rng(3)
    centres = rng.integers(0, 1 << 62, 20).astype(np.uint64)
    prints = np.unique(np.concatenate([centres ^ (np.uint64(1) << rng.integers(0, 64, 20).astype(np.uint64)) for _ in range(60)] + [centres]))
    label = simhash.trie_self_join(np.zeros(len(prints)), prints, 4)
    expected = np.arange(len(prints))
    near = np.bitwise_count(prints[:, None] ^ prints[None, :]) <= 4
    while True:
        following = np.where(near, expected[None, :], len(prints)).min(axis=1)
        if (following == expected).all():
            break
        expected = following
    assert label.tolist() == expected.tolist()


def covered(size: int, hits: list[int], length: int) -> list[bool]:
    marked = [False] * size
    for k in hits:
        marked[k : k + length] = [True] * length
    return marked


def covered_by(size: int, spans: np.ndarray) -> list[bool]:
    marked = [False] * size
    for a, b in spans.tolist():
        marked[a:b] = [True] * (b - a)
    return marked


@pytest.mark.parametrize("keep_first", [False, True])
def test_repeated_bytes_equal_all_windows(docs, keep_first):
    length, texts = 400, {i: (t or "").encode() for i, t, *_ in ROWS}
    seen = Counter(t[k : k + length] for t in texts.values() for k in range(len(t) - length + 1))
    got, before = by_id(suffix_array.remove_repeated(docs, length, keep_first)), set()
    for i in sorted(texts):
        t, hits = texts[i], []
        for k in range(len(t) - length + 1):
            window = t[k : k + length]
            if (window in before) if keep_first else seen[window] > 1:
                hits.append(k)
            before.add(window)
        gone = covered(len(t), hits, length)
        kept = bytes(b for b, g in zip(t, gone) if not g)
        runs = sum(g and (k == 0 or not gone[k - 1]) for k, g in enumerate(gone))
        assert (got[i]["n_bytes"], got[i]["n_removed"], got[i]["n_spans"], bytes(got[i]["kept"])) == (len(t), sum(gone), runs, kept)
        assert got[i]["score"] == "own" and got[i]["n_chars"] == len(t.decode())


def test_earlier_words_equal_all_windows(docs):
    length, first = 50, {}
    got = by_id(fm_index.remove_earlier_words(docs, length), "key")
    for i, text, *_ in sorted(ROWS):
        words = (text or "").encode().split()
        gone = covered(len(words), [k for k in range(len(words) - length + 1) if first.setdefault(tuple(words[k : k + length]), i) < i], length)
        kept = b" ".join(w for w, g in zip(words, gone) if not g).decode()
        assert (got[i]["n_words"], got[i]["n_removed"], got[i]["kept_words"]) == (len(words), sum(gone), kept)


def test_a_passage_in_many_surroundings_is_searched_in_parts(spark):
    length, limit = 40, 4_000
    rng = np.random.default_rng(4)
    letters = lambda n: bytes(rng.integers(97, 123, n).astype(np.uint8)).decode()
    passage, phrase = letters(70), letters(12)  # one longer than a window, one shorter
    texts = [letters(60) + (passage if k % 3 else phrase) + letters(60) for k in range(600)]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)

    def search(values, bounds, owner):
        if len(values) > 5 * limit:
            raise MemoryError(f"{len(values)} symbols in one task")
        places = defaultdict(list)
        for s, (a, b) in enumerate(zip(bounds[:-1], bounds[1:])):
            for k in range(b - a - length + 1):
                places[values[a + k : a + k + length].tobytes()].append((s, k))
        found = np.array([x for same in places.values() if len(same) > 1 for x in same], np.int64).reshape(-1, 2)
        return found[:, 0], found[:, 1]

    got = passages.repeated_passages(frame, suffix_array.text_bytes, length, 8, search, "all", limit).collect()
    seen = Counter(t[k : k + length] for t in texts for k in range(len(t) - length + 1))
    assert len(got) == len(texts)
    for r in got:
        t = r["text"]
        gone = covered(len(t), [k for k in range(len(t) - length + 1) if seen[t[k : k + length]] > 1], length)
        assert covered_by(len(t), passages.place_in_text(r["_spans"] or [], len(t))) == gone


@pytest.mark.parametrize("keep_first", [False, True])
def test_divided_groups_give_the_same_passages(docs, monkeypatch, keep_first):
    rows = lambda frame: sorted((tuple(r) for r in frame.collect()), key=str)
    whole = rows(suffix_array.remove_repeated(docs, 100, keep_first)), rows(fm_index.remove_earlier_words(docs, 20))
    monkeypatch.setattr(suffix_array, "SHARD_BYTES", 500)
    monkeypatch.setattr(fm_index, "SHARD_WORDS", 100)
    assert (rows(suffix_array.remove_repeated(docs, 100, keep_first)), rows(fm_index.remove_earlier_words(docs, 20))) == whole


@pytest.mark.parametrize("remove", ["all", "later", "later texts"])
def test_only_the_search_reports_repeats(docs, remove):
    nothing = lambda values, bounds, owner: (np.zeros(0, np.int64), np.zeros(0, np.int64))
    got = passages.repeated_passages(docs, suffix_array.text_bytes, 100, 32, nothing, remove, 10_000)
    assert got.count() == len(ROWS) and got.where("_spans is not null").count() == 0


def test_contamination_equals_all_windows(spark, docs, monkeypatch):
    lower = lambda t: re.sub("[A-Z]", lambda m: m[0].lower(), t or "")
    words = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(t))
    long = max((t or "" for _, t, *_ in ROWS), key=len).split()
    items = [(1, " ".join(long[50:80]).upper().replace("É", "é").replace("Ñ", "ñ")), (20, " ".join(long[70:75])), (3, None), (4, "?!"), (5, " ".join(reversed(long[200:230])))]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    windows = defaultdict(set)
    for i, t in items:
        w = words(t)
        for k in range(max(1, len(w) - 9)) if w else ():
            windows[tuple(w[k : k + 10])].add(i)
    for part_bytes in (decontamination.PART_BYTES, 100):  # in one part, and in several
        monkeypatch.setattr(decontamination, "PART_BYTES", part_bytes)
        got = by_id(decontamination.contamination(docs, benchmark))
        for i, t, *_ in ROWS:
            w, hit, found = words(t), set(), set()
            for size in {len(x) for x in windows}:
                for k in range(len(w) - size + 1):
                    if (x := tuple(w[k : k + size])) in windows:
                        hit.update(range(k, k + size))
                        found |= windows[x]
            digest = hashlib.sha256(",".join(sorted(map(str, found))).encode()).hexdigest()
            r = got[i]
            assert (r["n_words"], r["n_hit"], r["n_items"], r["items_sha256"], r["contaminated"]) == (len(w), len(hit), len(found), digest, bool(hit))
            assert r["n_near_items"] >= r["n_items"]


def test_text_statistics_equal_plain_counts(docs):
    got = by_id(outliers.quality_rules(docs))
    for i, text, *_ in ROWS:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        triples = [tuple(words[k : k + 3]) for k in range(len(words) - 2)]
        often, inside = Counter(triples), set()
        for k, x in enumerate(triples):
            if often[x] > 1:
                inside.update((k, k + 1, k + 2))
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        r = got[i]
        assert (r["n_words"], r["word_chars"], r["n_symbols"]) == (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text))
        assert (r["n_dup_lines"], r["n_repeat_words"]) == (len(lines) - len(set(lines)), len(inside))
        assert r["base_failed"] == (len(words) < 50 or 100 * len(inside) > 50 * len(words)) and not (r["base_failed"] and r["kept"])


def test_outliers_do_not_shift_their_own_standard(spark):
    rng = np.random.default_rng(5)
    rows = [(k, "x", float(a), float(b)) for k, (a, b) in enumerate(rng.normal(size=(300, 2)))] + [(1000 + k, "x", 30.0, -30.0) for k in range(60)] + [(2000, None, 1.0, 1.0)]
    frame = spark.createDataFrame(rows, "id long, g string, a double, b double")
    from pyspark.sql import functions as F

    found = outliers.outlier_distance(frame, [outliers.Feature(F.col("a"), 0.1), outliers.Feature(F.col("b"), 0.1)], ["g"]).collect()
    limit = outliers.chi_square(0.9999, 2)
    assert len(found) == len(rows) and {r["id"] for r in found if r["distance"] > limit} == {1000 + k for k in range(60)}


@pytest.mark.parametrize("spread", [0.0, 0.5])
def test_outliers_are_found_when_they_are_two_fifths_of_a_group(spark, spread):
    from pyspark.sql import functions as F

    rng = np.random.default_rng(6)
    good, junk = rng.normal(size=(300, 2)), np.array([8.0, -8.0]) + spread * rng.normal(size=(200, 2))
    rows = [(k, "x", float(a), float(b)) for k, (a, b) in enumerate(np.concatenate([good, junk]))]
    frame = spark.createDataFrame(rows, "id long, g string, a double, b double")
    found = outliers.outlier_distance(frame, [outliers.Feature(F.col("a"), 0.1), outliers.Feature(F.col("b"), 0.1)], ["g"]).collect()
    limit = outliers.chi_square(0.9999, 2)
    assert len(found) == len(rows) and {r["id"] for r in found if r["distance"] > limit} == set(range(300, 500))


@pytest.mark.parametrize("small", [False, True])
def test_language_model_counts_and_gain(docs, monkeypatch, small):
    if small:  # many blocks, parts and passages
        monkeypatch.setattr(language_model, "BLOCK_TOKENS", 3_000)
        monkeypatch.setattr(language_model, "PART_WORDS", 100)
        monkeypatch.setattr(language_model, "PASSAGE", 64)
    held = {i: i % 5 == 1 for i, *_ in ROWS}
    got = by_id(language_model.score_texts(docs.selectExpr("doc_id", "text", "doc_id % 5 = 1 as held"), "held", passes=3, states=3))
    tokens = {i: (t or "").encode().lower().split() + [None] for i, t, *_ in ROWS}
    counts = Counter(w for i, ws in tokens.items() if not held[i] for w in ws)
    total = sum(counts.values())
    for i, ws in tokens.items():
        base = sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (len(counts) + 1))) for w in ws)
        assert (got[i]["n_tokens"], got[i]["n_known"], got[i]["train_tokens"]) == (len(ws), sum(counts[w] > 0 for w in ws), total)
        assert got[i]["base_score"] == pytest.approx(base) and got[i]["score"] < 0


def test_language_model_scores_alike_however_it_is_divided(docs, monkeypatch):
    rows = docs.selectExpr("doc_id", "text", "doc_id % 5 = 1 as held").unionByName(docs.limit(0).selectExpr("doc_id", "text", "true as held"))
    whole = by_id(language_model.score_texts(rows, "held", passes=2, states=3))
    monkeypatch.setattr(language_model, "BLOCK_TOKENS", 3_000)
    monkeypatch.setattr(language_model, "PART_WORDS", 100)
    monkeypatch.setattr(language_model, "PASSAGE", 16)
    for i, row in by_id(language_model.score_texts(rows, "held", passes=2, states=3)).items():
        assert row["score"] == pytest.approx(whole[i]["score"], rel=2e-3)  # shares are passed on with three digits


def test_language_model_takes_repeated_and_null_ids(spark):
    rows = spark.createDataFrame([(1, "a b", False), (1, "a b", False), (None, "a", None), (None, None, True)], "doc_id long, text string, held boolean")
    got = sorted((r["doc_id"] or 0, r["n_tokens"], r["n_known"], r["train_tokens"]) for r in language_model.score_texts(rows, "held", passes=1, states=2).collect())
    assert got == [(0, 1, 1, 8), (0, 2, 2, 8), (1, 3, 3, 8), (1, 3, 3, 8)]


@pytest.mark.parametrize("passage", [1, 2, 3, 100])
def test_forward_and_backward_recursions_equal_sums_over_all_paths(passage):
    from itertools import product

    rng = np.random.default_rng(2)
    moves, lifts = rng.random((2, 2)), rng.random((4, 2))
    model = language_model.Model(np.array([0.3, 0.7]), moves / moves.sum(axis=1, keepdims=True), np.ones(2), np.ones(2), 2, 2, passage)
    places, sizes = np.array([0, 3, 1, 2, 2, 2, 1, 3, 0, 1]), np.array([5, 1, 4])
    starts, moved, words = np.zeros(2), np.zeros((2, 2)), np.zeros((4, 2))
    logs = model.log_lifts(lifts, places, sizes)
    for own, found in zip(np.split(places, np.cumsum(sizes)[:-1]), logs):
        odds = {p: np.prod([(model.start[p[0]] if t == 0 else model.moves[p[t - 1], p[t]]) * lifts[w, p[t]] for t, w in enumerate(own)]) for p in product((0, 1), repeat=len(own))}
        total = sum(odds.values())
        assert 10**found == pytest.approx(total)
        for path, weight in odds.items():
            starts[path[0]] += weight / total
            for t, w in enumerate(own):
                words[w, path[t]] += weight / total
                if t:
                    moved[path[t - 1], path[t]] += weight / total
    for got, expected in zip(model.expected_counts(lifts, places, sizes), (starts, moved, words)):
        assert got == pytest.approx(expected)


def test_weights_through_a_long_passage_neither_vanish_nor_overflow():
    rng = np.random.default_rng(4)
    moves = rng.random((3, 3)) + 0.01
    model = language_model.Model(np.ones(3) / 3, moves / moves.sum(axis=1, keepdims=True), np.ones(3), np.ones(3), 2, 2)
    likely = 10 ** rng.uniform(-2, 7, (700, 3, 5)).astype(np.float32)
    got = model.through(likely)
    for k in range(5):
        expected = np.diag(likely[0, :, k].astype(float))
        for now in likely[1:, :, k].astype(float):
            expected = expected @ model.moves * now
            expected /= expected.max()
        assert got[k] == pytest.approx(expected, rel=1e-3)


def test_distinct_words_and_their_places():
    words = np.random.default_rng(5).integers(0, 1 << 64, 50, np.uint64)[np.random.default_rng(6).integers(0, 50, 400)]
    for some in (words, words[:1], words[:0]):
        for got, expected in zip(language_model.distinct(some), np.unique(some, return_inverse=True)):
            assert got.tolist() == expected.tolist()


def test_every_state_is_a_distribution_over_known_words_and_an_unknown_one():
    rng = np.random.default_rng(3)
    counts, shares = np.append(rng.integers(1, 5, 50), 0), rng.dirichlet(np.ones(3), 51)
    own = counts[:, None] * shares
    model = language_model.Model(np.ones(3) / 3, np.ones((3, 3)) / 3, own.sum(axis=0), own[counts == 1].sum(axis=0), counts.sum(), 50)
    average = (counts + 0.5) / (counts.sum() + 0.5 * 51)
    assert average @ model.lifts(counts, shares) == pytest.approx(np.ones(3))


def test_quality_ranking_on_held_out_rows(spark):
    # Made up for the test: good rows are plain words, bad ones are full of marks.
    good = [(k, " ".join(f"word{k * j % 17}" for j in range(40)), 1) for k in range(100)]
    bad = [(1000 + k, " ".join(f"word{k * j % 17}###" for j in range(40)), 0) for k in range(40)]
    rows = spark.createDataFrame(good + bad + [(5000, None, None), (None, "some words", 1)], "doc_id long, text string, quality int")
    labels = rows.select("doc_id", "quality")
    model = quality.fit_quality(rows, labels.where(quality.fold("doc_id", 3) != 1))
    scored = {r["doc_id"]: r["score"] for r in quality.score_quality(rows, model).collect()}
    assert all(scored[i] > 0.5 for i, *_ in good) and all(scored[i] < 0.5 for i, *_ in bad) and 0 <= scored[5000] <= 1
    assert quality.fit_quality(rows, labels.where("quality = 1")) is None


def test_quality_learns_from_every_labelled_row(spark):
    # Made up for the test: one good row in a thousand, too few for some groups unless they are in several.
    counts = {0: 12_000, 1: 12}
    frame = spark.range(sum(counts.values())).selectExpr("id as key", "int(id < 12) as label", "array(float(id % 7), float(id < 12)) as features")
    groups = quality.comparison_groups(frame, counts).toPandas()
    sizes = {c: groups[c].str.len() // 8 for c in ("good", "bad")}
    assert len(groups) == 24 and sizes["bad"].sum() == 12_000 and (sizes["good"] == 12).all()

    rng = np.random.default_rng(5)
    good, bad, weights = rng.normal(size=(6, 3)), rng.normal(size=(4, 3)), rng.normal(size=3)
    apart = (good[:, None] - bad).reshape(-1, 3)
    lost = 1 / (1 + np.exp(apart @ weights))
    slope, curve, pairs = quality.pair_sums(good, bad, weights)
    assert slope == pytest.approx(lost @ apart) and curve == pytest.approx((apart.T * (lost * (1 - lost))) @ apart) and pairs == 24

    values = [float(v) for v in rng.integers(0, 900, 3000)]
    scores, order = spark.createDataFrame([(v,) for v in values], "score double"), sorted(values)
    assert [quality.cut_after(scores, k, 3000) for k in (1, 1234, 2999)] == [(order[k - 1] + order[k]) / 2 for k in (1, 1234, 2999)]


def test_quality_weighs_a_mark_that_few_of_many_rows_have(spark):
    # Made up for the test: 40 of 10,050 good rows hold a mark, those whose ids have the largest hashes.
    rows = spark.range(10_100).selectExpr("id as doc_id", "int(id >= 50) as quality", "concat('some words ', id % 9) as text")
    marked = rows.where("quality = 1").orderBy(F.xxhash64("doc_id").desc()).limit(40).select("doc_id", F.lit(" ~").alias("mark"))
    rows = rows.join(marked, "doc_id", "left").selectExpr("doc_id", "quality", "concat(text, coalesce(mark, '')) as text")
    assert quality.fit_quality(rows, rows).weights[string.punctuation.index("~")] > 1e-6


def test_empty_tables(spark, empty):
    folder, path = new_run_dir(spark, "shards"), encoding.tokenizer_path()
    segments = token_shards.write_index(token_shards.write_shards(empty, folder, path), folder)
    benchmark = spark.createDataFrame([], "item_id long, text string")
    results = [
        token_shards.read_ids(token_shards.find(empty, folder, segments), folder), packing.packed_documents(empty, path), simhash.near_duplicates(empty),
        suffix_array.remove_repeated(empty), fm_index.remove_earlier_words(empty), decontamination.contamination(empty, benchmark), outliers.quality_rules(empty),
        language_model.score_texts(empty.selectExpr("doc_id", "text", "false as held"), "held", passes=1), quality.score_quality(empty, None)]
    assert [r.count() for r in results] == [0] * len(results)


def test_queries_over_the_tables(spark, sf0001):
    n = spark.read.parquet(os.path.join(sf0001, "documents.parquet")).count()
    assert outliers.quality_rules_from_tables(spark, sf0001).count() == n
    assert quality.document_quality_from_tables(spark, sf0001).count() == n
