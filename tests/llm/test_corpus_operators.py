"""The corpus operators against plain Python on small made-up rows, odd ones included."""

from __future__ import annotations

import hashlib
import itertools
import os
import random
import re
import unicodedata
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from storepulse.llm import language_id, line_dedup, mixing, neighbours, packing, quality, sharding, simhash, token_counts, warc

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"
WORD = re.compile(r"[^\x20\x09-\x0D]+")
ODD_TEXTS = [
    None, "", " \n\t ", "one", "two words", "\n\n", "a\n\n b \r\n\x0b", "x" * 30_000, "ÄÖ ß ñ　wide space\x85next\x1cfile",
    "it's  they'll\n\n  <|endoftext|> 'S  12 ½ ٣ é", "word " * 3_000, "Σίσυφος ΟΔΟΣ İstanbul", "🙂🙂 emoji‍", "  lead and trail  ", "½ ² ①", "ａ", "ª²",
]


def rows(texts, start=0):
    return [(i, t, "en", f"s{i % 3}", None if t is None else len(t)) for i, t in enumerate(texts, start)]


@pytest.fixture(scope="module")
def odd(spark):
    """Made-up documents: odd texts, repeated rows, null ids, and columns named like those the operators add."""
    made = rows(ODD_TEXTS) + rows(ODD_TEXTS[3:6], 3) + [(None, "no id", None, None, None), (None, None, None, None, None)]
    extra = {c: F.lit("x") for c in ("row", "key", "text2", "place", "bucket", "shard", "lines", "mix", "key_a", "word", "count")}
    return spark.createDataFrame(made, DOCUMENTS).withColumns(extra)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOCUMENTS)


def file_of(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


# --- near-duplicates ---------------------------------------------------------


def plain_fingerprint(text):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(prints, distance):
    """The smallest member index of each print's component, by comparing all pairs."""
    group = list(range(len(prints)))

    def top(i):
        while group[i] != i:
            i = group[i]
        return i

    for i, j in itertools.combinations(range(len(prints)), 2):
        if (prints[i] ^ prints[j]).bit_count() <= distance:
            a, b = sorted((top(i), top(j)))
            group[b] = a
    return [top(i) for i in range(len(prints))]


def test_fingerprints_follow_their_definition():
    for text in ODD_TEXTS:
        assert simhash.fingerprint_of(None if text is None else text.encode()) == plain_fingerprint(text)


def test_trie_join_finds_the_components_of_all_pairs(spark, monkeypatch):
    rng = random.Random(5)
    centres = [rng.getrandbits(64) for _ in range(12)] + [0]
    prints = {c for c in centres} | {rng.getrandbits(64) for _ in range(150)}
    for c in centres:  # chains of copies, each a few bits from the one before
        for _ in range(25):
            for bit in rng.sample(range(64), rng.randint(1, 5)):
                c ^= 1 << bit
            prints.add(c)
    prints = sorted(prints)
    signed = np.array(prints, np.uint64).view(np.int64).tolist()
    expected = defaultdict(set)
    for p, g in zip(signed, plain_components(prints, 4)):
        expected[g].add(p)
    for cell_rows in (simhash.CELL_ROWS, 3):  # with 3, many band values are cut into chunks
        monkeypatch.setattr(simhash, "CELL_ROWS", cell_rows)
        monkeypatch.setattr(simhash, "FRONTIER", 50 if cell_rows == 3 else 2_000_000)
        monkeypatch.setattr(simhash, "BATCH_ROWS", 40 if cell_rows == 3 else 200_000)
        links = simhash.near_links(spark.createDataFrame([(p,) for p in signed], "print long"), 4)
        found = defaultdict(set)
        for r in simhash.smallest_reachable(links).collect():
            found[r["root"]] |= {r["node"], r["root"]}
        assert sorted(map(sorted, found.values())) == sorted(sorted(g) for g in expected.values() if len(g) > 1)


def test_roots_of_a_long_chain(spark):
    order = list(range(200))
    random.Random(1).shuffle(order)
    links = [(order[i], order[i + 1]) for i in range(199)] + [(500, 501), (7, 7)]
    found = {r["node"]: r["root"] for r in simhash.smallest_reachable(spark.createDataFrame(links, "a long, b long")).collect()}
    assert {found.get(i, 0) for i in order} == {0} and found[501] == 500


def test_near_duplicates_of_odd_rows(odd, empty):
    found = simhash.near_duplicates(odd).collect()
    assert len(found) == odd.count()
    texts = [(r["doc_id"], plain_fingerprint(r["text"])) for r in odd.collect()]
    groups = plain_components([p for _, p in texts], 4)
    least = {g: min((d for (d, _), h in zip(texts, groups) if h == g and d is not None), default=None) for g in groups}
    expected = Counter((d, p, least[g]) for (d, p), g in zip(texts, groups))
    assert Counter((r["doc_id"], r["fingerprint"] % 2**64, r["component_id"]) for r in found) == expected
    assert simhash.near_duplicates(empty).count() == 0


# --- lines -------------------------------------------------------------------


def plain_lines(docs, min_documents):
    keys = lambda t: [re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(" \t\n\r\x0b\x0c")) for line in (t or "").split("\n")]
    found = Counter(k for t in docs for k in set(keys(t)))
    out = []
    for t in docs:
        stay = [line for line, k in zip((t or "").split("\n"), keys(t)) if not k or found[k] < min_documents]
        out.append((len(keys(t)), len(keys(t)) - len(stay), "\n".join(stay)))
    return out


def test_shared_lines_go_from_every_document(spark):
    rng = random.Random(3)
    pool = [f" Line {i} É\t" for i in range(30)] + ["", " ", "\x0bSAME\x0c", "same"]
    texts = [None, ""] + ["\n".join(rng.choices(pool, k=rng.randint(1, 150))) for _ in range(40)] + ["only here"]
    docs = spark.createDataFrame(rows(texts), DOCUMENTS)
    for least in (3, 20):
        got = {r["doc_id"]: (r["lines"]["total"], r["lines"]["dropped"], r["text"]) for r in line_dedup.without_shared_lines(docs, min_documents=least).collect()}
        assert [got[i] for i in range(len(texts))] == plain_lines(texts, least)


def test_first_occurrence_can_stay(spark):
    docs = spark.createDataFrame(rows(["a\nshared\nshared", "shared\nb", "c\nShared "]), DOCUMENTS)
    got = dict(line_dedup.without_shared_lines(docs, min_documents=3, keep_first=True).select("doc_id", "text").collect())
    assert got == {0: "a\nshared", 1: "b", 2: "c"}


def test_lines_of_odd_rows(odd, empty):
    kept = line_dedup.without_shared_lines(odd, min_documents=100)
    assert kept.count() == odd.count() and set(odd.columns) == set(kept.columns)
    assert Counter(r["text"] for r in kept.collect()) == Counter(r["text"] or "" for r in odd.collect())
    assert line_dedup.without_shared_lines(empty).count() == 0


# --- token counts and packing ------------------------------------------------


def test_token_counts_equal_whole_text_encoding(odd, empty):
    path = file_of("byte_bpe_50k.json")
    whole = token_counts.tokenizer(path)
    expected = Counter(
        (r["doc_id"], len((r["text"] or "").encode()), len(whole.encode(r["text"] or "", add_special_tokens=False).ids)) for r in odd.collect()
    )
    for common in (5, 100_000):
        found = token_counts.count_tokens(odd, path, common_words=common).collect()
        assert Counter((r["doc_id"], r["n_bytes"], r["n_tokens"]) for r in found) == expected
    assert token_counts.count_tokens(empty, path).count() == 0


def test_pre_tokens_never_cut_a_token():
    path = file_of("byte_bpe_50k.json")
    rng = random.Random(11)
    signs = list(" \n\t\r\x0b\x1c\x85\xa0 　​᠎aB'sé1½٣_.!-<|>́🙂") + ["'ll", "  ", "<|endoftext|>", "word"]
    for _ in range(3_000):
        text = "".join(rng.choices(signs, k=rng.randint(1, 14)))
        parts = token_counts.pre_tokens(text, token_counts.special_strings(path))
        assert "".join(parts) == text
        assert sum(token_counts.piece_count(path, parts)) == token_counts.piece_count(path, [text])[0], repr(text)


def test_word_ids_equal_whole_text_ids():
    path = file_of("word_bpe_49k.json")
    whole = token_counts.tokenizer(path)
    rng = random.Random(12)
    signs = list(" \n\t\r\x0b\x1c\x85\xa0 aBΣ'sé1½_.!<|>́🙂İ") + ["'ll", "<|endoftext|>", "Word"]
    texts = ["".join(rng.choices(signs, k=rng.randint(0, 14))) for _ in range(3_000)] + [t for t in ODD_TEXTS if t]
    for text, ids in zip(texts, packing.token_ids(path, [t.encode() for t in texts])):
        assert np.frombuffer(ids, "<u4").tolist() == whole.encode(text, add_special_tokens=False).ids, repr(text)


def check_layout(packed, capacity):
    placed = defaultdict(list)
    for r in packed:
        placed[r["sequence_id"]].append((r["offset"], r["length"]))
    for inside in placed.values():
        at = 0
        for offset, length in sorted(inside):
            assert offset == at
            at += length
        assert at <= capacity
    return len(placed)


def test_pieces_of_odd_rows_are_packed(odd, empty):
    path = file_of("word_bpe_49k.json")
    packed = packing.pack_documents(odd, path, capacity=64).collect()
    sequences = check_layout(packed, 64)
    whole = token_counts.tokenizer(path)
    expected = Counter()
    for r in odd.collect():
        ids = np.array(whole.encode(r["text"] or "", add_special_tokens=False).ids + [0], "<u4")
        for n, at in enumerate(range(0, len(ids), 64)):
            part = ids[at : at + 64]
            expected[r["doc_id"], n, at, len(part), zlib.crc32(part.tobytes())] += 1
    assert Counter((r["doc_id"], r["piece"], r["start"], r["length"], r["ids_crc32"]) for r in packed) == expected
    assert sequences <= -(-sum(k[3] * n for k, n in expected.items()) // 64) + 1
    assert packing.pack_documents(empty, path).count() == 0


def test_partitions_exchange_pieces(spark):
    rng = random.Random(2)
    lengths = [rng.randint(1, 100) for _ in range(3_000)]
    items = spark.createDataFrame(list(enumerate(lengths)), "n long, length long")
    packed = packing.pack(items, 100, partition_rows=300).collect()
    assert Counter(r["length"] for r in packed) == Counter(lengths)
    alone = len(packing.best_fit(sorted(lengths, reverse=True), 100)[2])
    isolated = packing.pack(items, 100, partition_rows=300, max_rounds=1).collect()
    assert check_layout(packed, 100) < check_layout(isolated, 100)
    assert check_layout(packed, 100) <= alone * 1.02


def test_lower_bound_never_exceeds_the_best_packing():
    rng = random.Random(4)

    def best(items, bins):
        if not items:
            return len(bins)
        least = len(items) + len(bins)
        for i in range(len(bins) + 1):
            room = bins[i] if i < len(bins) else 12
            if room >= items[0]:
                least = min(least, best(items[1:], [*bins[:i], room - items[0], *bins[i + 1 :]]))
        return least

    for _ in range(150):
        lengths = [rng.randint(1, 12) for _ in range(rng.randint(1, 6))]
        optimum = best(lengths, [])
        assert packing.lower_bound(np.array(lengths), 12) <= optimum
        assert len(packing.best_fit(sorted(lengths, reverse=True), 12)[2]) >= optimum


# --- sharding and mixing -----------------------------------------------------


@pytest.mark.parametrize("n", [1, 2, 5, 24, 1000, 4097])
def test_permutation_is_a_bijection_with_an_inverse(n):
    out = sharding.permute(np.arange(n), n, seed=7)
    assert sorted(out.tolist()) == list(range(n))
    assert sharding.permute(out, n, seed=7, back=True).tolist() == list(range(n))


def test_shards_are_even_gapless_and_reproducible(spark, odd, empty):
    docs = spark.createDataFrame(rows([f"t{i % 7}" for i in range(500)]), DOCUMENTS)
    dealt = sharding.shard_rows(docs, 24, ["doc_id"]).collect()
    slots = defaultdict(list)
    for r in dealt:
        slots[r["shard"]].append(r["slot"])
    assert all(sorted(s) == list(range(len(s))) for s in slots.values()) and {len(s) for s in slots.values()} == {20, 21}
    again = sharding.shard_rows(docs.repartition(5), 24, ["doc_id"]).collect()
    assert sorted(map(str, dealt)) == sorted(map(str, again))
    assert sharding.shard_rows(odd, 3, ["doc_id", "text"]).count() == odd.count()
    assert sharding.shard_rows(empty, 3, ["doc_id"]).count() == 0


def test_every_prefix_of_the_mixture_has_the_target_weights(spark, odd, empty):
    sizes = {"big": 900, "mid": 300, "small": 40, None: 60}
    made = [(i, "t", "en", s, 1) for i, s in enumerate(s for s, n in sizes.items() for _ in range(n))]
    docs = spark.createDataFrame(made, DOCUMENTS)
    mixed = mixing.mixed(docs, block_docs=2).select("doc_id", "source", "mix.*").collect()
    assert sorted(r["doc_id"] for r in mixed) == list(range(len(made)))
    slots = defaultdict(set)
    for r in mixed:
        assert r["released"] <= r["slot"] < r["deadline"]
        slots[r["slot"]].add((r["source"], r["block"]))
    assert all(len(blocks) == 1 for blocks in slots.values())
    target = {s: n**0.7 / sum(m**0.7 for m in sizes.values()) for s, n in sizes.items()}
    assert {r["source"]: r["share"] for r in mixed} == pytest.approx(target)
    seen = Counter()
    for slot in range(int(min(n / 2 / target[s] for s, n in sizes.items()))):  # until the first source runs out
        seen[next(iter(slots[slot]))[0]] += 1
        assert all(abs(seen[s] - (slot + 1) * target[s]) < 1 for s in sizes)
    weighed = mixing.mixed(docs, weights={"small": 3.0, "big": 1.0}).select("source", "mix.share").distinct().collect()
    assert {r["source"]: r["share"] for r in weighed}["small"] == pytest.approx(0.5)
    assert mixing.mixed(odd).count() == odd.count() and mixing.mixed(empty).count() == 0


def test_small_weights_hold_over_a_long_mixture(spark):
    docs = spark.range(30_003).selectExpr("id AS doc_id", "if(id < 3, 'small', 'big') AS source")
    mixed = mixing.mixed(docs, weights={"big": 0.9999, "small": 0.0001}, block_docs=1).where("source = 'small'").select("mix.*").collect()
    assert all(r["released"] <= r["slot"] < r["deadline"] for r in mixed)
    assert sorted((r["released"], r["deadline"]) for r in mixed) == [(0, 10_000), (10_000, 20_000), (20_000, 30_000)]


def test_more_sources_than_slots_in_a_frame(spark):
    docs = spark.range(4_500).selectExpr("id AS doc_id", "concat('s', id % 1500) AS source")
    mixed = mixing.mixed(docs, block_docs=1).select("source", "mix.slot").collect()
    assert sorted(r["slot"] for r in mixed) == list(range(4_500))


def test_every_source_keeps_to_its_exact_weight():
    rng = random.Random(6)
    for _ in range(60):
        parts = [int(10**9 * rng.random() ** 6) + 1 for _ in range(rng.randint(1, 30))]
        whole, length = sum(parts), rng.randint(50, 3_000)
        taken = mixing.schedule([-(-length * p // whole) for p in parts], parts)
        owner = {slot: i for i, slots in enumerate(taken) for slot in slots}
        assert len(owner) == sum(map(len, taken))
        seen = [0] * len(parts)
        for slot in range(length - len(parts)):
            seen[owner[slot]] += 1
            assert all(abs(n * whole - (slot + 1) * p) < whole for n, p in zip(seen, parts))
        for slots, p in zip(taken, parts):
            assert all(n * whole // p <= slot < -(-(n + 1) * whole // p) for n, slot in enumerate(slots))


def test_blocks_grow_with_the_corpus(spark, monkeypatch):
    monkeypatch.setattr(mixing, "CYCLE_SLOTS", 50)
    docs = spark.range(4_000).selectExpr("id AS doc_id", "if(id % 4 = 0, 'a', 'b') AS source")
    mixed = mixing.mixed(docs).select("source", "mix.*").collect()
    assert len(mixed) == 4_000 and len({r["slot"] for r in mixed}) == 500 and max(r["place"] for r in mixed) == 7
    assert len({(r["source"], r["block"], r["slot"]) for r in mixed}) == 500
    assert all(r["released"] <= r["slot"] < r["deadline"] for r in mixed)


# --- languages and quality ---------------------------------------------------

SYLLABLES = {"aa": "ka lo mi tu re", "bb": "sch ung ver hei ter", "cc": "eau que oir ais ment"}


def invented(lang, words, rng):
    """Made-up text of an invented language."""
    return " ".join("".join(rng.choices(SYLLABLES[lang].split(), k=rng.randint(1, 4))) for _ in range(words))


def test_languages_are_told_apart_on_held_out_texts(spark, odd, empty):
    rng = random.Random(8)
    labelled = [(i, invented(lang, 60, rng), lang, "s", 1) for i, lang in enumerate(["aa", "bb", "cc"] * 60)]
    wrong = [(i, t, "bb" if i % 20 == 0 else lang, s, n) for i, t, lang, s, n in labelled]  # some labels are wrong
    samples = language_id.sample_texts(spark.createDataFrame(wrong, DOCUMENTS), per_language=40)
    assert max(Counter(lang for lang, _ in samples).values()) <= 40
    model = language_id.dictionaries(samples)
    held_out = [(i, invented(lang, 30, rng), lang, "s", 1) for i, lang in enumerate(["aa", "bb", "cc"] * 50)]
    found = spark.createDataFrame(held_out, DOCUMENTS).select("lang", language_id.language(F.col("text"), model).alias("p")).collect()
    assert sum(r["lang"] == r["p"]["lang"] for r in found) >= 0.98 * len(found)
    assert all(0 <= r["p"]["score"] <= 1 for r in found)
    undetermined = odd.select("text", language_id.language(F.col("text"), model).alias("p"))
    for r in undetermined.collect():
        assert (r["p"]["lang"] == "und") == (not any(unicodedata.category(c).startswith("L") for c in r["text"] or ""))
    assert language_id.dictionaries(language_id.sample_texts(empty)) == {}
    assert empty.select(language_id.language(F.col("text"), {})).count() == 0


def test_copies_do_not_crowd_texts_out_of_the_sample(spark):
    copies = spark.range(4_000).selectExpr("concat('text ', id % 8) AS text", "'aa' AS lang")
    samples = language_id.sample_texts(copies, per_language=5)
    assert len(samples) == len(set(samples)) == 5


def plain_measures(text):
    words = WORD.findall(text or "")
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    found = Counter(windows)
    repeated = {i + j for i, w in enumerate(windows) if found[w] > 1 for j in range(3)}
    lines = [line for line in (text or "").split("\n") if WORD.search(line)]
    return len(words), sum(map(len, words)), sum((text or "").count(s) for s in "#*$%&|<>"), len(lines) - len(set(lines)), len(repeated)


def test_measures_of_odd_texts():
    rng = random.Random(6)
    texts = ODD_TEXTS + ["".join(rng.choices(["a ", "b ", "é\n", "# ", "\x0b", "ab"], k=60)) for _ in range(300)]
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    for text in texts:
        found = dict(zip(quality.MEASURES, quality.measure(None if text is None else text.encode())))
        assert tuple(found[n] for n in names) == plain_measures(text), repr(text)


def test_quality_keeps_clean_texts_and_drops_junk(spark, odd, empty):
    rng = random.Random(9)
    clean = [invented("aa", 80, rng).capitalize() + "." for _ in range(120)]
    junk = [" ".join(w + "$$$" for w in invented("aa", 80, rng).split()) for _ in range(15)]
    junk += [invented("bb", 80, rng).upper() for _ in range(15)]
    found = {r["doc_id"]: r for r in quality.judge_quality(spark.createDataFrame(rows(clean + junk + ["too short"]), DOCUMENTS)).collect()}
    assert all(found[i]["kept"] for i in range(120)) and not any(found[i]["kept"] for i in range(120, 151))
    assert found[150]["base_failed"] and not found[120]["base_failed"]
    assert quality.judge_quality(odd).count() == odd.count() and quality.judge_quality(empty).count() == 0


# --- nearest neighbours ------------------------------------------------------


def test_neighbours_reach_their_recall_and_scores_are_exact(spark):
    rng = np.random.default_rng(0)
    points = rng.normal(size=(1_500, 16)).astype(np.float32)
    points[200:400] = points[0] + rng.normal(size=(200, 16)) * 0.01  # a crowd around one vector
    made = [(i, p.tolist()) for i, p in enumerate(points)]
    broken = [(2_000, None), (2_050, [0.0] * 16), (2_100, [None] + [1.0] * 15), (2_150, [float("nan")] * 16), (2_200, [float("inf")] * 16), (None, [1.0] * 16), (2_250, [1.0])]
    vectors = spark.createDataFrame(made + broken + made[:3], "vec_id long, embedding array<float>")
    found = neighbours.nearest(vectors, vectors.where("vec_id % 50 = 0")).collect()
    unit = points.astype(np.float64)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    by_query = defaultdict(list)
    for r in sorted(found, key=lambda r: r["rank"]):
        assert abs(r["score"] - unit[r["query_id"]] @ unit[r["vec_id"]]) < 1e-12
        by_query[r["query_id"]].append(r["vec_id"])
    hits = 0
    for q in range(0, 1_500, 50):
        score = unit @ unit[q]
        score[q] = -2
        hits += len(set(by_query.pop(q)) & set(np.argsort(-score)[:5].tolist()))
    assert hits >= 0.9 * 150 and not by_query


@pytest.fixture(scope="module")
def crowded(spark):
    """Made-up vectors, every third a copy of one, with what 60 queries found and the ids they should find."""
    points = np.random.default_rng(4).normal(size=(6_000, 64)).astype(np.float32)
    points[::3] = points[0]
    vectors = spark.createDataFrame([(i, p.tolist()) for i, p in enumerate(points)], "vec_id long, embedding array<float>")
    found = defaultdict(set)
    for r in neighbours.nearest(vectors, vectors.where("vec_id % 100 = 0")).collect():
        found[r["query_id"]].add(r["vec_id"])
    unit = points / np.linalg.norm(points.astype(np.float64), axis=1, keepdims=True)
    expected = {}
    for q in range(0, 6_000, 100):
        score = (unit * unit[q]).sum(1)
        score[q] = -2
        expected[q] = set(np.lexsort((np.arange(6_000), -score))[:5].tolist())
    return found, expected


def test_copies_do_not_hide_other_neighbours(crowded):
    found, expected = crowded
    others = [q for q in expected if q % 3]
    assert sum(len(found[q] & expected[q]) for q in others) >= 0.9 * 5 * len(others)


def test_copies_find_those_with_the_smallest_ids(crowded):
    found, expected = crowded
    assert all(found[q] == expected[q] for q in expected if q % 3 == 0)


def test_pivots_lie_apart_even_in_a_narrow_cone():
    rng = np.random.default_rng(5)
    cone = np.eye(1, 16) + rng.normal(size=(400, 16)) * 1e-3
    cone[::2] = cone[0]
    cone /= np.linalg.norm(cone, axis=1, keepdims=True)
    pivots = neighbours.spread_pivots(cone, 128)
    assert len(np.unique(pivots, axis=0)) == len(pivots) == 128


def test_few_vectors_find_all_others(spark):
    some = spark.createDataFrame([(i, [1.0, float(i // 2)]) for i in range(4)], "vec_id long, embedding array<float>")
    found = neighbours.nearest(some, some.where("vec_id = 0")).orderBy("rank").collect()
    assert [(r["rank"], r["vec_id"]) for r in found] == [(1, 1), (2, 2), (3, 3)]
    assert neighbours.nearest(some.limit(0), some).count() == 0
    assert neighbours.nearest(some.limit(1), some.limit(1)).count() == 0


# --- web archives ------------------------------------------------------------


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    warc.register(spark)
    long = "<p>é</p>" * 200
    made = [(1, "http://a/", long), (7, "http://b/", long), (3, "u", long), (4, "http://c/", "short"), (5, None, "short"), (6, "v", None), (None, "w", long), (8, "big", os.urandom(300_000).hex()), (9, "x", "WARC/1.1\r\n\r\n\x1f")]
    pages = spark.createDataFrame(made, "page_id long, url string, html string").withColumn("digest", F.lit("extra"))
    folder = f"{tmp_path_factory.mktemp('archive')}/pages"
    warc.page_records(pages).repartition(3).write.format("warc").mode("append").save(folder)
    return made, folder


def test_archive_round_trip(spark, archive):
    made, folder = archive
    for split in (64 << 20, 1000):  # with small parts, readers begin inside files
        found = spark.read.format("warc").option("split_bytes", split).load(folder).withColumn("page", warc.page_key("record_id")).collect()
        by = {r["page"]: r for r in found}
        assert len(found) == len(made)
        for page, url, html in made:
            content = (html or "").encode()
            r = by[page]
            revisit = page in (1, 3)
            assert r["record_type"] == ("revisit" if revisit else "response") and r["target_uri"] == url
            assert r["payload"] == (b"" if revisit else content) and r["payload_length"] == len(content)
            assert r["payload_digest"] == hashlib.sha1(content).hexdigest()
            assert r["refers_to"] == ("<urn:page:7>" if revisit else None)


def test_header_conditions_reach_the_reader(spark, archive):
    _, folder = archive
    revisits = spark.read.format("warc").schema("record_id string, record_type string").load(folder).where("record_type = 'revisit'")
    assert sorted(r["record_id"] for r in revisits.collect()) == ["<urn:page:1>", "<urn:page:3>"]
    assert "Filter (" not in revisits._jdf.queryExecution().executedPlan().toString()


def test_archives_of_other_writers(spark, tmp_path):
    """A plain archive, and a compressed one whose members don't tell their length; both hold an HTTP response."""
    import gzip

    warc.register(spark)
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html\r\n\r\nbody"
    record = lambda n: b"WARC/1.0\r\nWARC-Type: response\r\nwarc-record-id: <r%d>\r\nContent-Type: application/http; msgtype=response\r\nContent-Length: %d\r\n\r\n" % (n, len(http)) + http + b"\r\n\r\n"
    (tmp_path / "a.warc").write_bytes(record(1) + record(2))
    (tmp_path / "b.warc.gz").write_bytes(gzip.compress(record(3)) + gzip.compress(record(4)))
    found = spark.read.format("warc").option("split_bytes", 100).load(str(tmp_path)).collect()
    assert sorted((r["record_id"], bytes(r["payload"])) for r in found) == [(f"<r{n}>", b"body") for n in (1, 2, 3, 4)]
    (tmp_path / "none").mkdir()
    assert spark.read.format("warc").load(str(tmp_path / "none")).count() == 0
