"""Text operations on small rows that each test builds; all texts are made up."""

from __future__ import annotations

import hashlib
import os
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from recurra.llm import bpe
from recurra.llm.components import connected_components
from recurra.llm.exact_duplicates import exact_duplicate_groups
from recurra.llm.fingerprints import PrefixHashes, fingerprint_documents, likeness
from recurra.llm.language_model import score_texts
from recurra.llm.line_duplicates import repeated_lines, similar_lines, within_edits
from recurra.llm.mixing import mix_blocks, mix_documents, word_count
from recurra.llm.near_duplicates import near_duplicate_groups, superminhash
from recurra.llm.quality import importance_weights, largest, resample
from recurra.llm.sharding import ring_owners, shard_documents, walk_ring
from recurra.llm.toxicity import score_toxicity

SCHEMA = "doc_id long, text string, source string, n_texts int"
ODD = [(1, None, None, 1), (2, "", "a", 1), (3, " \t\n", "a", None), (4, "one", "a", 1), (5, "one", None, 1)]


def words(n: int, seed: int) -> list[str]:
    pick = random.Random(seed)
    return ["".join(pick.choices("abcdefghij", k=5)) for _ in range(n)]


def rows(df) -> dict:
    return {r["doc_id"]: r for r in df.collect()}


@pytest.fixture(scope="module")
def odd(spark):
    return spark.createDataFrame(ODD, SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_connected_components_of_a_chain_and_a_star(spark):
    edges = [(k, k + 1) for k in range(10, 30)] + [(100, k) for k in range(101, 140)] + [(5, 5)]
    got = {r["id"]: r["component"] for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {k: 10 for k in range(10, 31)} | {k: 100 for k in range(100, 140)}


def test_superminhash_estimates_jaccard():
    a, b = np.arange(0, 400, dtype=np.uint64), np.arange(100, 500, dtype=np.uint64)
    from recurra.llm.words import mix

    one, two = superminhash(np.repeat([0, 1], 400), mix(np.concatenate([a, b])), 2)
    assert abs((one == two).mean() - 0.6) < 0.12


def test_near_duplicates_equal_brute_force(spark):
    base = words(120, 1)
    texts = [" ".join(words(100, k)) for k in range(20, 30)]
    for k in range(40):  # a group of copies, each with its own edit
        copy = list(base)
        copy[k * 3] = f"edit{k}"
        texts.append(" ".join(copy))
    texts += ["", "two words", "Two words", texts[0]]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    sets = []
    for text in texts:
        w = text.lower().split()
        sets.append({tuple(w[i:i + 3]) for i in range(max(1, len(w) - 2))} if w else set())
    label = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and 100 * len(a & b) >= 85 * len(a | b):
                high, low = max(label[i], label[j]), min(label[i], label[j])
                label = [low if x == high else x for x in label]
    got = rows(near_duplicate_groups(docs, words=3, percent=85))
    assert {i: (r["n_shingles"], r["component_id"]) for i, r in got.items()} == {
        i: (len(sets[i]), label[i]) for i in range(len(texts))}


def test_near_duplicates_link_pairs_whose_signatures_look_too_different(spark):
    # Made-up words: the first two texts share exactly 80 %, but only 87 of their 125 signature slots.
    own = words(110, 4229)
    texts = [" ".join(own[:99]), " ".join(own[11:])]
    # Parts of both texts crowd the buckets of the pair without being alike enough for a link.
    texts += [" ".join(random.Random(k).sample(own[11:99], 66)) for k in range(200)]
    got = rows(near_duplicate_groups(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"),
                                     words=1, percent=80))
    assert got[0]["component_id"] == got[1]["component_id"] == 0


def test_near_duplicates_of_odd_rows(odd, empty):
    got = rows(near_duplicate_groups(odd))
    assert {i: r["component_id"] for i, r in got.items()} == {1: 1, 2: 2, 3: 3, 4: 4, 5: 4}
    assert near_duplicate_groups(empty).count() == 0


@pytest.mark.parametrize("keep, pick", [("smallest", min), ("largest", max)])
def test_exact_duplicates(spark, empty, keep, pick):
    texts = ["same"] * 200 + [None, "", "Same", "same "] + [f"own {k}" for k in range(20)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(5)
    groups = {}
    for i, text in enumerate(texts):
        groups.setdefault(text or "", []).append(i)
    got = rows(exact_duplicate_groups(docs, keep, partitions=7))
    for i, text in enumerate(texts):
        group = groups[text or ""]
        assert (got[i]["keep_id"], got[i]["group_size"], got[i]["kept"]) == (pick(group), len(group), i == pick(group))
        assert got[i]["text_sha256"] == hashlib.sha256((text or "").encode()).hexdigest()
    assert exact_duplicate_groups(empty, keep).count() == 0


@pytest.mark.parametrize("keep, best", [("smallest", 3), ("largest", 4)])
def test_exact_duplicates_prefer_rows_with_an_id(spark, keep, best):
    docs = spark.createDataFrame([(None, "same"), (3, "same"), (4, "same"), (None, "own")], "doc_id long, text string")
    got = exact_duplicate_groups(docs, keep, partitions=2).select("doc_id", "keep_id", "group_size", "kept").collect()
    assert {tuple(r) for r in got} == {(None, best, 3, False), (3, best, 3, best == 3), (4, best, 3, best == 4),
                                       (None, None, 1, True)}


def test_mix_reaches_targets(spark, odd, empty):
    texts = [(k, " ".join(words(1 + k % 90, k)), "big" if k % 10 else "tiny") for k in range(300)]
    docs = spark.createDataFrame(texts, "doc_id long, text string, source string")
    used = mix_blocks(docs.withColumn("size", word_count()), block_words=16, weights=(1, 50)).cache()
    per_source = {r["source"]: r for r in used.groupBy("source").agg(
        F.sum("taken").alias("taken"), F.first("target").alias("target"), F.first("source_size").alias("size")).collect()}
    assert per_source["tiny"]["target"] == 3 * per_source["tiny"]["size"]
    assert sum(r["target"] for r in per_source.values()) == pytest.approx(sum(r["size"] for r in per_source.values()))
    for r in per_source.values():
        assert abs(r["taken"] - r["target"]) < 1
    over = used.groupBy("doc_id", "size").agg(F.sum("taken").alias("taken")).filter("taken > 3 * size")
    assert over.count() == 0
    twice = used.filter("slot is not null").groupBy("source", "slot").agg(F.sum("taken").alias("n")).filter("n > 16")
    assert twice.count() == 0
    mixed = mix_documents(docs, block_words=16, weights=(1, 50))
    assert mixed.columns == docs.columns
    assert mixed.select(F.sum(word_count())).first()[0] == sum(r["taken"] for r in per_source.values())
    assert {r["doc_id"] for r in mix_documents(odd).collect()} <= {4, 5}
    assert mix_documents(empty).count() == 0


@pytest.fixture(scope="module")
def ranks() -> bytes:
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"), "rb") as file:
        return file.read()


def test_bpe_equals_tiktoken_and_round_trips(spark, odd, empty, ranks):
    import tiktoken

    tokens = bpe.read_ranks(ranks)
    reference = tiktoken.Encoding("own", pat_str=bpe.SPLIT_PATTERN, special_tokens={},
                                  mergeable_ranks={t: i for i, t in enumerate(tokens)})
    pick = random.Random(3)
    texts = ["", "don't I'LL 1234 <|endoftext|>", "naïve 日本語 🎉🎉", "a" * 99, " " * 40 + "x\n\n \t", "\x00é" * 30]
    texts += ["".join(chr(pick.choice([pick.randrange(32, 127), pick.randrange(160, 9000)])) for _ in range(80))
              for _ in range(200)]
    encoder, decoder = bpe.Encoder(tokens), bpe.Decoder(tokens)
    for text in texts:
        ids = np.frombuffer(encoder.encode(text), "<u4").tolist()
        assert ids == reference.encode_ordinary(text)
        assert "".join(decoder.characters(iter(ids))) == text
        assert decoder.text(np.array(ids, "<u4").tobytes()) == text
    for k in range(200):  # ids that no text gives, with characters cut anywhere
        ids = np.array([pick.randrange(256 if k % 2 else len(tokens)) for _ in range(50)], "<u4")
        text = decoder.decode(ids.tobytes()).decode("utf-8", "replace")
        assert decoder.text(ids.tobytes()) == "".join(decoder.characters(ids.tolist())) == text
    got = rows(bpe.decode_documents(bpe.encode_documents(odd, ranks), ranks))
    assert {i: bytes(r["decoded"]).decode() for i, r in got.items()} == {r[0]: r[1] or "" for r in ODD}
    assert got[4]["source"] == "a"
    assert bpe.encode_documents(empty, ranks).count() == 0


def test_toxic_sentences_are_found_from_document_labels(spark, odd, empty):
    # Invented filler words stand for clean text, 'zorgle' and 'blarf' for insults.
    docs, labels = [], []
    for k in range(300):
        sentences = [" ".join(words(8, 10 * k + s)) + "." for s in range(5)]
        if k % 3 == 0:
            sentences[k % 5] = f"you {'zorgle' if k % 2 else 'blarf'} {words(1, k)[0]}."
        docs.append((k, " ".join(sentences)))
        labels.append((k, int(k % 3 == 0)))
    docs = spark.createDataFrame(docs, "doc_id long, text string")
    labels = spark.createDataFrame(labels, "doc_id long, toxic int")
    got = rows(score_toxicity(docs, labels.filter("doc_id < 200")))
    for k in range(200, 300):
        assert got[k]["predicted"] == int(k % 3 == 0)
        assert all("zorgle" in s or "blarf" in s for s in got[k]["offending"])
        assert len(got[k]["offending"]) == int(k % 3 == 0)
    assert {r["predicted"] for r in score_toxicity(odd, labels).collect()} == {0}
    assert score_toxicity(empty, labels).count() == 0


def test_language_model_counts_and_beats_single_words(spark, odd, empty):
    phrases = [" ".join(words(6, k)) for k in range(30)]
    pick = random.Random(5)
    texts = [" ".join(pick.choices(phrases, k=8)).title() for _ in range(150)] + [None, ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = rows(score_texts(docs, F.col("doc_id") % 5 != 0))
    tokens = [(t or "").lower().split() + [None] for t in texts]
    counts = Counter(w for k, t in enumerate(tokens) if k % 5 for w in t)
    n, v = sum(counts.values()), len(counts)
    for k, t in enumerate(tokens):
        assert (got[k]["n_tokens"], got[k]["n_known"], got[k]["train_tokens"]) == (
            len(t), sum(counts[w] > 0 for w in t), n)
        assert got[k]["base_score"] == pytest.approx(sum(np.log10((counts[w] + 1) / (n + v + 1)) for w in t))
    assert all(got[k]["score"] > got[k]["base_score"] for k in range(0, 150, 5))
    assert {r["n_tokens"] for r in score_texts(odd, F.lit(True)).collect()} == {1, 2}
    assert score_texts(empty, F.lit(True)).count() == 0


def test_shards_are_even_and_few_documents_move(spark, odd, empty):
    docs = spark.range(1003).withColumnRenamed("id", "doc_id").withColumn("slot", F.lit("replaced"))
    eight = rows(shard_documents(docs, 8))
    slots = {}
    for r in eight.values():
        slots.setdefault(r["shard"], []).append(r["slot"])
    assert sorted(len(s) for s in slots.values()) == [125] * 5 + [126] * 3
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    nine = rows(shard_documents(docs, 9))
    assert sum(eight[k]["shard"] != nine[k]["shard"] for k in eight) < 500
    assert shard_documents(odd, 3).count() == 5 and shard_documents(empty, 3).count() == 0


def test_full_shards_pass_documents_on_clockwise():
    owners = ring_owners(3, points=4, cells=64)
    placed = walk_ring({0: 10}, owners, [4, 4, 4])
    assert [shard for _, _, shard, _ in placed] == list(dict.fromkeys(owners))[:len(placed)]
    assert sum(rank == 0 for _, rank, _, _ in placed) == 1


def test_quality_selection_keeps_what_resembles_good_texts(spark, odd, empty):
    # Words of one vocabulary stand for good texts, those of another for junk.
    good, junk = words(200, 1), words(200, 2)
    pick = random.Random(7)
    docs = spark.createDataFrame(
        [(k, " ".join(pick.choices(junk if k % 4 == 0 else good, k=60))) for k in range(400)],
        "doc_id long, text string")
    target = docs.filter("doc_id % 4 <> 0 and doc_id < 200").select("doc_id")
    kept = {r["doc_id"] for r in resample(docs, target).filter("kept").collect()}
    assert kept == {k for k in range(400) if k % 4}
    weights = rows(importance_weights(docs, target))
    assert max(weights[k]["log_weight"] for k in range(0, 400, 4)) < 0
    assert resample(odd, target).count() == 5 and resample(empty, target).count() == 0
    assert resample(odd, target.limit(0)).filter("kept").count() == 5


def test_kth_largest_value(spark):
    values = [random.Random(1).gauss(0, 5) for _ in range(500)] + [3.0] * 50
    df = spark.createDataFrame([(v,) for v in values], "x double")
    for k in (1, 7, 250, 550):
        assert largest(df, "x", k) == sorted(values, reverse=True)[k - 1]


def test_prefix_hashes():
    text = "".join(words(60, 4)) + "日本🎉"
    one, two = PrefixHashes(text), PrefixHashes("xy" + text[:100] + "?" + text[101:])
    assert one.common_extension(two, 0, 2) == 100
    assert one.common_extension(two, 101, 103) == len(text) - 101
    assert one.spans(5, 20)[0] == two.spans(7, 22)[0] != one.spans(6, 21)[0]


def test_fingerprints_of_texts_that_simple_hashes_confuse(spark):
    # Letters in Thue-Morse order and the other way round collide modulo every power of two.
    order = [bin(k).count("1") % 2 for k in range(2048)]
    one, two = ("".join("ab"[x ^ flip] for x in order) for flip in (0, 1))
    assert PrefixHashes(one).spans(0, 2048)[0] != PrefixHashes(two).spans(0, 2048)[0]
    text = " ".join(words(20, 3))
    rows = [(text[:n], text[:n + 1]) for n in (20, 47, 80)] + [("abc", "abc"), ("", ""), (one, two)]
    signed = fingerprint_documents(fingerprint_documents(spark.createDataFrame(rows, "a string, b string"), "a", "x"), "b", "y")
    near = signed.select(likeness("x", "y").alias("near"), (F.col("x") == F.col("y")).alias("equal")).collect()
    assert min(r.near for r in near) > 0.8
    assert [r.equal for r in near] == [False] * 3 + [True] * 2 + [False]


def test_fingerprint_likeness(spark, odd, empty):
    a, b = " ".join(words(300, 1)), " ".join(words(300, 2))
    half = a[:len(a) * 3 // 4] + b[len(a) * 3 // 4:]
    docs = spark.createDataFrame([(a, a), (a, half), (a, b), ("", None), ("", a)], "a string, b string")
    signed = fingerprint_documents(fingerprint_documents(docs, "a", "x"), "b", "y")
    same, near, far, none, gone = (r[0] for r in signed.select(likeness("x", "y")).collect())
    assert same == none == 1 and gone == 0 and far < 0.1 and 0.4 < near < 0.8
    assert fingerprint_documents(odd).count() == 5 and fingerprint_documents(empty).count() == 0


def test_repeated_lines_allow_two_edits(spark, odd, empty):
    line = " ".join(words(12, 9))
    edited = line[:10] + "#" + line[11:30] + line[31:]
    texts = [f"{line}\nfirst own line of this text", f"  {edited} \n\nshort", f"x{edited}y\nshort", None,
             "another line with no twin at all"]
    got = rows(repeated_lines(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")))
    assert [(r["n_lines"], [tuple(x) for x in r["repeats"]]) for _, r in sorted(got.items())] == [
        (2, []), (2, [(0, 0, 0)]), (2, [(0, 0, 0), (1, 1, 2)]), (0, []), (1, [])]
    assert {i: r["n_kept"] for i, r in rows(repeated_lines(odd)).items()} == {1: 0, 2: 0, 3: 0, 4: 1, 5: 0}
    assert repeated_lines(empty).count() == 0


def test_similar_lines_equal_comparing_all_pairs(spark):
    pick = random.Random(5)
    lines = {"".join(pick.choices("ab ", k=n)) for n in range(3, 16) for _ in range(12)}
    for length in (24, 47, 120):
        base = pick.choices("abcdé ", k=length)
        for _ in range(60):
            line = list(base)
            for _ in range(pick.randrange(0, 6)):
                at = pick.randrange(len(line))
                line[at:at + pick.randrange(2)] = pick.choices("abcdé ", k=pick.randrange(2))
            lines.add("".join(line))
    table = spark.createDataFrame(list(enumerate(sorted(lines))), "id long, line string")
    near = table.alias("x").join(table.alias("y"), F.expr(
        "x.id < y.id and levenshtein(x.line, y.line) <= least(2, least(length(x.line), length(y.line)) div 8)")).select(
        "x.id", "y.id").collect()
    group = {i: i for i in range(len(lines))}
    for _ in lines:
        for a, b in near:
            group[a] = group[b] = min(group[a], group[b])
    linked = {i for pair in near for i in pair}
    assert 0 < len(linked) < len(lines)
    assert {r["id"]: r["component"] for r in similar_lines(table, 2).collect()} == {i: group[i] for i in linked}


def test_a_thousand_alike_lines_and_one_that_differs(spark):
    lines = [f"ticket {chr(0x4E00 + k)} was closed by the night shift" for k in range(1000)]
    table = spark.createDataFrame([*enumerate(lines), (1000, "ticket 12 wasn't shut by the night shift")],
                                  "id long, line string")
    assert {r["id"]: r["component"] for r in similar_lines(table, 2).collect()} == dict.fromkeys(range(1000), 0)


@pytest.mark.parametrize("edits", [1, 2, 3])
def test_within_edits_equals_levenshtein(spark, edits):
    pick = random.Random(edits)
    pairs = [("", ""), ("", "ab"), ("abc", ""), ("日本🎉", "日🎉"), ("a" * 30, "a" * 32), (None, "a")]
    for _ in range(600):
        one = pick.choices("abé🎉", k=pick.randrange(1, 25))
        two = list(one)
        for _ in range(pick.randrange(0, 5)):
            at = pick.randrange(len(two) + 1)
            two[at:at + pick.randrange(2)] = pick.choices("abé🎉", k=pick.randrange(2))
        pairs.append(("".join(one), "".join(two)))
    got = spark.createDataFrame(pairs, "one string, two string").select(
        "one", "two", within_edits(F.col("one"), F.col("two"), edits).alias("got"),
        (F.levenshtein("one", "two") <= edits).alias("expected")).collect()
    assert {r["expected"] for r in got} >= {True, False}
    assert [r for r in got if bool(r["got"]) != bool(r["expected"])] == []


def test_held_out_rule_is_the_one_of_crc32(spark):
    got = spark.range(50).select(F.crc32(F.col("id").cast("string").cast("binary")) % 7).collect()
    assert [r[0] for r in got] == [zlib.crc32(str(k).encode()) % 7 for k in range(50)]
