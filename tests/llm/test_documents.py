"""Fingerprints, classifier, mixing, near duplicates and shards on small invented texts."""

import hashlib
import random
import tracemalloc
import zlib
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from postpulse.llm import mixing, near_duplicates, quality, shuffled_shards, simhash
from postpulse.llm.subwords import SubwordClassifier
from postpulse.llm.words import WordMemory, hash_words
from postpulse.session import run_folder

SCHEMA = "doc_id long, text string, lang string, shard string, rate string, key string, score string"


def words(rng, n, base="w"):
    return " ".join(f"{base}{rng.randrange(400)}" for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    """Unrelated texts, copies, near copies and odd ones, all made up for the test."""
    rng = random.Random(2)
    out = [words(rng, rng.randint(1, 120)) for _ in range(60)]
    base = words(rng, 100).split()
    for k in range(25):
        near = list(base)
        near[3 * k % 100] = "changed"
        out.append(" ".join(near))
    return [*out, out[0], out[0], None, "", "  ", "one two", "one two", "long " * 20000]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(3 * i, text, "en", "a", "b", "c", "d") for i, text in enumerate(texts)], SCHEMA)


def test_edits_follow_descending_ids(docs, texts):
    found = {r.doc_id: r for r in simhash.edited_fingerprints(docs, parts=5).collect()}
    assert len(found) == len(texts)
    for i, text in enumerate(texts):
        own, following = text or "", texts[i - 1] or ""
        half = len(own) // 2
        row = found[3 * i]
        assert row.n_chars == len(own)
        assert row.edited_sha256 == hashlib.sha256((own[: len(own) - half] + following[:half]).encode()).hexdigest()
        assert 0 <= row.near_edited <= 1 and 0 <= row.near_next <= 1
    assert found[0].fingerprint == found[3 * 85].fingerprint == found[3 * 86].fingerprint
    assert simhash.edited_fingerprints(docs.limit(0), parts=3).count() == 0
    alone = simhash.edited_fingerprints(docs.filter("doc_id = 9"), parts=3).first()
    assert alone.near_next == 1


def test_edits_of_repeated_and_null_ids(spark):
    rows = spark.createDataFrame([(None, "a b"), (None, "c d"), (1, "e f"), (1, "e f"), (2, None)], "doc_id long, text string")
    assert simhash.edited_fingerprints(rows, parts=3).count() == 5


@pytest.mark.parametrize("radius", [1, 3, 6])
def test_block_tables_find_all_pairs(spark, radius):
    rng = random.Random(radius)
    values = [rng.getrandbits(128) for _ in range(40)]
    for value in list(values):
        for flips in (1, radius, radius + 1):
            values.append(value ^ sum(1 << b for b in rng.sample(range(128), flips)))
    rows = spark.createDataFrame([(f"{v:032x}",) for v in values + values[:5]] + [(None,)], "fingerprint string")
    found = {(int(r.fingerprint, 16), int(r.other, 16)): r.differing for r in simhash.near_fingerprints(rows, radius).collect()}
    want = {(min(a, b), max(a, b)): (a ^ b).bit_count() for a, b in combinations(set(values), 2) if (a ^ b).bit_count() <= radius}
    assert found == want


def test_near_copies_with_a_few_edited_words_are_counted(spark):
    """Made-up texts, each with a copy in which one word in 50 is replaced."""
    rng, rows = random.Random(4), []
    for i in range(150):
        text = words(rng, rng.choice([100, 250]), f"t{i % 7}x").split()
        near = list(text)
        for k in rng.sample(range(len(text)), len(text) // 50):
            near[k] = "edited"
        rows += [(2 * i, " ".join(text)), (2 * i + 1, " ".join(near))]
    found = simhash.fingerprint_report(spark.createDataFrame(rows, "doc_id long, text string"), run_folder(spark, "prints")).collect()
    assert len(found) == 300 and max(r.n_near for r in found) == 1
    assert sum(r.n_near for r in found) >= 0.98 * 300


@pytest.mark.parametrize("agreeing", [1, 2, 3])
def test_every_plan_finds_the_same_pairs(agreeing):
    rng = np.random.default_rng(agreeing)
    values = np.repeat(rng.integers(0, 256, (30, 16), np.uint8), 3, axis=0)
    values ^= np.packbits(rng.random((90, 128)) < 0.05, axis=1)
    blocks, found = simhash.cut(values, 12 + agreeing), []
    for first in range(13):
        for value in set(blocks[:, first].tolist()):
            rows = np.flatnonzero(blocks[:, first] == value)
            for a, b, _ in simhash.close_pairs(values[rows], first, 12, agreeing):
                found += [tuple(sorted(x)) for x in zip(rows[a].tolist(), rows[b].tolist(), strict=True)]
    assert sorted(found) == [(a, b) for a, b in combinations(range(90), 2) if np.bitwise_count(values[a] ^ values[b]).sum() <= 12]


def test_likeness_follows_shared_text():
    memory, rng = WordMemory(hash_words), random.Random(1)
    a, b = words(rng, 400), words(rng, 400)
    half = " ".join(a.split()[:200] + b.split()[:200])
    same, mixed, other = simhash.likeness(*(simhash.fingerprints(x, memory) for x in ([a, a, a], [a, half, b])))
    assert same == 1 and 0.3 < mixed < 0.7 and other < mixed


@pytest.fixture(scope="module")
def labelled(spark):
    """Good texts of common words and bad ones of repeated signs, made up for the test."""
    rng = random.Random(5)
    good = [(i, words(rng, 30), 1) for i in range(0, 400, 2)]
    bad = [(i, " ".join(w + "$$$" for w in words(rng, 30).split()), 0) for i in range(1, 401, 2)]
    return spark.createDataFrame(good + bad, "doc_id long, text string, quality int")


def test_quality_on_held_out_documents(spark, labelled):
    odd = spark.createDataFrame([(None, None), (900, ""), (901, "never seen"), (901, "never seen")], "doc_id long, text string")
    docs = labelled.select("doc_id", "text").union(odd).withColumn("score", F.lit("x")).withColumn("label", F.lit("x"))
    labels = labelled.select("doc_id", "quality").union(spark.createDataFrame([(None, 1), (3, None)], "doc_id long, quality int"))
    found = quality.quality_scores(docs, labels).collect()
    assert len(found) == 404 and all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.7) for r in found)
    held_out = [r for r in found if r.held_out and r.doc_id < 400]
    assert {r.doc_id for r in held_out} == {i for i in range(400) if zlib.crc32(str(i).encode()) % 4 == 2}
    assert np.mean([r.predicted == 1 - r.doc_id % 2 for r in held_out]) > 0.95
    assert quality.quality_scores(docs.limit(0), labels).count() == 0


def test_mixing_meets_targets(spark, labelled):
    labels = labelled.select("doc_id", F.when(F.col("quality") == 1, "good").otherwise("bad").alias("domain"))
    docs = labelled.withColumn("shares", F.lit("x")).withColumn("rate", F.lit("x"))
    found = mixing.mixing_rates(docs, labels, {"good": 0.8, "bad": 0.2}, run_folder(spark, "mix")).collect()
    total = sum(r.n_words for r in found)
    good = sum(r.rate * r.n_words * r.shares[0] for r in found)
    bad = sum(r.rate * r.n_words * r.shares[1] for r in found)
    assert min(r.rate for r in found) >= 0
    assert abs(good / total - 0.8) < 0.02 and abs(bad / total - 0.2) < 0.02
    thinned = mixing.mix(docs, labels, {"good": 0.8, "bad": 0.2}, run_folder(spark, "mix"), most=1.0)
    assert thinned.columns == docs.columns
    ids = [r.doc_id for r in thinned.collect()]
    assert len(ids) == len(set(ids)) and {i for i in range(0, 400, 2)} <= set(ids) and len(ids) < 320
    assert mixing.mix(docs.limit(0), labels, {"good": 1, "bad": 1}, run_folder(spark, "mix")).count() == 0


def test_surplus_of_an_open_ended_domain_lowers_no_rate(spark):
    shares = F.when(F.col("id") < 995, F.array(F.lit(1.0), F.lit(0.0))).otherwise(F.array(F.lit(0.0), F.lit(1.0)))
    found = spark.range(1000).select(shares.alias("shares"), F.lit(10).alias("n_words"))
    rates = mixing.fit_rates(found, [0.98, 0.02], most=1.0, open_ended=(0,))
    assert found.agg(F.min(rates)).first()[0] == 1
    thinned = mixing.fit_rates(found, [0.998, 0.002], most=1.0, open_ended=(0,))
    rates = {r.good: r.rate for r in found.select(F.col("shares")[0].alias("good"), thinned.alias("rate")).distinct().collect()}
    assert rates[1.0] == 1 and abs(rates[0.0] - 0.4) < 0.05


def grams(text):
    split = (text or "").split()
    return {tuple(split[i : i + 5]) for i in range(max(1, len(split) - 4))} if split else {()}


def test_near_duplicates_equal_brute_force(spark, docs, texts):
    found = {r.doc_id // 3: r for r in near_duplicates.near_duplicates(docs, run_folder(spark, "near")).collect()}
    sets = [grams(text) for text in texts]
    linked = {i: {j for j in range(len(sets)) if i != j and len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j])} for i in range(len(sets))}
    for i, others in linked.items():
        group, more = {i}, others
        while more - group:
            group |= more
            more = set().union(*(linked[j] for j in group))
        assert found[i].n_links == len(others)
        assert found[i].class_id == 3 * min(group)
    kept = near_duplicates.keep_one_of_each(docs, run_folder(spark, "near"))
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted({r.class_id for r in found.values()})


def test_near_duplicates_in_blocks(spark, docs, monkeypatch):
    want = near_duplicates.near_duplicates(docs, run_folder(spark, "near")).collect()
    monkeypatch.setattr(near_duplicates, "BLOCK", 4)
    assert sorted(near_duplicates.near_duplicates(docs, run_folder(spark, "near")).collect()) == sorted(want)
    monkeypatch.setattr(near_duplicates, "BLOCK", 512)
    monkeypatch.setattr(near_duplicates, "GRAMS", 500)
    assert sorted(near_duplicates.near_duplicates(docs, run_folder(spark, "near")).collect()) == sorted(want)


def test_blocks_are_bounded_by_documents_and_length(spark):
    sizes = [(2, 10), (1025, 10), (100, 30_000_000), (3, 900_000_000)]
    counts = spark.createDataFrame(sizes, "size long, grams long").select(near_duplicates.block_count(F.col("size"), F.col("grams")))
    assert [r[0] for r in counts.collect()] == [1, 3, 30, 3]


def test_near_duplicates_of_odd_rows(spark):
    rows = spark.createDataFrame([(None, "x y"), (1, "x y"), (1, "x y"), (None, None), (None, "z")], "doc_id long, text string")
    found = near_duplicates.near_duplicates(rows, run_folder(spark, "near"))
    assert sorted((r.class_id or -1, r.n_links) for r in found.collect()) == [(-1, 0), (-1, 0), (1, 2), (1, 2), (1, 2)]
    assert near_duplicates.keep_one_of_each(rows, run_folder(spark, "near")).count() == 4
    assert near_duplicates.near_duplicates(rows.limit(0), run_folder(spark, "near")).count() == 0


def test_bands_reach_the_recall():
    bands, rows = near_duplicates.plan_bands(0.8, 0.9999)
    assert 1 - (1 - 0.8**rows) ** bands >= 0.9999 and bands * rows <= 200


def test_shards_hold_every_row_once(spark, docs, texts):
    written = shuffled_shards.write_shuffled(docs, run_folder(spark, "shards"), 7, bucket_bytes=3000)
    rows = written.collect()
    assert sorted((r.doc_id, r.text or "") for r in rows) == sorted((3 * i, t or "") for i, t in enumerate(texts))
    slots = [sorted(r.slot for r in rows if r.shard == k) for k in range(7)]
    assert all(s == list(range(len(s))) for s in slots) and max(map(len, slots)) - min(map(len, slots)) <= 1
    assert [r.doc_id for r in sorted(rows, key=lambda r: (r.shard, r.slot))] != sorted(r.doc_id for r in rows)
    again = shuffled_shards.write_shuffled(docs, run_folder(spark, "shards"), 7, bucket_bytes=3000)
    assert {(r.doc_id, r.shard, r.slot) for r in again.collect()} == {(r.doc_id, r.shard, r.slot) for r in rows}


def test_shards_of_few_or_no_rows(spark, docs):
    few = shuffled_shards.shard_report(docs.filter("doc_id < 9"), run_folder(spark, "shards")).collect()
    assert sorted(r.slot for r in few) == [0, 0, 0] and len({r.shard for r in few}) == 3
    assert shuffled_shards.shard_report(docs.limit(0), run_folder(spark, "shards")).count() == 0


def test_shuffled_order_depends_on_the_seed_alone(spark):
    rows = spark.range(600).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 50 > 0, F.repeat(F.lit("x"), F.col("id").cast("int"))).alias("text"))
    rows = rows.union(rows.limit(5))
    wanted, orders = spark.conf.get("spark.sql.shuffle.partitions"), []
    for partitions, seed in (("8", 11), ("3", 11), ("8", 12)):
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
        written = shuffled_shards.write_shuffled(rows.repartition(int(partitions)), run_folder(spark, "order"), 3, seed, bucket_bytes=20_000)
        orders.append([r.doc_id for r in written.orderBy("shard", "slot").collect()])
    spark.conf.set("spark.sql.shuffle.partitions", wanted)
    assert orders[0] == orders[1] != orders[2]
    assert sorted(orders[0]) == sorted(orders[2]) == sorted(r.doc_id for r in rows.collect())


def test_mixing_goes_on_until_targets_are_met(spark):
    """Posteriors that hardly tell the domains apart take more steps, not other targets."""
    rng = random.Random(6)
    rows = [(k, [1 - p, p], float(rng.randint(1, 300))) for k in range(800) for p in [min(0.95, max(0.01, rng.gauss(0.5 if k % 8 == 0 else 0.06, 0.12)))]]
    found = spark.createDataFrame(rows, "doc_id long, shares array<double>, n_words double")
    targets = {"clean": 0.9, "toxic": 0.1}
    rates = mixing.fit_rates(found, [*targets.values()])
    met = {r.domain: r for r in mixing.reached_shares(found.withColumn("rate", rates), targets).collect()}
    assert met["toxic"].before > 0.115
    assert abs(met["toxic"].reached - 0.1) < 0.002 and abs(met["clean"].reached - 0.9) < 0.002
    nothing = mixing.reached_shares(found.limit(0).withColumn("rate", rates), targets).collect()
    assert [(r.domain, r.reached) for r in nothing] == [("clean", None), ("toxic", None)]


def test_fingerprints_of_many_empty_texts(spark):
    rows = spark.range(40_000).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 2 == 0, "").alias("text"))
    found = simhash.edited_fingerprints(rows, parts=3)
    assert found.count() == 40_000
    assert found.select("fingerprint", "edited_fingerprint", "n_chars").distinct().count() == 1


def test_classifying_many_texts_takes_bounded_memory():
    """Four times the texts need hardly more memory, and each text's result is its own."""
    rng = random.Random(4)
    texts = [words(rng, 250) for _ in range(4000)]
    model = SubwordClassifier.fit(texts[:20], np.arange(20) % 2, 2, buckets=1 << 12)
    peaks = []
    for some in (texts[:1000], texts):
        tracemalloc.start()
        found = model.in_parts(some, WordMemory(model.describe))
        peaks.append(tracemalloc.get_traced_memory()[1])
        tracemalloc.stop()
        assert sum(len(sizes) for _, sizes in found) == len(some)
    assert peaks[1] < 1.5 * peaks[0]
    alone = model.probabilities(texts[-1:], WordMemory(model.describe))[0]
    assert np.allclose(found[-1][0][-1], alone[0])
