"""Vector links, web archives and URL rules on small made-up rows."""

import hashlib
import zipfile

import numpy as np
import pyarrow as pa
import pytest

from postpulse.llm import components, embedding_join, url_rules, warc_zip
from postpulse.session import run_folder


def test_vector_links_equal_brute_force(spark, monkeypatch):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(12, 8))
    vectors = [centres[i % 12] * (1 + i % 3) + rng.normal(size=8) * 0.25 for i in range(300)]
    rows = [(i, v.tolist(), i % 2, "x") for i, v in enumerate(vectors)] + [(300 + k, vectors[0].tolist(), 0, "x") for k in range(4)]
    odd = [None, [0.0] * 8, [None] + [1.0] * 7, [float("nan")] * 8, [float("inf")] + [0.0] * 7, [], [1.0, 2.0]]
    rows += [(400 + k, v, 0, "x") for k, v in enumerate(odd)] + [(500, vectors[0].tolist(), None, "x"), (None, vectors[0].tolist(), 0, "x")]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int, cells string")
    monkeypatch.setattr(embedding_join, "RESIDENTS", 7)
    monkeypatch.setattr(embedding_join, "VISITORS", 11)
    found = {r.vec_id: r for r in embedding_join.near_vectors(table, run_folder(spark, "vectors")).collect()}
    assert len(found) == len(rows)
    real = [r for r in rows if r[0] is not None and r[0] < 400]
    unit = np.array([r[1] for r in real])
    unit /= np.linalg.norm(unit, axis=1)[:, None]
    label = np.array([r[2] for r in real])
    linked = (unit @ unit.T >= 0.93) & (label[:, None] == label)
    for i, (own, *_) in enumerate(real):
        reach = linked[i]
        while (linked[reach].any(axis=0) & ~reach).any():
            reach = reach | linked[reach].any(axis=0)
        assert found[own].n_links == linked[i].sum() - 1
        assert found[own].component_id == real[int(reach.argmax())][0]
        assert found[own].kept == (found[own].component_id == own)
    assert all(found[i].n_links == 0 and found[i].kept for i in [*range(400, 407), 500, None])
    assert embedding_join.near_vectors(table.limit(0), run_folder(spark, "vectors")).count() == 0


def test_components_of_chains_and_hubs(spark):
    links = [(i, i + 1) for i in range(20)] + [(100, 100 + i) for i in range(30)] + [(7, 7), (None, 3), (129, 128)]
    found = components.components(spark.createDataFrame(links, "a long, b long"), run_folder(spark, "components"))
    assert {tuple(r) for r in found.collect()} == {(i, 0) for i in range(21)} | {(100 + i, 100) for i in range(30)}


PAGES = [
    (1, "http://a.org/1", "long page " * 200), (2, "http://a.org/2", "long page " * 200), (3, None, "long page " * 200),
    (4, "http://a.org/\r\nWARC-Type: x", "short"), (5, "u", "short"), (6, "u", None), (7, "u", ""), (8, "u", "é\r\n\r\n" * 400), (None, "u", "long page " * 200),
]


def test_archive_round_trip(spark):
    pages = spark.createDataFrame([(*p, "x") for p in PAGES], "page_id long, url string, html string, refers_to string").drop("refers_to")
    folder = run_folder(spark, "archive")
    warc_zip.write_packages(warc_zip.mark_revisits(pages), folder, package_bytes=500)
    found = {r.page_id: r for r in warc_zip.read_packages(spark, folder).collect()}
    assert len(found) == len(PAGES)
    for page_id, _, html in PAGES:
        payload, row = (html or "").encode(), found[page_id]
        assert (row.payload_bytes, row.payload_digest) == (len(payload), hashlib.sha1(payload).hexdigest())
        assert (row.record_type, row.refers_to) == (("revisit", 3) if page_id in (1, 2) else ("response", None))
        assert row.payload == (None if page_id in (1, 2) else payload)
    assert found[1].url == "http://a.org/1" and found[3].url is None and found[4].url == "http://a.org/%0D%0AWARC-Type: x"
    assert warc_zip.archived_pages(pages.limit(0), run_folder(spark, "archive")).count() == 0


def test_wide_directories_and_damage(monkeypatch):
    record = warc_zip.warc_record({"page_id": 1, "url": "u", "html": "text", "refers_to": None}, "2020-01-01T00:00:00Z")
    plain = warc_zip.package([record, record])
    monkeypatch.setattr(zipfile, "ZIP64_LIMIT", 10)
    wide = warc_zip.package([record, record])
    assert b"PK\x06\x06" in wide and b"PK\x06\x06" not in plain
    for package in (plain, wide):
        assert [r["payload"] for r in warc_zip.read_records(pa.BufferReader(package))] == [b"text"] * 2
    with pytest.raises(ValueError):
        warc_zip.stored_members(pa.BufferReader(b"no package"))


def test_mined_and_stated_url_rules(spark):
    labelled = [(f"http://www.spam{i % 2}.net/win/{i}?prize={i}", True) for i in range(60)] + [(f"http://shop.net/win/{i}", False) for i in range(200)]
    rules = url_rules.mine_rules(spark.createDataFrame([*labelled, (None, True), ("u", None)], "url string, bad boolean"))
    urls = [
        (1, "http://m.spam1.net/x?prize=1"), (2, "http://shop.net/win/7"), (3, "HTTP://A.Example.ORG/es/1?x"), (4, "http://a.org"), (5, None), (6, "no scheme"),
        (7, "http://notexample.org/es/"), (8, "http://www.spam0.net/a?prize=2"), (8, "http://www.spam0.net/a?prize=2"), (9, ""),
    ]
    pages = spark.createDataFrame([(*u, "x") for u in urls], "page_id long, url string, host string")
    assert {r.url for r in url_rules.matched_pages(pages, rules).collect()} == {urls[0][1], urls[7][1]}
    stated = [("allow", "org", "/"), ("block", "example.org", "/es/")]
    found = url_rules.judge_urls(pages, spark.createDataFrame(labelled, "url string, bad boolean"), stated).collect()
    assert len(found) == len(urls)
    by_id = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in found}
    assert by_id[1][3] == by_id[8][3] == "block" and by_id[2] == ("shop.net", "/win/7", None, "allow")
    assert by_id[3] == ("a.example.org", "/es/1", "example.org/es/", "block")
    assert by_id[4] == ("a.org", "", None, "allow") and by_id[7] == ("notexample.org", "/es/", "org/", "allow")
    assert by_id[5] == by_id[6] == by_id[9] == ("", "", None, "allow")
    assert url_rules.judge_urls(pages.limit(0), spark.createDataFrame([], "url string, bad boolean"), stated).count() == 0


def test_rules_for_few_and_for_most_pages(spark):
    """Made-up addresses: a small bad host, one with most pages, and a bad folder with a number for a name."""
    small = spark.range(30).selectExpr("concat('http://small.net/a', id) url", "true bad")
    large = spark.range(18000).selectExpr("concat('http://large.com/b', id) url", "true bad")
    folder = spark.range(25).selectExpr("concat('http://mixed.org/2024/c', id) url", "true bad")
    good = spark.range(11000).selectExpr("concat('http://', if(id % 2 = 0, 'mixed.org', 'good.net'), '/d', id) url", "false bad")
    rules = url_rules.mine_rules(small.union(large).union(folder).union(good))
    urls = ["http://small.net/new", "http://large.com/new", "http://mixed.org/2024/new", "http://mixed.org/new", "http://good.net/new"]
    pages = spark.createDataFrame([(url,) for url in urls], "url string")
    assert {r.url for r in url_rules.matched_pages(pages, rules).collect()} == set(urls[:3])


def test_alike_tokens_give_one_rule(spark):
    """Made-up addresses: all tokens of each kind of bad address always occur together."""
    bad = spark.range(60).selectExpr("concat('http://www.win', id % 2, '.net/big/prize/now?code=', id) url", "true bad")
    good = spark.range(60).selectExpr("concat('http://shop.net/a', id) url", "false bad")
    rules = url_rules.mine_rules(bad.union(good)).collect()
    assert 1 <= len(rules) <= 3 and all(len(rule.parts) == 1 for rule in rules)
    pages = spark.createDataFrame([("http://m.win1.net/",), ("http://new.net/prize",), ("http://shop.net/b",)], "url string")
    found = url_rules.matched_pages(pages, url_rules.mine_rules(bad.union(good))).collect()
    assert {r.url for r in found} == {"http://m.win1.net/", "http://new.net/prize"}
