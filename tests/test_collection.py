"""Collection: search grid, keyword hits, per-city dedup and the advert filter."""

import random
import re
from collections import Counter

from pyspark.sql import functions as F

from postpulse.operators import search
from postpulse.session import Tables

DAY = "2022-04-24"
VALID_TIME = re.compile(r"(2[0-3]|[01]?[0-9]):[0-5]?[0-9]:[0-5]?[0-9]")


def brute_force_ingest(spark, tables):
    t = Tables(spark, tables)
    places = {(r["country"], r["city_ascii"]) for r in t.cities.select("country", "city_ascii").collect()}
    terms = [r.asDict() for r in t.search_terms.collect()]
    posts = [r.asDict() for r in t.geo_posts.where((F.col("date") == DAY) & (F.col("language") == "en")).collect()]
    best = {}
    for p in posts:
        for country, city in places:
            if p["near"] != city:
                continue
            for term in terms:
                if p["tweet"] is None or term["keyword"] not in p["tweet"].lower():
                    continue
                key = (term["feed"], country, city, p["link"])
                rank = (term["position"], p["fetched_at"], -1 if p["likes_count"] is None else p["likes_count"])
                if key not in best or rank > best[key][0]:
                    best[key] = (rank, p)
    return {k: v for k, v in best.items() if v[1]["time"] is not None and VALID_TIME.fullmatch(v[1]["time"])}


def test_many_phrases_find_what_single_tests_find(spark, sf001, monkeypatch):
    """Phrases cut out of the posts, very short ones and ones that stand nowhere, some of them twice."""
    t = Tables(spark, sf001)
    posts = t.geo_posts.where("tweet IS NOT NULL")
    rng = random.Random(8)
    texts = [r.tweet.lower() for r in posts.orderBy("id", "fetched_at").limit(300).collect()]
    phrases = [text[k : k + rng.randint(1, 12)] for text in texts for k in [rng.randrange(max(1, len(text)))]]
    phrases = [p for p in phrases if p] + ["zzqx nowhere", "e", "th", "the", "\U0001F600\U0001F600\U0001F600"]
    terms = [("russia", p, i) for i, p in enumerate(phrases + phrases[:20])]
    terms = spark.createDataFrame(terms, "feed string, keyword string, position int")
    find = lambda: Counter(
        (r.id, r.fetched_at, r.city, r.country, r.keyword, r.position) for r in search.keyword_harvest(posts, t.cities, terms, DAY).collect()
    )
    each = find()
    monkeypatch.setattr(search, "PHRASES_PER_LIST", 10)
    assert find() == each and len(each) > 300
