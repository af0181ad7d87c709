"""Jobs checked against plain-Python computations over the same tables."""

import datetime as dt
import json
import re

import pytest

from postpulse.plans import result_jobs as R
from postpulse.plans import storage_jobs as S
from postpulse.session import Tables

DAY = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2}")
TIME = re.compile(r"(2[0-3]|[01]?[0-9]):[0-5]?[0-9]:[0-5]?[0-9]")
PATH = re.compile(r"raw_tweets/([0-9]{4}-[0-9]{2}-[0-9]{2})/(ukraine|russia)/(ukraine|russia)_(.+)_([0-9]{4}-[0-9]{2}-[0-9]{2})_tweets\.csv")


def strict_day(text):
    if text is None or not DAY.fullmatch(text):
        return None
    try:
        return dt.date.fromisoformat(text)
    except ValueError:
        return None


def document_day(text):
    if text is None:
        return None
    rest = text[10:]
    if rest and not rest.startswith("T"):
        return None
    return strict_day(text[:10])


def python_points(spark, tables):
    out = []
    for r in Tables(spark, tables).api_responses.collect():
        if r["status"] != 200 or r["body"] is None:
            continue
        try:
            body = json.loads(r["body"])
        except ValueError:
            continue
        pts = body.get("documentResponse") if isinstance(body, dict) else None
        if not isinstance(pts, list):
            continue
        for i, p in enumerate(pts, 1):
            p = p if isinstance(p, dict) else {}
            loc, date, sent, cnt = p.get("location"), p.get("date"), p.get("sentiment"), p.get("count")
            cnt = cnt if isinstance(cnt, int) and not isinstance(cnt, bool) else None
            sent = float(sent) if isinstance(sent, (int, float)) and not isinstance(sent, bool) else None
            out.append((r["response_id"], i, loc if isinstance(loc, str) else None,
                        date if isinstance(date, str) else None, sent, cnt))
    return out


@pytest.fixture(scope="module", params=["sf001", "odd"])
def tables(request):
    return request.getfixturevalue(request.param)


def test_parse_response(spark, tables):
    got = sorted(tuple(r) for r in R.parse_response_job(spark, tables).collect())
    assert got == sorted(python_points(spark, tables))


def test_response_points_valid(spark, tables):
    expected = sorted(
        (rid, pos, loc, document_day(date), sent, cnt)
        for rid, pos, loc, date, sent, cnt in python_points(spark, tables)
        if loc is not None and cnt is not None and document_day(date) is not None
    )
    got = sorted(tuple(r) for r in R.response_points_valid_job(spark, tables).collect())
    assert got == expected


def python_reason(r):
    m = PATH.fullmatch(r["source_file"] or "")
    if not (m and m.group(1) == m.group(5) and m.group(2) == r["feed"] and m.group(3) == r["feed"]):
        return "bad_file"
    if strict_day(r["date"]) is None:
        return "bad_date"
    if r["time"] is None or not TIME.fullmatch(r["time"]):
        return "bad_time"
    if not r["tweet"]:
        return "no_text"
    return None


def test_landing_validation(spark, tables):
    from collections import Counter

    got = Counter((r["id"], r["source_file"], r["collected_at"], r["reason"])
                  for r in S.landing_validation_job(spark, tables).collect())
    expected = Counter((r["id"], r["source_file"], r["collected_at"], python_reason(r))
                       for r in Tables(spark, tables).landing_posts.collect())
    assert got == expected


def test_export_response_order(spark, tables):
    for r in R.export_response_job(spark, tables).collect():
        pts = json.loads(r["body"])["documentResponse"]
        assert len(pts) == r["n_points"]
        assert all(set(p) == {"location", "date", "sentiment", "count"} for p in pts)

        def key(p):
            return tuple((p[k] is not None, p[k] if p[k] is not None else 0) for k in ("location", "date", "sentiment", "count"))

        assert [key(p) for p in pts] == sorted(key(p) for p in pts)
