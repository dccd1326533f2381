"""Revisit resolution against a search through all captures."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

from isoframe.llm import revisits

SCHEMA = ("capture_id LONG, url STRING, fetched_at TIMESTAMP, status INT, "
          "headers ARRAY<STRUCT<name: STRING, value: STRING>>")


def made_up():
    """Captures made up for the test: few pages and times, so that ties and gaps occur."""
    rng, start = random.Random(3), datetime(2024, 5, 1)
    rows = []
    for i in range(400):
        headers = [("Date", str(i)), ("Content-Length", str(i))]
        headers += [("ETag", rng.choice(['"a"', 'W/"a"', '"b"']))] * (rng.random() < 0.7)
        headers += [("last-modified", rng.choice("xy"))] * (rng.random() < 0.5)
        rows.append((i, rng.choice(["http://A.com/p/", "https://a.com/p#top", "https://a.com/p?b=1&a=2", "//a.com:80/p?a=2&b=1", None]),
                     start + timedelta(hours=rng.randrange(60)), rng.choice([200, 304, 304, 404]), headers))
    return rows + [(900, "http://a.com/p", None, 304, None), (901, "http://a.com/p", None, 200, None)]


def brute(row, rows):
    page = lambda url: None if url is None else "p?" if "?" in url else "p"
    last = lambda headers, name: next((v for k, v in reversed(headers) if k.lower() == name), None)
    older = [r for r in rows if r[3] == 200 and row[1] and r[1] and row[2] and r[2] and page(r[1]) == page(row[1]) and r[2] < row[2]]
    if not older:
        return "missing", None, None
    best = max(older, key=lambda r: (r[2], r[0]))
    for name in ("etag", "last-modified"):
        mine, other = (last(r[4], name) for r in (row, best))
        if mine and other:
            if mine.removeprefix("W/") != other.removeprefix("W/"):
                return "changed", None, None
            break
    else:
        return "unverified", best[0], merged(row, best)
    return "resolved", best[0], merged(row, best)


def merged(row, best):
    news = [h for h in row[4] if h[0].lower() in revisits.PERMITTED_HEADERS]
    return [h for h in best[4] if h[0].lower() not in {n.lower() for n, _ in news}] + news


def test_every_revisit_finds_the_latest_earlier_response(spark):
    rows = made_up()
    frame = spark.createDataFrame(rows, SCHEMA).selectExpr("*", "1 AS period", "2 AS outcome")
    got = {r.capture_id: (r.outcome, r.original_id, r.headers and [tuple(h) for h in r.headers])
           for r in revisits.resolve_revisits(frame).collect()}
    assert got == {r[0]: brute(r, rows) for r in rows if r[3] == 304}
    assert {"resolved", "unverified", "changed", "missing"} == {o for o, *_ in got.values()}


def test_empty_table(spark):
    assert revisits.resolve_revisits(spark.createDataFrame([], SCHEMA)).count() == 0
