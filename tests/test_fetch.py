import datetime as dt
import json

from seisflow.sources.feed import parse_feed_documents
from seisflow.sources.fetch import fetch_feed_slices


def fake_service(url, params):
    # A made-up feed service: one feature per slice, stamped with the slice start.
    start = params["starttime"]
    feature = {"type": "Feature", "id": f"ev-{start}", "properties": {"mag": 5.5, "time": 1},
               "geometry": {"coordinates": [1, 2, 3]}}
    if start.startswith("2026-01-03"):
        return 503, None
    return 200, json.dumps({"type": "FeatureCollection", "features": [feature]})


def test_one_request_per_half_open_slice(spark):
    docs = fetch_feed_slices(spark, "https://feed.example.invalid/query", dt.datetime(2026, 1, 1),
                             dt.datetime(2026, 1, 4, 12), dt.timedelta(days=1), fetcher=fake_service)
    rows = sorted(docs.collect(), key=lambda r: r.doc_id)
    assert [r.query_starttime for r in rows] == ["2026-01-01T00:00:00", "2026-01-02T00:00:00",
                                                 "2026-01-03T00:00:00", "2026-01-04T00:00:00"]
    outcomes = {r.doc_id: r.outcome for r in parse_feed_documents(docs).collect()}
    assert outcomes == {0: "ok", 1: "ok", 2: "http_error", 3: "ok"}
