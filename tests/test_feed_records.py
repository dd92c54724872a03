"""No record of a feed response is lost because of its neighbours. The responses are made up."""

from __future__ import annotations

import datetime as dt

from emberstar.sources.feed import feed_records, split_feed_pages


def test_scalar_elements_cost_only_themselves(spark):
    now = dt.datetime(2021, 10, 1)
    pages = spark.createDataFrame(
        [(1, now, 200, '[{"id":"7"},5,{"id":8}]'), (2, now, 200, '{"id":"9"}'), (3, now, 200, "[]"), (4, now, 500, None)],
        "page_id long, fetched_at timestamp, http_status int, body string",
    )
    usable, quarantine = split_feed_pages(pages)
    found = {(r["page_id"], r["record_no"], r["id"]) for r in feed_records(usable).collect()}
    assert found == {(1, 0, 7), (1, 2, 8)}
    assert {r["page_id"]: r["reason"] for r in quarantine.collect()} == {
        1: "1 array elements are not objects",
        2: "body is not a JSON array",
        4: "http status 500",
    }
