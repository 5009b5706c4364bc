"""Tests for feed ingestion, using a stub transport instead of the network."""

import io
import json
from pathlib import Path
from urllib.error import HTTPError, URLError
from urllib.parse import parse_qsl, urlsplit

import pytest

from seismolake.operators.filters import DateWindow
from seismolake.plans.fetch import (
    land_responses,
    fetch_and_land,
    require_usable_responses,
)
from seismolake.sources import feed
from seismolake.sources.feed import HttpFeed, RetryPolicy, http_get, read_feed
from tests.builders import DAY_1, DAY_2, DAY_3, make_df
from tests.compare import rows

URL = "https://feed.example/query"
RETRY_POLICY = RetryPolicy(retries=2, backoff_factor=0, timeout_seconds=7)
REQUEST_SCHEMA = (
    "request_id bigint, window_start date, window_end date, min_magnitude double"
)


def make_stub_transport(call_log_dir, statuses):
    """Build a stub feed that returns each start date's statuses in order and logs calls to files."""

    def transport(url, timeout):
        query = dict(parse_qsl(urlsplit(url).query))
        with Path(call_log_dir, query["starttime"]).open("a") as call_log:
            attempt = call_log.tell()
            call_log.write("x")
        body = json.dumps({"features": [query], "timeout": timeout})
        return statuses[query["starttime"]][attempt], body

    return HttpFeed(URL, transport=transport)


def test_retries_transient_failures_and_fetches_each_response_once(
    spark, tmp_path, root
):
    statuses = {
        str(DAY_1): [None, 503, 200],
        str(DAY_2): [429, 404],
        str(DAY_3): [500, 502, 504],
    }
    requests = [
        (1, DAY_1, DAY_3, None),
        (2, DAY_2, DAY_3, 1.0),
        (3, DAY_3, DAY_3, None),
        (4,),
    ]
    outcomes_df = fetch_and_land(
        make_df(spark, requests, REQUEST_SCHEMA),
        make_stub_transport(tmp_path, statuses),
        root,
        RETRY_POLICY,
    )
    for _ in range(2):
        assert rows(outcomes_df) == [
            (1, "ok", 3, 200, 1),
            (2, "refused", 2, 404, None),
            (3, "exhausted", 3, 504, None),
            (4, "unanswered", 0, None, None),
        ]
    assert [(tmp_path / day).read_text() for day in statuses] == ["xxx", "xx", "xxx"]


def test_window_is_split_into_daily_requests_within_one_run(spark, tmp_path):
    source = make_stub_transport(tmp_path, {str(DAY_1): [200], str(DAY_2): [200]})
    responses = sorted(
        read_feed(spark, source, DateWindow(DAY_1, DAY_3), 2.5, RETRY_POLICY).collect()
    )
    assert [(row.start_date, row.end_date) for row in responses] == [(DAY_1, DAY_3)] * 2
    expected_query = {
        "format": "geojson",
        "starttime": "2024-02-12",
        "endtime": "2024-02-13",
    }
    expected_query["minmagnitude"] = "2.5"
    assert json.loads(responses[1].body) == {"features": [expected_query], "timeout": 7}


def test_window_with_missing_day_fails_validation(spark, tmp_path, root):
    source = make_stub_transport(tmp_path, {str(DAY_1): [503, 200], str(DAY_2): [400]})
    landed_df = land_responses(
        read_feed(spark, source, DateWindow(DAY_1, DAY_3), None, RETRY_POLICY), root
    )
    require_usable_responses(landed_df.filter("http_status != 400"))
    with pytest.raises(RuntimeError, match="http_400"):
        require_usable_responses(landed_df)


def test_retry_backoff_is_exponential():
    assert [RetryPolicy().pause_after(attempt) for attempt in (1, 2, 3)] == [0.5, 1, 2]


@pytest.mark.parametrize(
    ("failure", "answer"),
    [
        (HTTPError(URL, 503, "busy", {}, io.BytesIO()), (503, "busy")),
        (URLError("no route"), (None, None)),
        (TimeoutError(), (None, None)),
    ],
)
def test_http_get_converts_errors_to_responses(monkeypatch, failure, answer):
    def failing_urlopen(*_, **__):
        raise failure

    monkeypatch.setattr(feed, "urlopen", failing_urlopen)
    assert http_get(URL, 1) == answer
