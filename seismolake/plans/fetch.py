"""Fetch multiple date windows from the feed and report the outcome of each request."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, max_by, struct, when, zeroifnull

from seismolake import schemas
from seismolake.layout import Layer
from seismolake.operators.payloads import count_features, is_usable, parse_payloads
from seismolake.sinks.files import replace_layer
from seismolake.sources.feed import DEFAULT_POLICY, Feed, RetryPolicy, is_retryable
from seismolake.sources.layers import read_layer


def land_responses(responses: DataFrame, path: str) -> DataFrame:
    """Write responses to storage and read them back, so later actions do not repeat the requests."""
    layer = Layer(path, schemas.RESPONSES)
    replace_layer(responses, layer)
    return read_layer(responses.sparkSession, layer)


def require_usable_responses(responses: DataFrame) -> None:
    """Raise if any request has no usable response, so an outage cannot erase an existing run."""
    grouped_responses = parse_payloads(responses).groupBy("request_id")
    request_statuses = grouped_responses.agg(
        bool_or(is_usable()).alias("ok"), max_by("rejection", "attempt").alias("why")
    )
    failure = request_statuses.filter("NOT ok").first()
    if failure:
        raise RuntimeError(
            f"the feed did not answer request {failure.request_id}: {failure.why}"
        )


def fetch_and_land(
    requests: DataFrame,
    feed: Feed,
    path: str,
    retry_policy: RetryPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Fetch resolved requests, land every attempt at ``path`` and return one ``outcome`` per request.

    The outcome is ``ok`` or ``bad_payload`` for HTTP 200, ``refused`` for any other non-retryable
    status, ``exhausted`` when retries run out, and otherwise ``unanswered``. Failures are returned
    as rows, so one failed request never aborts the others.
    """
    parsed_responses = parse_payloads(
        land_responses(feed.answer(requests, retry_policy), path)
    )
    feature_count = when(is_usable(), count_features()).alias("feature_count")
    attempts = parsed_responses.select(
        "request_id", "attempt", "response_id", "http_status", feature_count
    )
    attempt_summary = attempts.groupBy("request_id").agg(
        count("*").cast("int").alias("attempts"),
        F.max(struct("attempt", "response_id", "http_status", "feature_count")).alias(
            "last"
        ),
    )
    last_status = col("last.http_status")
    outcome = (
        when(col("last.feature_count").isNotNull(), "ok")
        .when(last_status == 200, "bad_payload")
        .when(~is_retryable(last_status), "refused")
        .when(col("attempts") > retry_policy.retries, "exhausted")
        .otherwise("unanswered")
    )
    return requests.join(attempt_summary, "request_id", "left").select(
        "request_id",
        outcome.alias("outcome"),
        zeroifnull("attempts").alias("attempts"),
        last_status.alias("last_status"),
        "last.feature_count",
    )
