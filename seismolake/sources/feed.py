"""Pluggable event feed sources: live HTTP requests or replay of recorded responses."""

import time
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from http.client import HTTPException
from typing import Protocol
from urllib.error import HTTPError
from urllib.parse import urlencode
from urllib.request import Request, urlopen

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_add, lit, unix_date, when
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from seismolake import schemas
from seismolake.operators.filters import DateWindow
from seismolake.operators.ranking import top_per_group
from seismolake.operators.sizing import semi_join

# HTTP statuses that indicate a transient failure. A missing status is also treated as transient.
RETRY_STATUSES = (429, 500, 502, 503, 504)


@dataclass(frozen=True)
class RetryPolicy:
    """Per-attempt timeout, plus the retry limit and backoff for transient failures."""

    retries: int = 5
    backoff_factor: float = 0.5
    timeout_seconds: float = 60

    def pause_after(self, attempt: int) -> float:
        """Return the exponential backoff delay in seconds after a failed attempt."""
        return self.backoff_factor * 2 ** (attempt - 1)


DEFAULT_POLICY = RetryPolicy()


def is_retryable(status: Column) -> Column:
    """Return whether an attempt with this HTTP status should be retried."""
    return status.isNull() | status.isin(*RETRY_STATUSES)


class Feed(Protocol):
    """Interface for sources that return responses to date-window requests."""

    def answer(self, requests: DataFrame, policy: RetryPolicy) -> DataFrame:
        """Return one row of ``schemas.RESPONSES`` per attempt.

        Requests have ``request_id``, ``window_start``, ``window_end`` and ``min_magnitude``.
        """


def http_get(url: str, timeout: float) -> tuple[int | None, str | None]:
    """Return the status and body of a GET; both are None if connecting or reading fails."""
    try:
        with urlopen(
            Request(url, headers={"User-Agent": "seismolake"}), timeout=timeout
        ) as resp:
            return resp.status, resp.read().decode(errors="replace")
    except HTTPError as error:
        return error.code, error.reason
    except (OSError, HTTPException):
        return None, None


@dataclass(frozen=True)
class HttpFeed:
    """Client for an FDSN GeoJSON event service, called from at most ``connections`` tasks.

    Every Spark action on the result repeats the HTTP requests, so write it to storage first.
    """

    url: str
    connections: int = 4
    transport: Callable[[str, float], tuple[int | None, str | None]] = http_get

    def answer(self, requests: DataFrame, policy: RetryPolicy) -> DataFrame:
        """Fetch responses for each request with a non-null ``window_start``."""
        schema = to_arrow_schema(StructType.fromDDL(schemas.RESPONSES))

        def fetch_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for request in batch.to_pylist():
                    yield pa.RecordBatch.from_pylist(
                        list(self._attempts(request, policy)), schema
                    )

        valid_requests = requests.where(col("window_start").isNotNull())
        return valid_requests.repartition(self.connections).mapInArrow(
            fetch_partition, schemas.RESPONSES
        )

    def _attempts(self, request: dict, policy: RetryPolicy) -> Iterator[dict]:
        start = request["window_start"]
        end = request["window_end"]
        params = {"format": "geojson", "starttime": start, "endtime": end}
        if request["min_magnitude"] is not None:
            params["minmagnitude"] = request["min_magnitude"]
        for attempt in range(1, policy.retries + 2):
            if attempt > 1:
                time.sleep(policy.pause_after(attempt - 1))
            status, body = self.transport(
                f"{self.url}?{urlencode(params)}", policy.timeout_seconds
            )
            yield {
                "response_id": request["request_id"] * (policy.retries + 1) + attempt,
                "request_id": request["request_id"],
                "attempt": attempt,
                "start_date": start,
                "end_date": end,
                "fetched_at": datetime.now(UTC),
                "http_status": status,
                "body": body,
            }
            if status is not None and status not in RETRY_STATUSES:
                return


@dataclass(frozen=True)
class RecordedFeed:
    """Replays recorded responses instead of calling the service, with no backoff delays."""

    responses: DataFrame

    def answer(self, requests: DataFrame, policy: RetryPolicy) -> DataFrame:
        """Return each request's attempts up to the first non-retryable one or the retry limit."""
        attempts = self.responses.drop("body")
        ranked_attempts = top_per_group(
            attempts, ["request_id"], ["attempt", "response_id"], policy.retries + 1
        )
        terminal_rank = when(~is_retryable(col("http_status")), col("rank"))
        replayed_attempts = (
            ranked_attempts.withColumn(
                "last_rank", F.min(terminal_rank).over(Window.partitionBy("request_id"))
            )
            .where("last_rank IS NULL OR rank <= last_rank")
            .join(requests, "request_id", "left_semi")
        )
        return semi_join(self.responses, replayed_attempts.select("response_id"))


def read_feed(
    spark: SparkSession,
    feed: Feed,
    window: DateWindow,
    min_magnitude: float | None = None,
    policy: RetryPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Fetch a date window with one request per day, to keep payloads small and load in parallel.

    All responses are tagged with the full window's dates, so they belong to a single run.
    """
    day = date_add(lit(window.start), col("id").cast("int"))
    requests = spark.range(len(window.days())).select(
        unix_date(day).cast("bigint").alias("request_id"),
        day.alias("window_start"),
        date_add(day, 1).alias("window_end"),
        lit(min_magnitude).cast("double").alias("min_magnitude"),
    )
    responses = feed.answer(requests, policy)
    return responses.withColumns(
        {"start_date": lit(window.start), "end_date": lit(window.end)}
    )
