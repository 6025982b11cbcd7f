"""Querying the image service for claimed objects, partition-parallel.

Each task holds a slice of the claimed ids and calls a caller-supplied fetch
function per object, retrying throttled and failed requests up to a limit, honoring
Retry-After, and keeping its own share of a shared request budget. Only ids and
responses cross into Python; the work is spread by repartitioning the claim.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator
from email.utils import parsedate_to_datetime

import pandas as pd
from pyspark.sql import DataFrame

from vitrine.functions.errors import RETRYABLE_STATUSES

RESPONSE_SCHEMA = ("object_id bigint, batch_id string, attempts int, http_status int, retry_after string,"
                   " body string, exception string, last_requested_at timestamp_ntz")

# A fetch function takes (row as dict, attempt number) and returns
# (http_status or None, retry_after text or None, body or None, exception text or None).
Fetch = Callable[[dict, int], tuple]


#: Longest pause, in seconds, before a try for which the service named no time.
MAX_BACKOFF = 60.0


def retry_wait(retry_after: str | None, attempt: int, now: float) -> float:
    """Seconds to wait after try number ``attempt``: what Retry-After asks, given in seconds
    or as an HTTP date, else 1, 2, 4 and so on up to ``MAX_BACKOFF``."""
    text = str(retry_after).strip()
    if text.isdecimal():
        return float(text)
    try:
        return max(0.0, parsedate_to_datetime(text).timestamp() - now)
    except ValueError:
        return min(2.0 ** (attempt - 1), MAX_BACKOFF)


def fetch_responses(claimed: DataFrame, fetch: Fetch, batch_id: str | None = None, max_attempts: int = 8, tasks: int = 8,
                    requests_per_second: float | None = None,
                    clock: Callable[[], float] = time.time, sleep: Callable[[float], None] = time.sleep) -> DataFrame:
    """One final response per claimed object after up to ``max_attempts`` tries.

    Retryable statuses and raised requests are tried again; the pause before is
    that of ``retry_wait``. ``requests_per_second`` is the budget of the whole job, shared
    evenly by its ``tasks`` tasks. Without ``batch_id`` each row's own ``claimed_by_batch`` is kept.
    """
    per_task = None if requests_per_second is None else requests_per_second / tasks

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        last = None
        for batch in batches:
            out = []
            for row in batch.to_dict("records"):
                status = retry_after = body = exc = None
                attempt = 0
                while attempt < max_attempts:
                    attempt += 1
                    if per_task and last is not None:
                        wait = 1.0 / per_task - (clock() - last)
                        if wait > 0:
                            sleep(wait)
                    last = clock()
                    try:
                        status, retry_after, body, exc = fetch(row, attempt)
                    except Exception as err:
                        status, retry_after, body, exc = None, None, None, f"{type(err).__name__}: {err}"
                    if status is not None and status not in RETRYABLE_STATUSES:
                        break
                    if attempt < max_attempts:
                        sleep(retry_wait(retry_after, attempt, clock()))
                out.append((row["object_id"], batch_id or row["claimed_by_batch"], attempt, status, retry_after, body, exc,
                            pd.Timestamp.utcnow().tz_localize(None)))
            yield pd.DataFrame(out, columns=["object_id", "batch_id", "attempts", "http_status", "retry_after",
                                             "body", "exception", "last_requested_at"]).astype(
                {"http_status": "Int32", "attempts": "int32"})

    return claimed.repartition(tasks).mapInPandas(run, RESPONSE_SCHEMA)


HEAD_SCHEMA = "object_id bigint, image_type string, image_url string, http_status int, alive boolean"

# A head check takes (row as dict) and returns the HTTP status of the URL, or None.
HeadCheck = Callable[[dict], object]


def head_check_urls(urls: DataFrame, check: HeadCheck, tasks: int = 8) -> DataFrame:
    """Status of each stored image URL from a caller-supplied head check, spread over
    ``tasks`` tasks; a URL is alive when it answers below 400."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for row in batch.to_dict("records"):
                try:
                    status = check(row)
                except Exception:
                    status = None
                status = None if status is None else int(status)
                out.append((row["object_id"], row["image_type"], row["image_url"], status, status is not None and status < 400))
            yield pd.DataFrame(out, columns=["object_id", "image_type", "image_url", "http_status", "alive"]).astype(
                {"http_status": "Int32"})
    return urls.repartition(tasks).mapInPandas(run, HEAD_SCHEMA)
