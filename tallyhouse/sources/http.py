"""Fetching feed URLs on the executors.

A table of URLs is fetched with ``mapInPandas``: each task fetches the URLs of
its partition, so the requests spread over the cluster instead of running on
the Spark driver.  Every request yields exactly one row with its HTTP status (null on
a timeout or connection failure), body and client-side error text; nothing is
retried or dropped here, so failures stay visible downstream.

Task retries and repeated actions would fetch again, so callers should write
the result once (as stored responses) and work from that copy.
"""

from __future__ import annotations

import urllib.error
import urllib.request
from collections.abc import Callable, Iterator
from datetime import datetime, timezone

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FETCH_SCHEMA = "request_url string, fetched_at timestamp, http_status int, body string, error string"

# A transport takes (url, timeout in seconds) and returns (status or None, body or None, error or None).
Transport = Callable[[str, float], tuple]


def urllib_transport(url: str, timeout: float) -> tuple:
    """GET ``url`` with the standard library; errors become an error text, never an exception."""
    try:
        with urllib.request.urlopen(url, timeout=timeout) as resp:
            return resp.status, resp.read().decode("utf-8", errors="replace"), None
    except urllib.error.HTTPError as exc:
        body = exc.read().decode("utf-8", errors="replace") if exc.fp is not None else None
        return exc.code, body, f"HTTP {exc.code}"
    except Exception as exc:  # timeouts, DNS and connection failures are reported per URL
        return None, None, f"{type(exc).__name__}: {exc}"


BODIES_HELD = 8  # responses that a task holds before it hands them on


def fetch_urls(urls: DataFrame, url_col: str = "request_url", timeout: float = 10.0, transport: Transport | None = None) -> DataFrame:
    """One row per input row: the URL, when it was fetched, status, body and error."""
    send = transport or urllib_transport
    keep = [c for c in urls.columns if c != url_col]

    def fetch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in (b.iloc[i : i + BODIES_HELD] for b in batches for i in range(0, len(b), BODIES_HELD)):
            rows = []
            for url in batch[url_col]:
                status, body, error = send(url, timeout) if url is not None else (None, None, "no url")
                rows.append((url, pd.Timestamp(datetime.now(timezone.utc)), status, body, error))
            out = pd.DataFrame(rows, columns=["request_url", "fetched_at", "http_status", "body", "error"])
            out["fetched_at"] = pd.to_datetime(out["fetched_at"], utc=True)
            out["http_status"] = out["http_status"].astype("Int32")
            for c in keep:
                out[c] = batch[c].values
            yield out

    schema = FETCH_SCHEMA + "".join(f", {c} {t}" for c, t in urls.select(*keep).dtypes)
    return urls.mapInPandas(fetch, schema)


def endpoint_urls(endpoints: DataFrame) -> DataFrame:
    """The URL to fetch for each endpoint: its base URL trimmed, scheme and host lower-cased."""
    base = F.trim(F.col("base_url"))
    normalized = F.concat(
        F.lower(F.regexp_extract(base, r"^([A-Za-z]+://[^/]+)", 1)), F.regexp_replace(base, r"^[A-Za-z]+://[^/]+", "")
    )
    return endpoints.select("endpoint_id", normalized.alias("request_url"))


def fetch_endpoints(endpoints: DataFrame, timeout: float = 10.0, transport: Transport | None = None, tasks: int = 32) -> DataFrame:
    """Fetch every endpoint URL once; returns endpoint_id, request_url, fetched_at, http_status, body, error.

    The URLs are dealt over ``tasks`` tasks, so at most that many requests run at a time.
    """
    fetched = fetch_urls(endpoint_urls(endpoints).repartition(tasks), timeout=timeout, transport=transport)
    return fetched.select("endpoint_id", "request_url", "fetched_at", "http_status", "body", "error")
