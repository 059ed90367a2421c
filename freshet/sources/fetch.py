"""Fetch each distinct URL politely and record what came back, failures included, as rows.

URLs are grouped by host and each host's URLs are handled in one task, so
the per-host limit holds across the whole cluster without coordination;
within a task a small thread pool keeps at most ``per_host`` requests open
per host and ``overall`` in total.  A host holding a third of all URLs
takes longer, but never faster than its limit allows anyway; every other
host proceeds in parallel on other tasks.

The transport is injected: a function ``(url, timeout) -> (status,
headers, body)`` that raises on failure.  The default uses the standard
library and keeps page bodies only for HTML or text responses.  Results
have the shape of the ``responses`` table and should be written before
they are reused, so a retried stage does not fetch again.
"""

from __future__ import annotations

import threading
import urllib.error
import urllib.request
from collections import defaultdict
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RESPONSE_SCHEMA = ("url string, status int, headers map<string,string>, content_type string, body string, "
                   "error string")
TIMEOUT_SEC = 10
PER_HOST = 2
OVERALL = 20
BODY_TYPES = ("text/html", "text/plain", "application/xhtml")

Transport = Callable[[str, float], tuple]


def http_transport(url: str, timeout: float) -> tuple:
    """GET ``url`` following redirects: ``(status, headers, body)``; body only for HTML or text."""
    request = urllib.request.Request(url, headers={"User-Agent": "freshet-audit"})
    try:
        with urllib.request.urlopen(request, timeout=timeout) as resp:
            headers = dict(resp.headers.items())
            kind = (resp.headers.get("Content-Type") or "").lower()
            body = resp.read().decode("utf-8", "replace") if kind.startswith(BODY_TYPES) else None
            return resp.status, headers, body
    except urllib.error.HTTPError as err:
        return err.code, dict(err.headers.items()) if err.headers else {}, None


def _fetch_partition(transport: Transport, timeout: float, per_host: int, overall: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        frames = [b for b in batches if not b.empty]
        if not frames:
            return
        rows = pd.concat(frames, ignore_index=True)
        gates = defaultdict(lambda: threading.Semaphore(per_host))

        def one(url: str, host: str) -> dict:
            with gates[host]:
                try:
                    status, headers, body = transport(url, timeout)
                    headers = {str(k): str(v) for k, v in (headers or {}).items()}
                    kind = next((v for k, v in headers.items() if k.lower() == "content-type"), None)
                    return {"url": url, "status": status, "headers": headers, "content_type": kind,
                            "body": body, "error": None}
                except Exception as err:
                    return {"url": url, "status": None, "headers": None, "content_type": None, "body": None,
                            "error": f"{type(err).__name__}: {err}"}

        with ThreadPoolExecutor(max_workers=overall) as pool:
            results = list(pool.map(one, rows["url"], rows["host"]))
        yield pd.DataFrame(results, columns=["url", "status", "headers", "content_type", "body", "error"]).astype(
            {"status": "Int32"})
    return run


def fetch_urls(urls: DataFrame, transport: Transport = http_transport, timeout: float = TIMEOUT_SEC,
               per_host: int = PER_HOST, overall: int = OVERALL, partitions: int | None = None) -> DataFrame:
    """One row per distinct URL of ``urls.url``: status, headers, content type, body or error."""
    host = F.lower(F.regexp_extract("url", r"^[a-zA-Z][a-zA-Z0-9+.-]*://([^/:?#]+)", 1))
    distinct = urls.select("url").where(F.col("url").isNotNull()).distinct().withColumn("host", host)
    n = partitions or urls.sparkSession.sparkContext.defaultParallelism
    by_host = distinct.repartition(n, "host")
    return by_host.mapInPandas(_fetch_partition(transport, timeout, per_host, overall), RESPONSE_SCHEMA)
