"""Fetch JSON from an HTTP API on the executors, one request per row of a request table.

The request table is repartitioned so that its partition count bounds how many
requests run at once; each partition sends its requests from a pandas batch
(``mapInPandas``). Every request has a timeout, is retried once after a
transport failure and has its status checked. API keys stay in ``headers``,
never in the output columns or the log.
"""

from __future__ import annotations

import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator, Mapping

import pandas as pd
from pyspark.sql import DataFrame

# A transport sends one GET and returns (status, body); it raises OSError on a
# transport failure (no status).
Transport = Callable[[str, Mapping[str, str], Mapping[str, str], float], tuple[int, str]]

FETCH_SCHEMA = ("attempt int, http_status int, body string, error string, "
                "requested_at timestamp")


def urllib_transport(url: str, headers: Mapping[str, str], params: Mapping[str, str],
                     timeout: float) -> tuple[int, str]:
    """GET ``url`` with query ``params`` using the standard library."""
    full = f"{url}?{urllib.parse.urlencode(params)}" if params else url
    request = urllib.request.Request(full, headers=dict(headers), method="GET")
    try:
        with urllib.request.urlopen(request, timeout=timeout) as response:
            return response.status, response.read().decode("utf-8")
    except urllib.error.HTTPError as exc:
        return exc.code, exc.read().decode("utf-8", errors="replace")


def fetch_json(
    requests_df: DataFrame,
    url: str,
    param_columns: list[str],
    headers: Mapping[str, str] | None = None,
    transport: Transport | None = None,
    timeout: float = 30.0,
    retries: int = 1,
    retry_wait: float = 60.0,
    concurrency: int = 8,
    fail_on_status: bool = False,
) -> DataFrame:
    """One output row per attempt of each request row: the request's columns plus
    ``attempt``, ``http_status`` (NULL after a transport failure), ``body``,
    ``error`` and ``requested_at``.

    A transport failure is retried ``retries`` times after ``retry_wait``
    seconds. A non-2xx status is recorded, or fails the job with
    ``fail_on_status``.
    """
    send = transport or urllib_transport
    hdrs = dict(headers or {})
    in_schema = requests_df.schema
    out_schema = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in in_schema.fields]
                           + [FETCH_SCHEMA])

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        # a few requests at a time, so that few bodies are held
        for batch in (some.iloc[i:i + 8] for some in batches for i in range(0, len(some), 8)):
            rows = []
            for rec in batch.to_dict("records"):
                params = {c: str(rec[c]) for c in param_columns}
                for attempt in range(1, retries + 2):
                    sent = pd.Timestamp.now(tz="UTC")
                    try:
                        status, body = send(url, hdrs, params, timeout)
                        error = None
                    except OSError as exc:
                        status, body, error = None, None, type(exc).__name__
                    rows.append({**rec, "attempt": attempt, "http_status": status, "body": body,
                                 "error": error, "requested_at": sent})
                    if status is not None:
                        if fail_on_status and not 200 <= status < 300:
                            raise RuntimeError(f"HTTP {status} for {params}")
                        break
                    if attempt <= retries:
                        time.sleep(retry_wait)
            out = pd.DataFrame(rows, columns=[*batch.columns, "attempt", "http_status", "body",
                                              "error", "requested_at"])
            out["attempt"] = out["attempt"].astype("Int32")
            out["http_status"] = out["http_status"].astype("Int32")
            yield out

    return requests_df.repartition(concurrency).mapInPandas(run, out_schema)
