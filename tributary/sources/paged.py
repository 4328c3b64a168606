"""A Spark data source for HTTP APIs that answer in pages.

Register it once, then read it like any other format::

    spark.dataSource.register(PagedApi)
    spark.read.format("paged_api").options(url="https://...", requests='[{"league": 1}]').load()

``requests`` is a JSON array with the query parameters of each list to fetch. Each of
them is followed from its first page to the last, and every page is one row. Groups of
requests are Spark partitions, so they run side by side, and a lost task repeats
only its own group. A page is handed on before the next one is asked for.

Other options: ``group`` (requests in a partition, 16), ``timeout`` and ``retry_wait``
(seconds, 30 and 60), ``page`` (name of the page parameter, "page") and
``header.<name>`` for request headers.
"""

from __future__ import annotations

import json
import time
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from tributary.sources.api import urllib_transport


@dataclass
class Requests(InputPartition):
    """Parameters of the lists that one task fetches."""

    params: list[dict[str, str]]


class PagedApi(DataSource):
    """Rows of (request, page, pages, body): the parameters, the page's number, their count and its JSON text."""

    @classmethod
    def name(cls) -> str:
        return "paged_api"

    def schema(self) -> str:
        return "request map<string, string>, page int, pages int, body string"

    def reader(self, schema) -> PagedReader:
        return PagedReader(self.options)


class PagedReader(DataSourceReader):
    """Follows the pages of each request. Subclasses can answer calls from elsewhere with ``send``."""

    def __init__(self, options: Mapping[str, str]):
        self.options = dict(options)

    def send(self, params: Mapping[str, str]) -> tuple[int, str]:
        """Status and body of one call; an ``OSError`` if it fails in transport."""
        headers = {k.split(".", 1)[1]: v for k, v in self.options.items() if k.startswith("header.")}
        return urllib_transport(self.options["url"], headers, params, float(self.options.get("timeout", 30)))

    def partitions(self) -> list[Requests]:
        params = [{k: str(v) for k, v in r.items()} for r in json.loads(self.options["requests"])]
        group = int(self.options.get("group", 16))
        return [Requests(params[i:i + group]) for i in range(0, len(params), group)] or [Requests([])]

    def fetch(self, params: Mapping[str, str]) -> str:
        """The body of one page. A failed call is repeated once; a status other than 2xx ends the job."""
        try:
            status, body = self.send(params)
        except OSError:
            time.sleep(float(self.options.get("retry_wait", 60)))
            status, body = self.send(params)
        if not 200 <= status < 300:
            raise RuntimeError(f"HTTP {status} for {dict(params)}")
        return body

    def read(self, partition: Requests) -> Iterator[tuple]:
        for params in partition.params:
            page = pages = 1
            while page <= pages:
                body = self.fetch({**params, self.options.get("page", "page"): str(page)})
                pages = int(json.loads(body)["paging"]["total"])
                yield params, page, pages, body
                page += 1
