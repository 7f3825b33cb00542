"""The job API read by Spark: one task per (country, title) request, fetching on executors.

``fetch_pages`` takes the requests of many runs as a DataFrame, which stays on
the cluster; the ``job_api`` format plans the requests of a single run from its
options.  A task walks the API's cursor paging serially (a cursor chain cannot
be split), up to the page cap, and yields one row per page fetched: the request,
``page_no``, the ``cursor`` sent (null on page 1), the HTTP ``status`` and the ``body``.
Unnesting the pages into postings is then ordinary Spark work.  Parallelism
comes from the number of requests, and the API's rate limit is shared by all
tasks, so the number of requests per scan should be kept in line with it.

Requests carry a bearer token, ``title``, the upper-cased ``location``,
``limit`` and ``extra_fields=description``.  Connection errors, read errors
and the statuses 429, 500, 502, 503 and 504 are retried up to 4 times with
exponential back-off (factor 1 second), honouring ``Retry-After``; each
request times out after 30 seconds.

Options of the ``job_api`` format:

* ``countries`` (the raw comma list), ``title``, ``limit``, ``max_pages``;
* ``base_url`` and ``token`` of the API, and ``timeout``;
* ``on_error``: ``fail`` (default; a page that is not 200, not one JSON object
  or whose ``data`` is not a list fails the scan) or ``record`` (the page is
  emitted and paging of that request stops).
"""

from __future__ import annotations

import json
import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from hirelake.sources.api_pages import (
    DEFAULT_COUNTRIES,
    DEFAULT_MAX_PAGES,
    DEFAULT_PAGE_LIMIT,
    DEFAULT_TITLE,
    EXTRA_FIELDS,
)

# HTTP policy of the poller: retried statuses, retries, back-off factor, timeout.
RETRY_STATUSES = (429, 500, 502, 503, 504)
TOTAL_RETRIES = 4
BACKOFF_FACTOR = 1.0
TIMEOUT_SECONDS = 30

PAGE_SCHEMA = StructType([
    StructField("run_id", LongType()),
    StructField("country", StringType()),
    StructField("title", StringType()),
    StructField("page_no", IntegerType()),
    StructField("cursor", StringType()),
    StructField("status", IntegerType()),
    StructField("body", StringType()),
])
_PAGE_ARROW = pa.schema([("run_id", pa.int64()), ("country", pa.string()), ("title", pa.string()), ("page_no", pa.int32()),
                         ("cursor", pa.string()), ("status", pa.int32()), ("body", pa.string())])


class PageShapeError(ValueError):
    """A page body that cannot be unnested."""


# -- transports ---------------------------------------------------------------------

class HttpTransport:
    """GET requests with a bearer token; returns (status, headers, body text)."""

    def __init__(self, base_url: str, token: str, timeout: float = TIMEOUT_SECONDS):
        if not token:
            raise ValueError("an API token is required")
        self.base_url = base_url
        self.token = token
        self.timeout = timeout

    def get(self, params: dict) -> tuple[int, dict, str]:
        url = f"{self.base_url}?{urllib.parse.urlencode(params)}"
        req = urllib.request.Request(url, headers={"Authorization": f"Bearer {self.token}",
                                                   "Accept": "application/json"})
        try:
            with urllib.request.urlopen(req, timeout=self.timeout) as resp:
                return resp.status, dict(resp.headers), resp.read().decode("utf-8", "replace")
        except urllib.error.HTTPError as err:
            return err.code, dict(err.headers or {}), err.read().decode("utf-8", "replace")
        except urllib.error.URLError as err:
            raise ConnectionError(str(err.reason)) from err


# -- retries and paging -------------------------------------------------------------

def retry_after_seconds(headers: dict) -> float | None:
    for key, value in headers.items():
        if key.lower() == "retry-after":
            try:
                return max(0.0, float(value))
            except (TypeError, ValueError):
                return None
    return None


def get_with_retries(transport, params: dict, retries: int = TOTAL_RETRIES, backoff: float = BACKOFF_FACTOR,
                     sleep: Callable[[float], None] = time.sleep) -> tuple[int, str]:
    """One request, retried on connection errors and retryable statuses."""
    for attempt in range(retries + 1):
        try:
            status, headers, body = transport.get(params)
        except (ConnectionError, TimeoutError):
            if attempt == retries:
                raise
            sleep(backoff * (2 ** attempt))
            continue
        if status in RETRY_STATUSES and attempt < retries:
            wait = retry_after_seconds(headers)
            sleep(wait if wait is not None else backoff * (2 ** attempt))
            continue
        return status, body
    raise AssertionError("unreachable")


def page_items_and_cursor(body: str) -> tuple[list, str | None]:
    """Elements of ``data`` and the next cursor; raises PageShapeError for bad shapes."""
    if body is None:
        raise PageShapeError("page body is empty")
    try:
        envelope = json.loads(body)
    except ValueError as err:
        raise PageShapeError("page body is not JSON") from err
    if not isinstance(envelope, dict):
        raise PageShapeError("page body is not a JSON object")
    data = envelope.get("data", [])
    if not isinstance(data, list):
        raise PageShapeError("a page holds its postings as a list")
    pagination = envelope.get("pagination")
    cursor = pagination.get("next_page") if isinstance(pagination, dict) else None
    return data, (cursor if isinstance(cursor, str) and cursor else None)


def walk_pages(transport, country: str, title: str, limit: int, max_pages: int, on_error: str = "fail",
               sleep: Callable[[float], None] = time.sleep,
               retries: int = TOTAL_RETRIES) -> Iterator[tuple[int, str | None, int, str]]:
    """Yield (page_no, cursor sent, status, body) following ``next_page`` up to ``max_pages``."""
    cursor = None
    for page_no in range(1, max_pages + 1):
        params = {"title": title, "location": country.upper(), "limit": limit, "extra_fields": EXTRA_FIELDS}
        if cursor:
            params["next_page"] = cursor
        status, body = get_with_retries(transport, params, retries=retries, sleep=sleep)
        yield page_no, cursor, status, body
        if status != 200:
            if on_error == "fail":
                raise RuntimeError(f"API request for {country!r} failed with status {status}")
            return
        try:
            _, cursor = page_items_and_cursor(body)
        except PageShapeError:
            if on_error == "fail":
                raise
            return
        if cursor is None:
            return


def plan_requests(countries: str | None, title: str | None, limit=None, max_pages=None) -> list[dict]:
    """Requests of one run: the country list split on commas, trimmed, lower-cased, blanks dropped."""
    raw = DEFAULT_COUNTRIES if countries is None else countries
    names = [c.strip(" \t\n\r\f\v").lower() for c in raw.split(",")]
    return [{"country": c, "title": title if title is not None else DEFAULT_TITLE,
             "page_limit": int(limit) if limit is not None else DEFAULT_PAGE_LIMIT,
             "max_pages": int(max_pages) if max_pages is not None else DEFAULT_MAX_PAGES}
            for c in names if c]


def request_pages(transport, request: dict, on_error: str) -> Iterator[tuple]:
    """The pages of one request as rows of PAGE_SCHEMA."""
    for page in walk_pages(transport, request["country"], request["title"], request["page_limit"], request["max_pages"], on_error):
        yield (request.get("run_id"), request["country"], request["title"], *page)


def fetch_pages(requests: DataFrame, transport, tasks: int | None = None, on_error: str = "record") -> DataFrame:
    """Fetch the pages of every request (run_id, country, title, page_limit, max_pages) on the executors.

    ``transport`` has ``get(params)``, as ``HttpTransport`` has, and goes to the
    tasks.  A request that stands in the plan twice is made once.  ``tasks``
    bounds how many requests run side by side in the end; by default each has
    a task of its own.  Fetching has effects, so write the result before using
    it more than once.
    """
    _ship_by_value()
    names = ["run_id", "country", "title", "page_limit", "max_pages"]
    once = requests.select(*names).dropDuplicates(["run_id", "country", "title"])

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for request in batch.to_pylist():
                pages = [dict(zip(PAGE_SCHEMA.names, row)) for row in request_pages(transport, request, on_error)]
                yield pa.RecordBatch.from_pylist(pages, schema=_PAGE_ARROW)

    return once.repartition(tasks or max(1, once.count())).mapInArrow(walk, PAGE_SCHEMA)


# -- the data source ----------------------------------------------------------------

class ApiRequest(InputPartition):
    """The request that one task walks."""

    def __init__(self, request: dict):
        super().__init__(request)
        self.request = request


class JobApiReader(DataSourceReader):
    def __init__(self, options: dict):
        self.options = dict(options)

    def partitions(self):
        return [ApiRequest(r) for r in plan_requests(self.options.get("countries"), self.options.get("title"),
                                                     self.options.get("limit"), self.options.get("max_pages"))]

    def read(self, partition):
        http = HttpTransport(self.options["base_url"], self.options.get("token", ""), float(self.options.get("timeout", TIMEOUT_SECONDS)))
        yield from request_pages(http, partition.request, self.options.get("on_error", "fail"))


class JobApiDataSource(DataSource):
    """``spark.read.format("job_api")``: pages fetched from the job API, one task per request."""

    @classmethod
    def name(cls) -> str:
        return "job_api"

    def schema(self):
        return PAGE_SCHEMA

    def reader(self, schema):
        return JobApiReader(self.options)


def _ship_by_value() -> None:
    """Pickle this module's code by value, so executors need not have the package to run the fetching tasks."""
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__])


def register(spark) -> None:
    """Register the ``job_api`` format."""
    _ship_by_value()
    spark.dataSource.register(JobApiDataSource)
