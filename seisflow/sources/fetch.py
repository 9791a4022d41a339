"""Parallel fetch of the feed service in half-open time slices.

``FeedSliceSource`` is a Python data source: each input partition is one
slice ``[start, end)`` and one request (``format=geojson``, ``starttime``,
``endtime``, ``minmagnitude``), so the slices are fetched by many tasks
at once.  The fetch function is injectable (option ``fetcher`` as
``module:function``) so that tests and replays can serve stored
responses; the default performs an HTTP GET with a 120 s timeout.  The
output rows have the shape of stored feed documents, ready for
``parse_feed_documents`` and ``flatten_features``.
"""

from __future__ import annotations

import datetime as dt
import importlib
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

DOCUMENT_DDL = ("doc_id bigint, requested_at timestamp, query_starttime string, min_magnitude double, "
                "http_status int, body string, arrived_at timestamp")


def http_fetch(url: str, params: dict[str, str], timeout: float = 120.0) -> tuple[int, str | None]:
    """GET ``url`` with query ``params``; returns (status, body text or None)."""
    import urllib.error
    import urllib.parse
    import urllib.request
    query = urllib.parse.urlencode(params)
    try:
        with urllib.request.urlopen(f"{url}?{query}", timeout=timeout) as resp:
            return resp.status, resp.read().decode("utf-8")
    except urllib.error.HTTPError as err:
        return err.code, None


def _resolve(spec: str | None):
    if not spec:
        return http_fetch
    module, _, name = spec.partition(":")
    return getattr(importlib.import_module(module), name)


class SlicePartition(InputPartition):
    def __init__(self, index: int, start: str, end: str):
        super().__init__(index)
        self.index, self.start, self.end = index, start, end


class FeedSliceReader(DataSourceReader):
    def __init__(self, options: dict[str, str], fetch_fn=None):
        self.fetch_fn = fetch_fn
        self.url = options["url"]
        self.start = dt.datetime.fromisoformat(options["start"])
        self.end = dt.datetime.fromisoformat(options["end"])
        self.step = dt.timedelta(seconds=float(options.get("step_seconds", 86400)))
        self.min_magnitude = float(options.get("min_magnitude", 5))
        self.fetcher = options.get("fetcher")

    def partitions(self) -> list[SlicePartition]:
        parts, lo, i = [], self.start, 0
        while lo < self.end:
            hi = min(lo + self.step, self.end)
            parts.append(SlicePartition(i, lo.isoformat(), hi.isoformat()))
            lo, i = hi, i + 1
        return parts

    def read(self, partition: SlicePartition) -> Iterator[tuple]:
        fetch = self.fetch_fn or _resolve(self.fetcher)
        params = {"format": "geojson", "starttime": partition.start, "endtime": partition.end,
                  "minmagnitude": f"{self.min_magnitude:g}"}
        requested = dt.datetime.now(dt.timezone.utc)
        status, body = fetch(self.url, params)
        yield (partition.index, requested, partition.start, self.min_magnitude, int(status), body,
               dt.datetime.now(dt.timezone.utc))


class FeedSliceSource(DataSource):
    """``spark.read.format("feed_slices")`` with url, start, end, step_seconds, min_magnitude, fetcher."""

    @classmethod
    def name(cls) -> str:
        return "feed_slices"

    def schema(self) -> str:
        return DOCUMENT_DDL

    fetch_fn = None

    def reader(self, schema) -> FeedSliceReader:
        return FeedSliceReader(self.options, type(self).fetch_fn)


def fetch_feed_slices(spark: SparkSession, url: str, start: dt.datetime, end: dt.datetime,
                      step: dt.timedelta = dt.timedelta(days=1), min_magnitude: float = 5.0,
                      fetcher=None) -> DataFrame:
    """Fetch ``[start, end)`` in slices of ``step``, one request per slice, in parallel.

    ``fetcher`` is a function ``(url, params) -> (status, body)`` or a
    ``module:function`` name importable on the workers; by default HTTP.
    A function is shipped to the workers with the data source itself, so
    the workers need not import this package.
    """
    import sys

    from pyspark import cloudpickle
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    fn = fetcher if callable(fetcher) else None
    module = sys.modules.get(getattr(fn, "__module__", "") or "")
    if module is not None and module.__name__ not in ("__main__", "builtins") \
            and not module.__name__.startswith("pyspark"):
        # Ship the caller's fetch function by value, so workers need not import its module.
        cloudpickle.register_pickle_by_value(module)

    class _Source(FeedSliceSource):
        fetch_fn = staticmethod(fn) if fn else None

    spark.dataSource.register(_Source)
    reader = (spark.read.format("feed_slices").option("url", url).option("start", start.isoformat())
              .option("end", end.isoformat()).option("step_seconds", str(step.total_seconds()))
              .option("min_magnitude", str(min_magnitude)))
    if isinstance(fetcher, str):
        reader = reader.option("fetcher", fetcher)
    return reader.load()
