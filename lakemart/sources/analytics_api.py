"""The paged web-analytics service as a Spark Python data source.

One task per (site, day) to fetch, dealt into a bounded number of input
partitions: a task requests pages of visits from its start offset until a
page comes back shorter than the page size, keeps the records of its own
site, and stops at an error reply.  The
offset advances by the number of records *returned*, so a foreign record
does not end the day early.  A second source reads each site's goal and
custom-dimension definitions, one partition per site and kind.

The fetcher is injected: :class:`HttpFetcher` talks to the service;
:class:`FolderFetcher` reads the same pages from files (one JSON document
per line), which is how the jobs run without the service.
"""

from __future__ import annotations

import datetime as dt
import json
import os
import urllib.parse
import urllib.request
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

VISIT_SCHEMA = "idSite int, day date, position long, visit string, error string"
META_SCHEMA = "idSite int, kind string, definition string, error string"


class ApiError(RuntimeError):
    pass


@dataclass(frozen=True)
class HttpFetcher:
    """Requests the service's HTTP API (visit log, goals, custom dimensions)."""

    base_url: str
    token: str | None = None
    timeout: float = 60.0

    def _get(self, params: dict) -> object:
        q = {"module": "API", "format": "JSON", **params}
        if self.token:
            q["token_auth"] = self.token
        url = f"{self.base_url}?{urllib.parse.urlencode(q)}"
        with urllib.request.urlopen(url, timeout=self.timeout) as resp:
            return json.loads(resp.read().decode("utf-8"))

    def visits(self, site: int, day: dt.date, offset: int, limit: int) -> object:
        return self._get(
            {
                "method": "Live.getLastVisitsDetails",
                "idSite": site,
                "period": "day",
                "date": day.isoformat(),
                "filter_offset": offset,
                "filter_limit": limit,
            }
        )

    def definitions(self, site: int, kind: str) -> object:
        method = "Goals.getGoals" if kind == "goal" else "CustomDimensions.getConfiguredCustomDimensions"
        return self._get({"method": method, "idSite": site})


def _folder_lines(folder: str) -> tuple[str, ...] | dict:
    """The JSON lines of every file in ``folder``, or an error reply."""
    if not os.path.isdir(folder):
        return ()
    err = os.path.join(folder, "error.json")
    if os.path.exists(err):
        with open(err, encoding="utf-8") as fh:
            return json.load(fh)
    out: list[str] = []
    for name in sorted(os.listdir(folder)):
        if name.startswith((".", "_")) or name == "error.json":
            continue
        with open(os.path.join(folder, name), encoding="utf-8") as fh:
            out.extend(line.rstrip("\n") for line in fh if line.strip())
    return tuple(out)


@dataclass(frozen=True)
class FolderFetcher:
    """Pages read from files: ``visits/site=<s>/day=<yyyy-mm-dd>/*`` and
    ``<kind>/site=<s>/*`` hold one JSON document per line.  A file named
    ``error.json`` in a folder makes every request there an error reply."""

    root: str
    # pages already read, per folder; each task unpickles its own fetcher, so
    # the cache lives for one task and paging through a day reads it once
    _cache: dict = field(default_factory=dict, compare=False, repr=False)

    def _lines(self, folder: str) -> tuple[str, ...] | dict:
        if folder not in self._cache:
            self._cache[folder] = _folder_lines(folder)
        return self._cache[folder]

    def visits(self, site: int, day: dt.date, offset: int, limit: int) -> object:
        lines = self._lines(os.path.join(self.root, "visits", f"site={site}", f"day={day.isoformat()}"))
        if isinstance(lines, dict):
            return lines
        return [json.loads(x) for x in lines[offset : offset + limit]]

    def definitions(self, site: int, kind: str) -> object:
        lines = self._lines(os.path.join(self.root, kind, f"site={site}"))
        if isinstance(lines, dict):
            return lines
        return [json.loads(x) for x in lines]


def is_error(reply: object) -> bool:
    return isinstance(reply, dict) and reply.get("result") == "error"


class DayPartition(InputPartition):
    """Some (site, day, start offset) tasks, fetched one after the other."""

    def __init__(self, tasks: list[tuple[int, str, int]]):
        self.tasks = tasks


class SitePartition(InputPartition):
    def __init__(self, site: int, kind: str):
        self.site, self.kind = site, kind


def _site_of(record: dict) -> int | None:
    for k in ("idSite", "idsite"):
        if k in record:
            try:
                return int(record[k])
            except (TypeError, ValueError):
                return None
    return None


def visit_source(fetcher, page_size: int = 1000) -> type[DataSource]:
    """A data source class reading visit logs with ``fetcher``.

    Options: ``tasks``, a JSON list of ``[site, "yyyy-mm-dd", start_offset]``;
    ``partitions``, the largest number of input partitions (tasks are dealt
    round-robin into them, so a long calendar does not pay one task each)."""

    class VisitReader(DataSourceReader):
        def __init__(self, options):
            self.tasks = [(int(s), d, int(o)) for s, d, o in json.loads(options.get("tasks", "[]"))]
            self.max_partitions = max(1, int(options.get("partitions", "64")))

        def partitions(self) -> Sequence[InputPartition]:
            n = min(self.max_partitions, len(self.tasks)) or 1
            return [DayPartition(self.tasks[i::n]) for i in range(n)]

        def read(self, partition: DayPartition) -> Iterator[tuple]:
            for site, day_text, start in partition.tasks:
                yield from read_day(site, dt.date.fromisoformat(day_text), start)

    def read_day(site: int, day: dt.date, start: int) -> Iterator[tuple]:
        offset = start
        while True:
            reply = fetcher.visits(site, day, offset, page_size)
            if is_error(reply):
                yield (site, day, offset, None, str(reply.get("message")))
                return
            page = list(reply)
            for i, record in enumerate(page):
                if _site_of(record) == site:
                    yield (site, day, offset + i, json.dumps(record, separators=(",", ":")), None)
            offset += len(page)
            if len(page) < page_size:
                return

    class VisitLogSource(DataSource):
        @classmethod
        def name(cls) -> str:
            return "analytics_visits"

        def schema(self) -> str:
            return VISIT_SCHEMA

        def reader(self, schema) -> DataSourceReader:
            return VisitReader(self.options)

    return VisitLogSource


def metadata_source(fetcher) -> type[DataSource]:
    """A data source class reading goal and custom-dimension definitions.

    Option ``sites``: JSON list of site ids."""

    class MetaReader(DataSourceReader):
        def __init__(self, options):
            self.sites = json.loads(options.get("sites", "[]"))

        def partitions(self) -> Sequence[InputPartition]:
            return [SitePartition(int(s), k) for s in self.sites for k in ("goal", "dimension")]

        def read(self, partition: SitePartition) -> Iterator[tuple]:
            reply = fetcher.definitions(partition.site, partition.kind)
            if is_error(reply):
                yield (partition.site, partition.kind, None, str(reply.get("message")))
                return
            for d in reply:
                yield (partition.site, partition.kind, json.dumps(d, separators=(",", ":")), None)

    class MetadataSource(DataSource):
        @classmethod
        def name(cls) -> str:
            return "analytics_metadata"

        def schema(self) -> str:
            return META_SCHEMA

        def reader(self, schema) -> DataSourceReader:
            return MetaReader(self.options)

    return MetadataSource


def read_visits(
    spark: SparkSession,
    fetcher,
    tasks: Sequence[tuple[int, str, int]],
    page_size: int = 1000,
    partitions: int | None = None,
) -> DataFrame:
    """Visit records of every (site, day, start offset) task."""
    spark.dataSource.register(visit_source(fetcher, page_size))
    n = partitions or 4 * spark.sparkContext.defaultParallelism
    return (
        spark.read.format("analytics_visits")
        .option("tasks", json.dumps([list(t) for t in tasks]))
        .option("partitions", str(n))
        .load()
    )


def read_metadata(spark: SparkSession, fetcher, sites: Sequence[int]) -> DataFrame:
    spark.dataSource.register(metadata_source(fetcher))
    return spark.read.format("analytics_metadata").option("sites", json.dumps(list(sites))).load()
