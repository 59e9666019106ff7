"""Manifest-driven ingestion from a relational source into the lake.

Each manifest entry names a source table or query, a read mode (``full``,
``query``, ``delta``, ``delta_query``), an optional parallel split and a
target with a write mode (``overwrite``, ``append``, ``overwrite_partitions``).

Commit protocol, per entry:

1. read the batch (delta modes: rows whose reference column is strictly
   above the stored mark; the filter is pushed to the source);
2. an empty batch writes nothing and keeps the mark, even in overwrite mode;
3. write the target; appended batches go to a partition named by a batch id
   derived from (entry, starting mark), so a rerun after a crash replaces
   its own batch instead of adding it twice; the row count and the new mark
   are taken from the rows written (``observe``), never from a second read;
4. delta batches are also written to a cumulative history table, and an entry
   with merge keys merges its batch into a table of current rows;
5. after all entries ran: audit rows are appended, marks of succeeded
   entries are stored, and one combined error names the failed entries.

Entries run concurrently in a small thread pool; each Spark job is
independent and no session setting is changed.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import json
import re
import time
import traceback
import uuid
from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import nullcontext
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from lakemart.operators.relational import desc, top1_per_key
from lakemart.plans.common import observed, utc
from lakemart.session import read_input, scratch_path
from lakemart.sinks.tables import check_mode, publish_table, write_table
from lakemart.sources.jdbc import CatalogSource, range_predicates, sql_literal
from lakemart.state.audit import INGEST_AUDIT_SCHEMA, append_rows, now_utc
from lakemart.state.keyed import Change, KeyedTables
from lakemart.state.marks import DEFAULT_MARK, MarkStore
from lakemart.state.switched import SwitchedFolder

READ_MODES = ("full", "query", "delta", "delta_query")
BATCH_COLUMN = "ingest_batch"
RUN_CLOCK = utc(2025, 7, 1)
DELTA_MARK = utc(2025, 4, 1)


@dataclass(frozen=True)
class ManifestEntry:
    """One table to ingest.

    With ``merge_keys``, a delta entry appends its changes to the target and keeps one
    row per key, that of the largest reference value, in ``<target_table>_current``;
    ``target_full_name`` then names these current rows in the catalog."""

    name: str
    source_table: str | None = None
    source_schema: str | None = None
    ingest_type: str = "full"
    reference_column: str | None = None
    query: str | None = None
    partition_column: str | None = None
    partition_column_type: str = "number"
    lower_bound: str | None = None
    upper_bound: str | None = None
    num_partitions: int | None = None
    fetchsize: int | None = 10_000
    target_table: str = ""
    target_full_name: str | None = None
    target_database: str = "raw"
    target_format: str = "parquet"
    target_partitions: tuple[str, ...] = ()
    history_table: str | None = None
    write_mode: str = "overwrite"
    load_column: str = "load_ts"
    merge_keys: tuple[str, ...] = ()

    def __post_init__(self):
        if self.ingest_type not in READ_MODES:
            raise ValueError(f"entry {self.name}: unknown ingest type {self.ingest_type!r}")
        check_mode(self.write_mode)
        if self.ingest_type.startswith("delta") and not self.reference_column:
            raise ValueError(f"entry {self.name}: a delta entry needs a reference column")
        if self.merge_keys and (self.write_mode != "append" or not self.ingest_type.startswith("delta")):
            raise ValueError(f"entry {self.name}: merge keys need a delta entry that appends")

    @property
    def qualified_source(self) -> str | None:
        if not self.source_table:
            return None
        return f"{self.source_schema}.{self.source_table}" if self.source_schema else self.source_table

    @property
    def mark_key(self) -> tuple[str, str, str]:
        return (self.target_database, self.target_table, self.reference_column or "")


def render(text: str, params: Mapping[str, str]) -> str:
    """Replace ``{{name}}`` placeholders; an unknown name is an error."""

    def sub(m: re.Match) -> str:
        key = m.group(1).strip()
        if key not in params:
            raise KeyError(f"manifest placeholder {{{{{key}}}}} has no value")
        return str(params[key])

    return re.sub(r"\{\{\s*([A-Za-z0-9_.-]+)\s*\}\}", sub, text)


def load_manifest(
    text: str,
    params: Mapping[str, str] | None = None,
    only: tuple[str, str] | None = None,
) -> list[ManifestEntry]:
    """Entries of a JSON manifest (a list of objects), placeholders rendered,
    optionally filtered on one ``(setting, value)``."""
    items = json.loads(render(text, params or {}))
    entries = []
    for item in items:
        if only and str(item.get(only[0])) != only[1]:
            continue
        item = dict(item)
        for setting in ("target_partitions", "merge_keys"):
            if item.get(setting) is not None:
                item[setting] = tuple(item[setting])
        entries.append(ManifestEntry(**item))
    return entries


@dataclass
class EntryResult:
    entry: ManifestEntry
    status: str
    row_count: int | None
    error: str | None
    duration: float
    new_mark: dt.datetime | None = None
    batch: DataFrame | None = field(default=None, repr=False)


def batch_id(entry: ManifestEntry, mark: dt.datetime | None, run_id: str = "") -> str:
    """Names the batch, so that a retry replaces its own rows: a delta load by the
    mark it starts from, any other load by its run."""
    start = mark.isoformat() if mark else run_id
    text = f"{entry.name}|{entry.ingest_type}|{start}"
    return hashlib.sha256(text.encode()).hexdigest()[:16]


def read_batch(spark: SparkSession, source, entry: ManifestEntry, mark: dt.datetime | None) -> DataFrame:
    """The rows an entry reads from the source (delta filter and split applied)."""
    table = entry.qualified_source if entry.ingest_type in ("full", "delta") else None
    query = entry.query if entry.ingest_type in ("query", "delta_query") else None
    delta = None
    if entry.ingest_type.startswith("delta"):
        # text for the source's own bounds query and predicates
        delta = f"{entry.reference_column} > {sql_literal(_naive_utc(mark), 'timestamp', source.dialect)}"
    predicates = None
    if entry.partition_column and (entry.num_partitions or 0) > 1:
        lo, hi = entry.lower_bound, entry.upper_bound
        if lo in (None, "auto") or hi in (None, "auto"):
            blo, bhi = source.bounds(spark, entry.partition_column, table, query, delta)
            lo = blo if lo in (None, "auto") else lo
            hi = bhi if hi in (None, "auto") else hi
        if lo is not None and hi is not None:
            predicates = range_predicates(
                entry.partition_column, lo, hi, entry.num_partitions, entry.partition_column_type, source.dialect
            )
    if delta and predicates:
        predicates = [f"({p}) AND ({delta})" for p in predicates]
        return source.read(spark, table=table, query=query, predicates=predicates, fetchsize=entry.fetchsize)
    df = source.read(spark, table=table, query=query, predicates=predicates, fetchsize=entry.fetchsize)
    # a typed, zoned comparison: Spark pushes it down in the source's own dialect
    return df.where(after_mark(entry.reference_column, mark)) if delta else df


def after_mark(column: str, mark: dt.datetime | None) -> Column:
    """Rows changed after the mark, an instant in UTC, whatever the session's time zone."""
    return F.col(column) > F.lit(_naive_utc(mark).replace(tzinfo=dt.timezone.utc))


def _naive_utc(value: dt.datetime | None) -> dt.datetime:
    value = value or DEFAULT_MARK
    if value.tzinfo is not None:
        value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return value


def ingest_entry(
    spark: SparkSession,
    source,
    entry: ManifestEntry,
    lake_root: str,
    marks: Mapping[tuple[str, str, str], dt.datetime],
    clock: Callable[[], dt.datetime],
    run_id: str = "",
) -> EntryResult:
    """Read, write and measure one entry; never raises (failures are results)."""
    t0 = time.monotonic()
    try:
        mark = marks.get(entry.mark_key, DEFAULT_MARK) if entry.ingest_type.startswith("delta") else None
        batch = read_batch(spark, source, entry, mark)
        if batch.isEmpty():
            return EntryResult(entry, "empty", 0, None, time.monotonic() - t0)
        bid = batch_id(entry, mark, run_id)
        stamped = batch.withColumn(entry.load_column, F.lit(clock()).cast("timestamp"))
        obs = Observation()
        measures = [F.count(F.lit(1)).alias("n")]
        if entry.reference_column:
            measures.append(F.max(entry.reference_column).cast("timestamp").alias("mark"))
        target = f"{lake_root}/{entry.target_database}/{entry.target_table}"
        partitions = list(entry.target_partitions)
        if entry.write_mode == "append":
            stamped = stamped.withColumn(BATCH_COLUMN, F.lit(bid))
            mode, parts = "overwrite_partitions", partitions + [BATCH_COLUMN]
        else:
            mode, parts = entry.write_mode, partitions
        replaced = SwitchedFolder(spark, target).replacing() if mode == "overwrite" else nullcontext(target)
        with replaced as target:  # a load that fails halfway leaves the previous copy
            write_table(
                stamped.observe(obs, *measures), target, mode, parts or None, entry.target_format, rebalance=bool(partitions)
            )
        n = int(observed(obs, "n", stamped, lambda d: d.count()))
        new_mark = None
        if entry.reference_column:
            new_mark = observed(obs, "mark", stamped, lambda d: d.agg(F.max(entry.reference_column).cast("timestamp")).first()[0])
        if entry.target_full_name and not entry.merge_keys:
            publish_table(spark, entry.target_full_name, target, entry.target_format)
        written = spark.read.format(entry.target_format).load(target)
        if entry.write_mode == "append":
            written = written.where(F.col(BATCH_COLUMN) == bid)
        if entry.history_table and entry.ingest_type.startswith("delta"):
            hist = f"{lake_root}/{entry.target_database}/{entry.history_table}"
            h = written if BATCH_COLUMN in written.columns else written.withColumn(BATCH_COLUMN, F.lit(bid))
            write_table(h, hist, "overwrite_partitions", partitions + [BATCH_COLUMN], rebalance=bool(partitions))
        if entry.merge_keys:
            merge_current(spark, entry, lake_root, written.drop(BATCH_COLUMN))
        return EntryResult(entry, "ok", n, None, time.monotonic() - t0, new_mark, written)
    except Exception as exc:
        err = "".join(traceback.format_exception_only(type(exc), exc)).strip()
        return EntryResult(entry, "failed", None, err, time.monotonic() - t0)


def merge_current(spark: SparkSession, entry: ManifestEntry, lake_root: str, batch: DataFrame) -> None:
    """Keep the newest row per key; merging a batch again changes nothing."""
    keys, order = list(entry.merge_keys), [desc(entry.reference_column)]
    tables = KeyedTables(spark, f"{lake_root}/{entry.target_database}/{entry.target_table}_current")
    tables.merge({entry.target_table: Change(batch, keys, lambda rows: top1_per_key(rows, keys, order))})
    if entry.target_full_name:
        tables.publish(entry.target_table, entry.target_full_name)


class IngestError(RuntimeError):
    """One or more manifest entries failed."""


def ingest_manifest(
    spark: SparkSession,
    source,
    entries: Sequence[ManifestEntry],
    lake_root: str,
    clock: Callable[[], dt.datetime] = now_utc,
    max_workers: int = 3,
    raise_on_failure: bool = True,
    run_id: str | None = None,
) -> tuple[DataFrame, list[EntryResult]]:
    """Ingest every entry; returns the audit rows of this run and the results.

    Appends of full and query loads are kept by ``run_id``.  Every call is a run
    of its own; pass the id of a failed run to replace what it had written."""
    run_id = run_id or uuid.uuid4().hex
    store = MarkStore(spark, f"{lake_root}/state")
    marks = store.current()
    with ThreadPoolExecutor(max_workers=max_workers) as pool:
        results = list(pool.map(lambda e: ingest_entry(spark, source, e, lake_root, marks, clock, run_id), entries))
    run_at = clock()
    audit_rows = [
        (r.entry.name, r.entry.ingest_type, r.status, r.row_count, r.error, run_at, round(r.duration, 3)) for r in results
    ]
    audit = append_rows(spark, audit_rows, INGEST_AUDIT_SCHEMA, f"{lake_root}/audit/ingest_audit")
    new_marks = [
        (*r.entry.mark_key, r.new_mark)
        for r in results
        if r.status == "ok" and r.entry.ingest_type.startswith("delta") and r.new_mark is not None
    ]
    store.record(new_marks, run_at)
    failed = [r.entry.name for r in results if r.status == "failed"]
    if failed and raise_on_failure:
        raise IngestError(f"ingestion failed for entries: {', '.join(failed)}")
    return audit, results


# ------------------------------------------------------------------ jobs over the lake's own tables
def catalog_source(spark: SparkSession, source_dir: str, names: Sequence[str]) -> CatalogSource:
    return CatalogSource({n: read_input(spark, source_dir, n) for n in names})


ACCOUNT_COLUMNS = ["account_code", "siren", "siret", "account_state", "updated_at"]


def _single(spark, source, entry, root, clock=lambda: RUN_CLOCK) -> EntryResult:
    _, results = ingest_manifest(spark, source, [entry], root, clock=clock, raise_on_failure=False)
    r = results[0]
    if r.status == "failed":
        raise IngestError(r.error)
    return r


def jdbc_full_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Copy the accounts table in full, replacing the target, stamped with the run clock."""
    entry = ManifestEntry(
        "accounts_full",
        source_table="accounts",
        target_table="accounts",
        target_full_name="lake_raw_accounts",
        fetchsize=10_000,
    )
    r = _single(spark, catalog_source(spark, source_dir, ["accounts"]), entry, scratch_path(spark, "ingest"))
    return r.batch.select(*ACCOUNT_COLUMNS, "load_ts")


def jdbc_query_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the result of a per-company summary query run at the source."""
    q = "SELECT siren, COUNT(*) AS n_accounts, MAX(updated_at) AS last_update FROM accounts GROUP BY siren"
    entry = ManifestEntry("accounts_by_company", ingest_type="query", query=q, target_table="accounts_by_company")
    r = _single(spark, catalog_source(spark, source_dir, ["accounts"]), entry, scratch_path(spark, "ingest"))
    return r.batch.select("siren", F.col("n_accounts").cast("bigint"), "last_update", "load_ts")


def jdbc_partitioned_load(spark: SparkSession, source_dir: str, num_partitions: int = 8) -> DataFrame:
    """Read the send log in parallel message-id ranges (bounds found at the source)."""
    entry = ManifestEntry(
        "mail_sends",
        source_table="mail_sends",
        partition_column="message_id",
        lower_bound="auto",
        upper_bound="auto",
        num_partitions=num_partitions,
        target_table="mail_sends",
    )
    r = _single(spark, catalog_source(spark, source_dir, ["mail_sends"]), entry, scratch_path(spark, "ingest"))
    return r.batch.select("delivery_id", "recipient_id", "message_id", "url_id", "logged_at")


def seed_marks(spark: SparkSession, lake_root: str, marks: Sequence[tuple[str, str, str, dt.datetime]]) -> None:
    """Store marks as if an earlier run had recorded them."""
    MarkStore(spark, f"{lake_root}/state").record(marks, utc(2000, 1, 1))


def _delta_entry(name: str, ingest_type: str = "delta", query: str | None = None, **kw) -> ManifestEntry:
    return ManifestEntry(
        name,
        source_table="accounts" if ingest_type == "delta" else None,
        ingest_type=ingest_type,
        query=query,
        reference_column="updated_at",
        target_database="crm",
        target_table="accounts",
        history_table="accounts_history",
        write_mode="append",
        **kw,
    )


def delta_run(spark: SparkSession, source_dir: str, entry: ManifestEntry, mark: dt.datetime | None) -> tuple[str, EntryResult]:
    root = scratch_path(spark, "ingest")
    if mark is not None:
        seed_marks(spark, root, [(*entry.mark_key, mark)])
    return root, _single(spark, catalog_source(spark, source_dir, ["accounts"]), entry, root)


def jdbc_delta_load(spark: SparkSession, source_dir: str, mark: dt.datetime = DELTA_MARK) -> DataFrame:
    """Accounts changed since the stored mark, with the new mark on every row."""
    _, r = delta_run(spark, source_dir, _delta_entry("accounts_delta"), mark)
    if r.status == "empty":
        return read_input(spark, source_dir, "accounts").limit(0).withColumn("new_mark", F.col("updated_at"))
    return r.batch.select(*ACCOUNT_COLUMNS, F.lit(r.new_mark).cast("timestamp").alias("new_mark"))


def jdbc_delta_query_load(spark: SparkSession, source_dir: str, mark: dt.datetime = DELTA_MARK) -> DataFrame:
    """Active accounts (a source query) changed since the stored mark."""
    q = "SELECT * FROM accounts WHERE account_state = 'A'"
    _, r = delta_run(spark, source_dir, _delta_entry("active_accounts_delta", "delta_query", q), mark)
    if r.status == "empty":
        return read_input(spark, source_dir, "accounts").limit(0)
    return r.batch.select(*ACCOUNT_COLUMNS)


def jdbc_date_partitioned_load(spark: SparkSession, source_dir: str, mark: dt.datetime = DELTA_MARK) -> DataFrame:
    """Delta read of accounts split into 8 ranges of updated_at (bounds of the filtered source)."""
    entry = _delta_entry(
        "accounts_by_date",
        partition_column="updated_at",
        partition_column_type="timestamp",
        lower_bound="auto",
        upper_bound="auto",
        num_partitions=8,
    )
    _, r = delta_run(spark, source_dir, entry, mark)
    if r.status == "empty":
        return read_input(spark, source_dir, "accounts").limit(0)
    return r.batch.select(*ACCOUNT_COLUMNS)


def marks_after_delta_run(spark: SparkSession, source_dir: str, prior: Sequence[tuple[str, str, str, dt.datetime]]) -> DataFrame:
    """Run a delta load of accounts over stored marks ``prior``; return the mark snapshot."""
    root = scratch_path(spark, "ingest")
    seed_marks(spark, root, prior)
    _single(spark, catalog_source(spark, source_dir, ["accounts"]), _delta_entry("accounts_delta"), root)
    return MarkStore(spark, f"{root}/state").snapshot_table()
