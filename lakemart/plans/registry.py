"""The nightly registry run: take in the source database's changes, then rebuild the entity mart from the lake."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from lakemart.operators.entities import resolve_entities
from lakemart.plans.common import write_counted
from lakemart.plans.entities import REGISTRY_TABLES
from lakemart.plans.ingest import IngestError, ManifestEntry, ingest_manifest
from lakemart.sinks.tables import publish_table
from lakemart.state.audit import now_utc, run_audited
from lakemart.state.switched import SwitchedFolder

ENTITY_MART = "registry_entity_mart"


def lake_name(table: str) -> str:
    """Catalog name of a registry table in the lake."""
    return f"registry_{table}"


def registry_entries() -> list[ManifestEntry]:
    """Accounts are taken in by their changes, the smaller tables in full."""
    accounts = ManifestEntry(
        "accounts",
        source_table="accounts",
        ingest_type="delta",
        reference_column="updated_at",
        target_database="registry",
        target_table="accounts",
        target_full_name=lake_name("accounts"),
        write_mode="append",
        merge_keys=("account_code",),
    )
    full = [
        ManifestEntry(name, source_table=name, target_database="registry", target_table=name, target_full_name=lake_name(name))
        for name in REGISTRY_TABLES
        if name != "accounts"
    ]
    return [accounts, *full]


def refresh_registry(spark: SparkSession, source, root: str, clock: Callable[[], dt.datetime] = now_utc) -> DataFrame:
    """Ingest, then rebuild the entity mart from the lake's tables; returns the mart.

    Every load and the rebuild get an audit row.  If a load failed, the mart stays as
    it was, its rebuild is recorded as failed, and the run raises at the end.  Running
    a night again changes no table."""
    audit = f"{root}/audit/job_audit"
    _, results = ingest_manifest(spark, source, registry_entries(), root, clock=clock, raise_on_failure=False)
    failed = [r.entry.name for r in results if r.status == "failed"]

    def rebuild() -> int:
        if failed:
            raise IngestError(f"not rebuilt, as these loads failed: {', '.join(failed)}")
        with SwitchedFolder(spark, f"{root}/curated/entity_mart").replacing() as folder:
            n = write_counted(resolve_entities(*(spark.table(lake_name(name)) for name in REGISTRY_TABLES)), folder)
        publish_table(spark, ENTITY_MART, folder)
        return n

    run_audited(spark, "entity_mart", ENTITY_MART, audit, rebuild, clock=clock)
    return spark.table(ENTITY_MART)
