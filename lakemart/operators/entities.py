"""Legal-entity resolution: establishment -> customer account -> address -> region.

Tiers of candidate accounts for an in-scope establishment (same company):

====  =====================================  ==========================
tier  account's establishment                account state
====  =====================================  ==========================
0     this establishment                     'A'
1     this establishment                     not 'A' and not NULL
2     another establishment of the company   'A'
3     any                                    'A'
4     any                                    any
====  =====================================  ==========================

The candidates are the accounts of the first non-empty tier among 0, 1, 3
and 4; tier 2 lies inside tier 3 and only labels a candidate.

Scale.  Tiers 3 and 4 depend on the company alone, so their best candidate
(newest address, then smallest account, postal code, city) is computed once
per company and joined to its establishments on a key that is unique on
that side.  Tiers 0 and 1 are resolved per (company, establishment).  No
establishment x account product is formed for the one-row-per-establishment
mart; only the candidate listing, whose output *is* those pairs, emits them.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakemart.operators.relational import asc, desc, top1_per_key

ADDRESS_ORDER = (desc("recorded_at"), asc("postal_code"), asc("city"))


@dataclass(frozen=True)
class GeoConfig:
    # Number of leading postal-code characters that give the department code.
    department_prefix_length: int = 2


DEFAULT_GEO = GeoConfig()


def in_scope(establishments: DataFrame) -> DataFrame:
    """Establishments in scope of the matching (flag '1') with a company id."""
    return establishments.where((F.col("in_scope") == "1") & F.col("siren").isNotNull())


def latest_address(addresses: DataFrame) -> DataFrame:
    """Each account's newest address (NULL dates last; ties by smaller postal
    code, NULL last, then city)."""
    return top1_per_key(
        addresses.select("account_code", "postal_code", "city", "recorded_at"),
        ["account_code"],
        [desc("recorded_at"), asc("postal_code"), asc("city")],
    )


def department_of(postal: Column, cfg: GeoConfig = DEFAULT_GEO) -> Column:
    return F.substring(postal, 1, cfg.department_prefix_length)


def with_geography(df: DataFrame, departments: DataFrame, cfg: GeoConfig = DEFAULT_GEO) -> DataFrame:
    """Add ``department_code`` and ``region_name`` from the postal code.

    No broadcast hint: the planner broadcasts the department lookup (about a
    hundred rows) by its measured size and falls back to a shuffle join if a
    caller passes a large table."""
    deps = departments.select(
        F.col("department_code").alias("_dep"), F.col("region_name").alias("_region")
    )
    out = df.join(deps, department_of(F.col("postal_code"), cfg) == F.col("_dep"), "left")
    return out.withColumnRenamed("_dep", "department_code").withColumnRenamed("_region", "region_name")


def _level(state: Column, same_siret: Column) -> Column:
    """Match level of an account for an establishment: 0, 1, 3 or 4."""
    active = F.coalesce(state == "A", F.lit(False))
    return (
        F.when(same_siret & active, F.lit(0))
        .when(same_siret & state.isNotNull() & ~active, F.lit(1))
        .when(active, F.lit(3))
        .otherwise(F.lit(4))
    )


def establishment_levels(establishments: DataFrame, accounts: DataFrame) -> DataFrame:
    """Per in-scope establishment, the first non-empty candidate level, or NULL.

    Computed from per-company and per-establishment account summaries, not
    from establishment x account pairs.
    """
    est = in_scope(establishments).select("siren", "siret")
    acc = accounts.select("siren", "siret", "account_state")
    active = F.coalesce(F.col("account_state") == "A", F.lit(False))
    per_siret = acc.groupBy("siren", "siret").agg(
        F.max(active.cast("int")).alias("_has0"),
        F.max((F.col("account_state").isNotNull() & ~active).cast("int")).alias("_has1"),
    )
    per_siren = acc.groupBy("siren").agg(
        F.max(active.cast("int")).alias("_has3"),
        F.lit(1).alias("_has4"),
    )
    out = est.join(per_siret, ["siren", "siret"], "left").join(per_siren, "siren", "left")
    level = (
        F.when(F.col("_has0") == 1, F.lit(0))
        .when(F.col("_has1") == 1, F.lit(1))
        .when(F.col("_has3") == 1, F.lit(3))
        .when(F.col("_has4") == 1, F.lit(4))
    )
    return out.select("siren", "siret", level.alias("level"))


def match_candidates(establishments: DataFrame, accounts: DataFrame) -> DataFrame:
    """Every candidate account of each in-scope establishment, with its tier."""
    levels = establishment_levels(establishments, accounts).where(F.col("level").isNotNull())
    known_sirets = establishments.where(F.col("siren").isNotNull()).select(
        F.col("siren").alias("_ks"), F.col("siret").alias("_kt"), F.lit(1).alias("_known")
    )
    acc = (
        accounts.select("account_code", "siren", F.col("siret").alias("a_siret"), "account_state")
        .join(known_sirets, (F.col("siren") == F.col("_ks")) & (F.col("a_siret") == F.col("_kt")), "left")
        .drop("_ks", "_kt")
    )
    active = F.coalesce(F.col("account_state") == "A", F.lit(False))
    # Levels 0 and 1 match on the establishment itself.
    by_siret = levels.where(F.col("level") <= 1).join(
        acc, (levels.siren == acc.siren) & (levels.siret == acc.a_siret)
    ).where(
        ((F.col("level") == 0) & active)
        | ((F.col("level") == 1) & F.col("account_state").isNotNull() & ~active)
    ).select(levels.siret, "account_code", F.col("level").alias("tier"))
    # Levels 3 and 4 match on the company.
    by_siren = levels.where(F.col("level") >= 3).join(acc, levels.siren == acc.siren)
    by_siren = by_siren.where((F.col("level") == 4) | active)
    same = F.coalesce(F.col("a_siret") == levels.siret, F.lit(False))
    sibling = ~same & F.coalesce(F.col("_known") == 1, F.lit(False))
    tier = (
        F.when(same & active, F.lit(0))
        .when(same & F.col("account_state").isNotNull() & ~active, F.lit(1))
        .when(sibling & active, F.lit(2))
        .when(active, F.lit(3))
        .otherwise(F.lit(4))
    )
    by_siren = by_siren.select(levels.siret, "account_code", tier.alias("tier"))
    return by_siret.unionByName(by_siren).select("siret", "account_code", F.col("tier").cast("int"))


def _best_candidate(cands: DataFrame, keys: list[str]) -> DataFrame:
    """Top candidate (account with its address row) per key."""
    return top1_per_key(
        cands.select(*keys, "account_code", "postal_code", "city", "recorded_at"),
        keys,
        [desc("recorded_at"), asc("account_code"), asc("postal_code"), asc("city")],
    )


def resolve_entities(
    establishments: DataFrame,
    accounts: DataFrame,
    addresses: DataFrame,
    departments: DataFrame,
    geo: GeoConfig = DEFAULT_GEO,
) -> DataFrame:
    """One row per in-scope establishment: its account by tier and the city
    and region of the candidate's newest address."""
    levels = establishment_levels(establishments, accounts)
    acc = accounts.select("account_code", "siren", "siret", "account_state")
    addr = addresses.select("account_code", "postal_code", "city", "recorded_at")
    acc_addr = acc.join(addr, "account_code", "left")
    active = F.coalesce(F.col("account_state") == "A", F.lit(False))
    lvl = _level(F.col("account_state"), F.lit(True))
    # Best candidate per (company, establishment) at levels 0 and 1.
    same = acc_addr.where(F.col("siret").isNotNull()).withColumn("level", lvl).where(F.col("level") <= 1)
    best_same = _best_candidate(same, ["siren", "siret", "level"])
    # Best candidate per company at levels 3 (active) and 4 (any).
    best3 = _best_candidate(acc_addr.where(active), ["siren"]).withColumn("level", F.lit(3))
    best4 = _best_candidate(acc_addr, ["siren"]).withColumn("level", F.lit(4))
    best_company = best3.unionByName(best4)
    est = in_scope(establishments).select("siren", "siret", "legal_name", "sub_category", "is_group_head")
    est = est.join(levels, ["siren", "siret"], "left")
    by_est = est.where(F.col("level") <= 1).join(best_same, ["siren", "siret", "level"], "left")
    by_company = est.where(F.col("level") >= 3).join(best_company, ["siren", "level"], "left")
    none = est.where(F.col("level").isNull()).select(
        *est.columns,
        *[F.lit(None).cast(t).alias(c) for c, t in (
            ("account_code", "string"), ("postal_code", "string"), ("city", "string"), ("recorded_at", "timestamp"),
        )],
    )
    cols = [*est.columns, "account_code", "postal_code", "city", "recorded_at"]
    chosen = by_est.select(*cols).unionByName(by_company.select(*cols)).unionByName(none.select(*cols))
    geo_rows = with_geography(chosen, departments, geo)
    return geo_rows.select(
        "siren", "siret", "legal_name", "sub_category", "city", "region_name", "account_code", "is_group_head"
    )


def addresses_by_department(addresses: DataFrame, cfg: GeoConfig = DEFAULT_GEO) -> DataFrame:
    """Address rows per department-code prefix (NULL codes form their own group)."""
    return addresses.groupBy(department_of(F.col("postal_code"), cfg).alias("dep")).agg(
        F.count(F.lit(1)).cast("bigint").alias("nbr")
    )
