"""Declarative rule sets compiled to Spark ``Column`` expressions.

Three generic operators cover most business rules of the marts:

* a **flag**: 1 when any rule matches, else 0;
* a **label**: the label of the first matching rule, else a default;
* a **marker**: an id column when the rule matches, else NULL.

A rule is an AND of column tests.  A test on a NULL value never matches
(the compiled condition is wrapped in ``coalesce(..., false)``), so every
expression stays a built-in, code-generated Catalyst expression.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Test:
    """One column test.  Exactly one of the matcher fields is normally set."""

    column: str
    equals: object | None = None
    isin: tuple | None = None
    prefix: str | None = None
    prefixes: tuple[str, ...] | None = None
    contains: str | None = None
    like: str | None = None
    not_null: bool = False
    is_null: bool = False
    negate: bool = False

    def to_column(self) -> Column:
        c = F.col(self.column)
        parts: list[Column] = []
        if self.equals is not None:
            parts.append(c == F.lit(self.equals))
        if self.isin is not None:
            parts.append(c.isin(list(self.isin)))
        if self.prefix is not None:
            parts.append(c.startswith(self.prefix))
        if self.prefixes is not None:
            parts.append(_any([c.startswith(p) for p in self.prefixes]))
        if self.contains is not None:
            parts.append(c.contains(self.contains))
        if self.like is not None:
            parts.append(c.like(self.like))
        if self.not_null:
            parts.append(c.isNotNull())
        if self.is_null:
            parts.append(c.isNull())
        cond = _all(parts) if parts else F.lit(True)
        cond = F.coalesce(cond, F.lit(False))
        return ~cond if self.negate else cond


@dataclass(frozen=True)
class Rule:
    """An AND of tests; ``label`` is used by label rule sets."""

    tests: tuple[Test, ...]
    label: str | None = None

    def to_column(self) -> Column:
        return _all([t.to_column() for t in self.tests])


def rule(*tests: Test, label: str | None = None) -> Rule:
    return Rule(tuple(tests), label)


def _all(parts: Sequence[Column]) -> Column:
    out = parts[0]
    for p in parts[1:]:
        out = out & p
    return out


def _any(parts: Sequence[Column]) -> Column:
    out = parts[0]
    for p in parts[1:]:
        out = out | p
    return out


def any_rule(rules: Iterable[Rule]) -> Column:
    """Boolean: any rule matches (never NULL)."""
    cols = [r.to_column() for r in rules]
    return _any(cols) if cols else F.lit(False)


def flag(rules: Iterable[Rule]) -> Column:
    """1 when any rule matches, else 0 (an ``int`` column)."""
    return F.when(any_rule(rules), F.lit(1)).otherwise(F.lit(0))


def label(rules: Iterable[Rule], default: str | None = None) -> Column:
    """Label of the first matching rule, else ``default`` (NULL if None)."""
    rules = list(rules)
    if not rules:
        return F.lit(default).cast("string")
    expr = F.when(rules[0].to_column(), F.lit(rules[0].label))
    for r in rules[1:]:
        expr = expr.when(r.to_column(), F.lit(r.label))
    return expr.otherwise(F.lit(default).cast("string"))


def marker(condition: Column, id_column: str | Column) -> Column:
    """``id_column`` where ``condition`` holds, else NULL."""
    idc = F.col(id_column) if isinstance(id_column, str) else id_column
    return F.when(F.coalesce(condition, F.lit(False)), idc)


def lookup(column: str, mapping: dict[str, str], default: str | None = None) -> Column:
    """Exact-value lookup through a literal map, with a default.

    Small maps compile to a ``CASE``; callers with large reference lists
    should join a (checked-size) broadcast table instead.
    """
    c = F.col(column)
    items = list(mapping.items())
    if not items:
        return F.lit(default).cast("string")
    expr = F.when(c == F.lit(items[0][0]), F.lit(items[0][1]))
    for k, v in items[1:]:
        expr = expr.when(c == F.lit(k), F.lit(v))
    return expr.otherwise(F.lit(default).cast("string"))
