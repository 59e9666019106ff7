"""Reference SQL texts kept beside the jobs they describe.

Each ``<name>.sql`` file in this folder states, in plain SQL over the raw
tables, what the job of the same name returns.  Tests run them on DuckDB and
compare with the Spark job.
"""

from __future__ import annotations

import os

_HERE = os.path.dirname(__file__)


def reference_sql(name: str) -> str:
    with open(os.path.join(_HERE, f"{name}.sql"), encoding="utf-8") as fh:
        return fh.read()


def available() -> list[str]:
    return sorted(f[:-4] for f in os.listdir(_HERE) if f.endswith(".sql"))
