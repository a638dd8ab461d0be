"""Plain-SQL statements of what some jobs return.

Each ``sql/<job>.sql`` file (beside the job's module) states a job's result as standard SQL over the raw
source tables (views named after the tables). They document the semantics and
let the tests check the Spark plans against an independent SQL engine.
"""

from __future__ import annotations

import os

_PKG = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
_DIRS = (os.path.join(_PKG, "plans", "sql"), os.path.join(_PKG, "streaming", "sql"))


def _files() -> dict[str, str]:
    out = {}
    for d in _DIRS:
        if os.path.isdir(d):
            for f in os.listdir(d):
                if f.endswith(".sql"):
                    out[f[:-4]] = os.path.join(d, f)
    return out


def names() -> list[str]:
    return sorted(_files())


def statement(name: str) -> str:
    with open(_files()[name]) as fh:
        return fh.read()


def all_statements() -> dict[str, str]:
    return {n: statement(n) for n in names()}
