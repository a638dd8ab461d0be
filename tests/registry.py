"""Job functions by name, looked up in the library's job modules."""

from __future__ import annotations

from paylens.plans import credit, evaluation, feature_store, jobs, ledger, model, panel, quality, stored, telemetry
from paylens.streaming import feeds

MODULES = (panel, evaluation, quality, credit, ledger, telemetry, stored, model, jobs, feature_store, feeds)


def job(name: str):
    for m in MODULES:
        fn = getattr(m, name, None)
        if callable(fn):
            return fn
    raise KeyError(name)
