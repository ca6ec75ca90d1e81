"""Queries of the library paired with the SQL that states their result, found by naming convention:
a module-level ``<NAME>_SQL`` constant states what the job ``<name>`` (or
``<name>_job``) returns."""

from __future__ import annotations

from versionist.plans import (
    address_history,
    address_repair,
    address_visibility,
    addresses,
    attribute_changes,
    change_log,
    deliveries,
    export,
    history_pages,
    ingest,
    journeys,
    ledger,
    lookups,
    master,
    moves,
    state_history,
    timeline,
)
from versionist.streaming import address_intervals
from versionist.streaming import jobs as streaming_jobs

MODULES = [
    address_history,
    address_repair,
    address_visibility,
    addresses,
    attribute_changes,
    change_log,
    deliveries,
    export,
    history_pages,
    ingest,
    journeys,
    ledger,
    lookups,
    master,
    moves,
    state_history,
    timeline,
    streaming_jobs,
    address_intervals,
]


def query_cases() -> list[tuple[str, object, str]]:
    cases = []
    for module in MODULES:
        for attr, value in vars(module).items():
            if not attr.endswith("_SQL") or attr.startswith("_") or not isinstance(value, str):
                continue
            name = attr[: -len("_SQL")].lower()
            job = getattr(module, name, None) or getattr(module, f"{name}_job", None)
            if job is not None:
                cases.append((name, job, value))
    return sorted(cases, key=lambda c: c[0])
