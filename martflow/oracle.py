"""Access to the reference SQL of the jobs, keyed by job name."""

from __future__ import annotations

from martflow.plans.reference_sql import BY_JOB


def reference_sql() -> dict[str, str]:
    """DuckDB SQL for every job that has one, over views named like the raw tables."""
    return dict(BY_JOB)
