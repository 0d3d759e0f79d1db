"""The catalogue of jobs that run on the shop's tables."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from tillworks.plans.analytics import baskets, customers, estimates, inventory, sales
from tillworks.plans.learning import (
    anomalies,
    buyers,
    categories,
    demand,
    pricing,
    recommendations,
)
from tillworks.plans.loading import (
    build,
    changes,
    enrichment,
    export_jobs,
    feed_jobs,
    quarantine,
    refresh,
    roundtrip,
)
from tillworks.plans.quality import (
    export_checks,
    message_checks,
    order_checks,
    warehouse_checks,
)
from tillworks.plans.reports import business, pack, statements
from tillworks.plans.upkeep import inserts, orders, routine, users
from tillworks.streaming import orders as order_streams
from tillworks.streaming import products as product_streams

Job = Callable[..., DataFrame]

_MODULES = {
    "reports": (business, pack, statements),
    "loading": (
        build,
        refresh,
        changes,
        quarantine,
        roundtrip,
        export_jobs,
        enrichment,
        feed_jobs,
    ),
    "quality": (warehouse_checks, export_checks, message_checks, order_checks),
    "upkeep": (routine, orders, users, inserts),
    "analytics": (sales, customers, inventory, baskets, estimates),
    "learning": (demand, buyers, recommendations, categories, pricing, anomalies),
    "streaming": (order_streams, product_streams),
}


def jobs_by_area() -> dict[str, list[Job]]:
    """Discover each area's jobs: functions whose first two parameters are ``(spark, source)``."""
    return {
        area: [
            member
            for module in modules
            for member in vars(module).values()
            if inspect.isfunction(member)
            and member.__module__ == module.__name__
            and list(inspect.signature(member).parameters)[:2] == ["spark", "source"]
        ]
        for area, modules in _MODULES.items()
    }


def all_jobs() -> dict[str, Job]:
    """Return all jobs, keyed by name."""
    return {job.__name__: job for jobs in jobs_by_area().values() for job in jobs}
