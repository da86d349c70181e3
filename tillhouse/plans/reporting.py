"""Refresh the marts from the warehouse and compute the dashboard measures."""

from datetime import datetime
from uuid import uuid4

from pyspark.sql import DataFrame

from tillhouse.clock import make_run_id
from tillhouse.marts.measures import summary_measures
from tillhouse.marts.store import Marts
from tillhouse.plans.load import LoadRun
from tillhouse.sources.shop import Star


def refresh_marts(star: Star, marts: Marts, run_time: datetime) -> DataFrame:
    """Refresh all five marts from a star schema, and return the written and stored row counts per mart.

    Each call gets a unique run ID, so rerunning with the same run time picks up facts loaded since.
    """
    run_id = f"{make_run_id('refresh', run_time)}-{uuid4().hex[:8]}"
    marts.refresh(star, run_time, run_id)
    return marts.refresh_summary(run_time, run_id)


def load_and_refresh(load: LoadRun, marts: Marts) -> None:
    """Load the warehouse, then refresh the marts from it once the load has completed."""
    load.execute()
    marts.refresh(load.warehouse.star(), load.run_time, load.name)


def load_and_report(load: LoadRun, marts: Marts) -> DataFrame:
    """Load the warehouse, refresh the marts and return the six summary measures."""
    load_and_refresh(load, marts)
    return summary_measures(marts)
