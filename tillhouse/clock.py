"""Run time helpers. Batch jobs never read the wall clock, so runs are reproducible."""

from datetime import UTC, date, datetime, time

# Defaults for the named queries: the date through which the stored warehouse is complete, and the
# load time for documents that arrived after it.
REPORT_DATE = date(2025, 12, 31)
LOAD_TIME = datetime(2026, 1, 25, 12, tzinfo=UTC)


def as_utc(timestamp: datetime) -> datetime:
    """Convert a datetime to UTC. Naive datetimes are assumed to be in UTC already."""
    return (
        timestamp.astimezone(UTC) if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)
    )


def start_of_day(day: date) -> datetime:
    """Return midnight UTC at the start of the given day."""
    return datetime.combine(day, time.min, UTC)


def make_run_id(job_name: str, run_time: datetime) -> str:
    """Build the run ID under which a job's writes are recorded. A retry gets the same ID."""
    return f"{job_name}-{as_utc(run_time):%Y%m%dT%H%M%S%f}"
