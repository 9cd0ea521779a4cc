"""The result type returned by batch jobs."""

import logging
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame

_log = logging.getLogger("closebell")


@dataclass(frozen=True)
class JobResult:
    """The rows that a finished job produced or changed, and its summary metrics."""

    rows: DataFrame
    report: dict[str, Any]


def finish_job(job_name: str, rows: DataFrame, **report: Any) -> JobResult:
    """Log a job's summary metrics and return its result."""
    _log.info("%s: %s", job_name, report)
    return JobResult(rows, report)
