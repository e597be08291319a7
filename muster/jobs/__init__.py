"""Ready-made jobs that use the campaign's standard settings.

Every public function of the modules in ``JOB_MODULES`` takes a SparkSession and the input table
directory, and returns a DataFrame. Jobs that write data also take an ``output`` directory; if it
is omitted, they use scratch space.

The ``sql`` directory contains plain SQL reference queries for most jobs. The tests compare job
output against them.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from muster.jobs import allocation, geography, lists, models, people, pulls, shifts

JOB_MODULES = (pulls, shifts, people, allocation, geography, lists, models)


def catalog() -> dict[str, Callable[..., DataFrame]]:
    """Return all job functions, keyed by name."""
    return {
        name: job
        for module in JOB_MODULES
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and name[0] != "_"
    }
