"""Registry of the built-in jobs, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from tickloom.plans import datasets, features, latent, market, streams, ticks

Job = Callable[..., DataFrame]

JOBS: dict[str, Job] = {
    name: function
    for module in (ticks, features, datasets, market, latent, streams)
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and inspect.getmodule(function) is module
    and name[0] != "_"
}


def summary(job: Job) -> str:
    """Return the first line of a job's docstring."""
    return inspect.getdoc(job).splitlines()[0].replace("``", "")
