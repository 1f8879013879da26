"""Registry of all queries and jobs that run on a directory of raw feeds, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from boursekit.brokers import queries as brokers
from boursekit.companies import queries as companies
from boursekit.marts import queries as marts
from boursekit.plans import queries as plans
from boursekit.quality import queries as quality
from boursekit.quotes import queries as quotes
from boursekit.research import queries as research

# Exclude the `read_` functions, which only prepare input for other queries.
QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in (plans, quotes, companies, brokers, marts, quality, research)
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith(("_", "read_"))
}
