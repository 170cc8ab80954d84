"""Registry of all jobs, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from txrisk.governance import jobs as governance
from txrisk.models import jobs as models
from txrisk.monitoring import jobs as monitoring
from txrisk.orders import jobs as orders
from txrisk.payments import jobs as payments
from txrisk.plans import platform
from txrisk.sinks import jobs as sinks
from txrisk.sources import jobs as sources
from txrisk.streaming import jobs as streaming

Job = Callable[..., DataFrame]

JOBS: dict[str, Job] = {
    name: job
    for module in (
        payments,
        orders,
        streaming,
        sources,
        sinks,
        governance,
        monitoring,
        models,
        platform,
    )
    for name, job in vars(module).items()
    if inspect.isfunction(job)
    and job.__module__ == module.__name__
    and not name.startswith("_")
}
