"""Registry of the queries that run on a directory of landed extracts, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from starmart.plans.engagement import queries as engagement
from starmart.plans.forecasting import queries as forecasting
from starmart.plans.incremental import queries as incremental
from starmart.plans.intake import queries as intake
from starmart.plans.models import queries as models
from starmart.plans.sketches import queries as sketches
from starmart.plans.subscriptions import queries as subscriptions
from starmart.plans.users import queries as users
from starmart.plans.warehouse import queries as warehouse
from starmart.streaming import queries as streaming

_QUERY_MODULES = (
    warehouse,
    intake,
    incremental,
    users,
    engagement,
    subscriptions,
    forecasting,
    sketches,
    models,
    streaming,
)

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: query
    for module in _QUERY_MODULES
    for name, query in vars(module).items()
    if inspect.isfunction(query)
    and query.__module__ == module.__name__
    and name[0] != "_"
}
