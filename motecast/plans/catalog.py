"""Registry of all plans by name, used by the CLI."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from motecast.plans import (
    daily,
    diagnostics,
    features,
    feed,
    forecasts,
    history,
    models,
    publishing,
    runs,
    streams,
)

Plan = Callable[..., DataFrame]

PLANS: dict[str, Plan] = {
    name: function
    for module in (
        runs,
        feed,
        daily,
        history,
        diagnostics,
        features,
        forecasts,
        models,
        publishing,
        streams,
    )
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}
