"""Per-device gas forecasting with a trend baseline, stored models, and per-series or fleet-wide models.

A *forecasts* DataFrame has one row per series, with ``device_id``, ``gas``, ``last_day`` and a ``forecast``
array of values for the following days. ``horizon.explode_forecast_steps`` explodes it to one row per step.
"""

import sys

from pyspark import cloudpickle

# Pickle this package's NumPy kernels by value so that executors don't need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
