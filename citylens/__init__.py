"""citylens: Spark jobs for a city-transport warehouse.

Traffic, road-safety, energy and pollution facts are cleaned, joined and
aggregated with DataFrames; forecasts, scores and clusters run as Spark SQL
and MLlib jobs; the scoring service's request log is monitored in batch or as
a Structured Streaming query.
"""

import sys as _sys

__version__ = "0.1.0"

try:
    # Python steps inside tasks (per-series models, distance blocks) call helpers
    # of this package; shipping them by value lets executors run them even where
    # the package is not installed.
    from pyspark import cloudpickle as _cloudpickle
    _cloudpickle.register_pickle_by_value(_sys.modules[__name__])
except (ImportError, AttributeError, ValueError):
    pass
