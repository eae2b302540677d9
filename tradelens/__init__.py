"""Trade-journal analytics on Spark: clean many traders' journals, derive
behavioural features, score each trade against its trader's own history, and
report alerts, advice and validation tables."""

import sys as _sys

__version__ = "0.1.0"


def _ship_functions_by_value() -> None:
    """Send this package's Python functions (pandas UDFs, grouped model fits) to
    executors by value, so workers need no copy of the package on their path."""
    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(_sys.modules[__name__])


_ship_functions_by_value()
