"""Serialisation support for running this library's Python task functions on executors where it is not installed."""

import sys

from pyspark import cloudpickle


def register_pickle_by_value(module_name: str) -> None:
    """Pickle a module's functions and classes by value, so executors do not need to import it."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
