"""Duelrank: personalized movie ranking from implicit feedback, on Spark."""

import sys

from pyspark import cloudpickle

from duelrank.model import Model
from duelrank.params import Params
from duelrank.session import build_session

__all__ = [
    "Model",
    "Params",
    "build_session",
]

# Pickle the few executor-side functions by value, so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
