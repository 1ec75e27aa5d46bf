"""Serialization of this package's functions and values for Python workers, which need not have it installed."""

from __future__ import annotations

import pickle
import sys
from contextlib import AbstractContextManager

from pyspark import Broadcast, cloudpickle
from pyspark.sql import SparkSession

from tallyhouse.session import session_defaults

cloudpickle.register_pickle_by_value(sys.modules[__package__])


def broadcast(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast a value of bounded size together with the class definitions it depends on."""
    return spark.sparkContext.broadcast(_PickleByValue(value))


def limit_arrow_batch_size(spark: SparkSession) -> AbstractContextManager:
    """Limit Arrow batches to a few megabytes for jobs run in the ``with`` block, to bound worker memory."""
    return session_defaults(spark, {"spark.sql.execution.arrow.maxBytesPerBatch": "4m"})


class _PickleByValue:
    """A wrapper that serializes with cloudpickle and unpickles as the wrapped value.

    Spark serializes broadcasts with standard pickle, which stores classes only by reference.
    """

    def __init__(self, value: object):
        self._value = value

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self._value),)
