"""Ship this package's code and models with each job, so executors do not need it installed."""

from __future__ import annotations

import pickle
import sys
from typing import TypeVar

from pyspark import Broadcast, cloudpickle
from pyspark.sql import SparkSession

Value = TypeVar("Value")


def register_package_by_value() -> None:
    cloudpickle.register_pickle_by_value(sys.modules[__package__])


def broadcast_with_code(spark: SparkSession, value: Value) -> Broadcast[Value]:
    """Broadcast an object of bounded size together with its class definition."""
    return spark.sparkContext.broadcast(_PickleByValue(value))


class _PickleByValue:
    """Serializes a value with cloudpickle and unpickles as that value.

    Broadcasts would otherwise pickle its class by reference.
    """

    def __init__(self, value: object) -> None:
        self.value = value

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self.value),)
