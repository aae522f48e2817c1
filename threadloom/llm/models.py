"""Bringing models to the tasks, and bounded samples to the driver."""

from __future__ import annotations

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession


class SharedModel:
    """A broadcast model that travels with its class, so the executors need not have this package."""

    def __init__(self, spark: SparkSession, model):
        self._packed, self._model = spark.sparkContext.broadcast(cloudpickle.dumps(model)), None

    def __getstate__(self):
        return {"_packed": self._packed, "_model": None}

    @property
    def value(self):
        if self._model is None:
            self._model = cloudpickle.loads(self._packed.value)
        return self._model


def hash_sample(df: DataFrame, order: Column, rows: int) -> DataFrame:
    """About ``rows`` rows, those with the smallest 64-bit hashes ``order``; all if there are no more.

    The cut follows from the number of rows, so no task sends more than its share.
    """
    total = df.count()
    return df if total <= rows else df.where(order < int(2**64 * rows / total) - 2**63)
