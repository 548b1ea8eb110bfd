"""Saving and reloading fitted models."""

import dataclasses
import json
from typing import Self, TypeVar

from pyspark.sql import SparkSession

from tallymill.paths import Location

Model = TypeVar("Model")


class JsonModel:
    """Mixin that adds MLlib-style ``save`` and ``load`` to a dataclass of numbers and lists."""

    def save(self, path: str) -> None:
        _model_file(path).write_text(json.dumps(dataclasses.asdict(self)))

    @classmethod
    def load(cls, path: str) -> Self:
        return cls(**json.loads(_model_file(path).read_text()))


def save_and_reload(model: Model, path: str | Location) -> Model:
    """Save a model to a new directory and return the reloaded copy, so evaluation and serving use the same model."""
    model.save(str(path))
    return type(model).load(str(path))


def _model_file(path: str) -> Location:
    return Location(SparkSession.active(), path) / "model.json"
