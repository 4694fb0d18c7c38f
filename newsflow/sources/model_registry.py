"""Fitted headline models on shared storage, one of which is current.

Each model is saved to a folder of its own. Adopting one adds a small file that names
it; the newest such file tells which model is current, so scoring runs that start
later load the new model whole, and a model that is not adopted changes nothing.
"""

from __future__ import annotations

import json
import os
import time
import uuid

from pyspark.ml import PipelineModel
from pyspark.sql import SparkSession

from newsflow.operators.classify import PipelineClassifier
from newsflow.sources import fs


class ModelRegistry:
    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.models, self.adopted = os.path.join(path, "models"), os.path.join(path, "adopted")

    def save(self, model: PipelineModel) -> str:
        """Save a fitted pipeline; gives the name to adopt it by."""
        name = uuid.uuid4().hex[:12]
        model.save(os.path.join(self.models, name))
        return name

    def adopt(self, name: str, **figures: float) -> None:
        """Make a saved model the current one. ``figures`` are kept beside its name."""
        note = json.dumps({"model": name, **figures}).encode()
        fs.write_once(self.spark, os.path.join(self.adopted, f"{time.time_ns():020d}-{name}.json"), note)

    def history(self) -> list[dict]:
        """What was adopted, oldest first."""
        names = sorted(n for n in fs.child_files(self.spark, self.adopted) if n.endswith(".json"))
        return [json.loads(fs.read_bytes(self.spark, os.path.join(self.adopted, n))) for n in names]

    def current(self) -> PipelineClassifier | None:
        """The current model, ready for :func:`newsflow.operators.classify.classify`; None before the first is adopted."""
        adopted = self.history()
        return PipelineClassifier(PipelineModel.load(os.path.join(self.models, adopted[-1]["model"]))) if adopted else None
