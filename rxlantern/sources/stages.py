"""Storage for pipeline stage outputs, with completion and lineage tracking."""

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from rxlantern.sources import files


class StageNotReadyError(RuntimeError):
    """Raised when a required stage is missing or incomplete."""


class StageStore:
    """Stores each stage's output in ``<root>/<stage>`` and its manifest in ``<root>/_stages``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def path(self, stage: str) -> str:
        return f"{self.root}/{stage}"

    @contextmanager
    def building(self, stage: str, lineage: dict) -> Iterator[dict]:
        """Invalidate a stage's manifest, let the caller write the stage, then mark it complete.

        Any entries the caller adds to the yielded manifest are saved with it.
        """
        files.write_json(self.spark, self._record_path(stage), {})
        manifest = {"build": uuid.uuid4().hex, "made_from": lineage}
        yield manifest
        manifest["size"] = files.get_folder_size(self.spark, self.path(stage))
        files.write_json(self.spark, self._record_path(stage), manifest)

    def record(self, stage: str) -> dict:
        """Return a stage's manifest, raising if the stage is incomplete or its size has changed."""
        manifest_path = self._record_path(stage)
        stage_dir = self.path(stage)
        if files.exists(self.spark, manifest_path) and files.exists(
            self.spark, stage_dir
        ):
            try:
                manifest = files.read_json(self.spark, manifest_path)
            except json.JSONDecodeError:
                manifest = {}
            if manifest.get("size") == files.get_folder_size(self.spark, stage_dir):
                return manifest
        raise StageNotReadyError(
            f"Stage {stage} in {self.root} is not complete; build it first."
        )

    def is_reusable(self, stage: str, lineage: dict) -> bool:
        """Return whether a stage is complete and its recorded lineage matches ``lineage``."""
        try:
            return self.record(stage)["made_from"] == lineage
        except StageNotReadyError:
            return False

    def _record_path(self, stage: str) -> str:
        return f"{self.root}/_stages/{stage}.json"
