"""The standard data lake folder layout under a storage root."""

from __future__ import annotations

from dataclasses import dataclass

from tidebook.schemas import Dataset
from tidebook.sources import storage


@dataclass(frozen=True)
class Lake:
    """Defines the paths of all outputs of a collection cycle."""

    root: str

    @property
    def cycle_state(self) -> str:
        return storage.join(self.root, "checkpoints", "cycle.json")

    def raw(self, dataset: Dataset) -> str:
        return storage.join(self.root, dataset.raw_prefix)

    def processed(self, dataset: Dataset) -> str:
        return storage.join(self.root, "processed", f"{dataset.table}.parquet")

    def checkpoint(self, dataset: Dataset) -> str:
        return storage.join(self.root, "checkpoints", f"{dataset.name}.json")

    def quarantine(self, dataset: Dataset) -> str:
        return storage.join(self.root, "quarantine", dataset.name)

    def reports(self, dataset: Dataset) -> str:
        return storage.join(self.root, "reports", dataset.name)
