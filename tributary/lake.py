"""Zone layout of the lake: one folder and one catalog database per zone."""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import SparkSession

from tributary.session import run_dir


@dataclass(frozen=True)
class Lake:
    """Paths and catalog databases of the raw, cleansed, analytics and warehouse zones."""

    root: str
    raw_db: str = "default"
    cleansed_db: str = "cleansed"
    analytics_db: str = "analytics"
    warehouse_db: str = "nyc"

    def path(self, *parts: str) -> str:
        return "/".join([self.root.rstrip("/"), *parts])

    @property
    def raw(self) -> str:
        return self.path("data", "raw")

    @property
    def transformed(self) -> str:
        return self.path("data", "transformed")

    @property
    def aggregated(self) -> str:
        return self.path("data", "aggregated")

    @property
    def cleansed(self) -> str:
        return self.path("cleansed")

    @property
    def analytics(self) -> str:
        return self.path("analytics")

    @property
    def warehouse(self) -> str:
        return self.path("warehouse")

    @property
    def checkpoints(self) -> str:
        return self.path("_checkpoints")

    def table(self, database: str, name: str) -> str:
        return f"{database}.{name}"

    @classmethod
    def for_run(cls, spark: SparkSession, name: str) -> "Lake":
        """A fresh lake under the shared folder, with catalog databases unique to the run."""
        tag = uuid.uuid4().hex[:8]
        return cls(
            root=run_dir(spark, name),
            raw_db=f"raw_{tag}",
            cleansed_db=f"cleansed_{tag}",
            analytics_db=f"analytics_{tag}",
            warehouse_db=f"warehouse_{tag}",
        )
