"""Publish a warehouse build as a whole, and only if its checks pass.

Each build has folders of its own below every mart.  Readers see the build
that the manifest names last; all views look there, so one new line switches
them together, and naming an older build again is the way back.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seisflow.operators.quality import run_checks
from seisflow.plans.checks import presentation_suite
from seisflow.plans.views import VIEW_OF, presentation_columns
from seisflow.sources.tables import read_or_empty

MANIFEST = "build int, published_at timestamp"


@dataclass(frozen=True)
class PublishedMarts:
    """Builds of the five marts below ``root`` and the manifest of what readers see."""

    spark: SparkSession
    root: str

    def _views_of(self, build: int) -> dict[str, DataFrame]:
        read = {view: self.spark.read.parquet(f"{self.root}/{mart}/build={build}") for view, mart in VIEW_OF.items()}
        return {view: df.select(*presentation_columns(df)) for view, df in read.items()}

    def _manifest(self) -> DataFrame:
        schema = self.spark.createDataFrame([], MANIFEST).schema
        return read_or_empty(self.spark, f"{self.root}/manifest", schema)

    def served_build(self) -> int | None:
        return self._manifest().agg(F.max_by("build", "published_at")).first()[0]

    def served_views(self) -> dict[str, DataFrame]:
        """The presentation views as readers find them; none before the first build is published."""
        build = self.served_build()
        return {} if build is None else self._views_of(build)

    def serve(self, build: int) -> None:
        """Switch all views to a build that is complete."""
        now = dt.datetime.now(dt.timezone.utc)
        self.spark.createDataFrame([(build, now)], MANIFEST).coalesce(1).write.mode("append").parquet(f"{self.root}/manifest")

    def publish(self, build: int, marts: dict[str, DataFrame]) -> DataFrame:
        """Store a build unseen, run the checks of its views, and serve it if none fails; returns the failing checks."""
        for name, df in marts.items():
            df.write.mode("overwrite").parquet(f"{self.root}/{name}/build={build}")
        report = f"{self.root}/checks/build={build}"
        run_checks(self.spark, presentation_suite(self._views_of(build))).write.mode("overwrite").parquet(report)
        failing = self.spark.read.parquet(report).where("failures > 0")
        if failing.isEmpty():
            self.serve(build)
        return failing
