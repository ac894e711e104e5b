"""Builds that readers switch to at once.

Every build of the warehouse has a folder of its own. Which one readers see is decided by a single empty file, named after
a number and the build; the highest number counts. Creating it is one step that either happens or doesn't, so all tables
and views change together, and a build that fails or is still running is never seen.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from parcelhouse.operators import reports
from parcelhouse.plans import warehouse as wh
from parcelhouse.plans.layers import Warehouse, hadoop_path

VIEWS = (reports.SELLER_SCORECARD_VIEW, reports.MONTHLY_KPIS_VIEW)


class Releases:
    """The builds below one folder. One process publishes at a time; any number may read."""

    def __init__(self, spark: SparkSession, base: str):
        self.spark, self.base = spark, base.rstrip("/")
        # The build published last through this object. It knows its tables' schemas, so reading them looks into no file first.
        self._latest: Warehouse | None = None

    def new_build(self) -> Warehouse:
        """An empty build, out of sight until it is published and without names in the catalog."""
        return Warehouse(self.spark, f"{self.base}/builds/{uuid.uuid4().hex}", catalog=False)

    def _published(self) -> list[str]:
        files, folder = hadoop_path(self.spark, f"{self.base}/published")
        return sorted(status.getPath().getName() for status in files.listStatus(folder)) if files.exists(folder) else []

    def publish(self, build: Warehouse) -> None:
        """Let readers see a complete build from now on."""
        missing = wh.incomplete_tables(build)
        if missing:
            raise ValueError(f"incomplete build: {missing}")
        number = int(self._published()[-1].split("-")[0]) + 1 if self._published() else 1
        files, marker = hadoop_path(self.spark, f"{self.base}/published/{number:012d}-{build.root.rsplit('/', 1)[1]}")
        files.create(marker, False).close()
        self._latest = build

    def current(self) -> Warehouse:
        """The build that counts now. Whoever reads several tables takes this once and reads them all from it."""
        root = f"{self.base}/builds/{self._published()[-1].split('-')[1]}"
        return self._latest if self._latest and self._latest.root == root else Warehouse(self.spark, root, catalog=False)

    def build(self, raw: dict[str, DataFrame]) -> None:
        """Build all layers and switch to them; if that fails, readers keep what they have."""
        build = self.new_build()
        wh.load_bronze_layer(build, raw)
        wh.clean_silver_layer(build)
        wh.build_gold_layer(build)
        self.publish(build)


def table_or_view(build: Warehouse, layer: str, name: str) -> DataFrame:
    """A table or reporting view of a build by its name."""
    if name not in VIEWS:
        return build.read(layer, name)
    fact = build.read(wh.GOLD, "fact_logistics")
    return reports.monthly_kpis(fact) if name == reports.MONTHLY_KPIS_VIEW else reports.seller_scorecard(fact, build.read(wh.GOLD, "dim_sellers"))
