"""Access to the stored input tables.

Every table is a Parquet dataset named ``{data_dir}/{name}.parquet``. Readers are lazy:
Catalyst prunes columns and pushes filters into the scan.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BUCKET_LISTING = "bucket_listing"
OBJECT_BODIES = "object_bodies"
CAGE_SAMPLES = "cage_samples"
DENSITY_SERIES = "density_series"
CAGE_SITES = "cage_sites"
CAGE_DEPLOYMENTS = "cage_deployments"
RUN_LEDGER = "run_ledger"
STAGE_LOG = "stage_log"
VOCAB_LINES = "vocab_lines"

TABLES = (
    BUCKET_LISTING,
    OBJECT_BODIES,
    CAGE_SAMPLES,
    DENSITY_SERIES,
    CAGE_SITES,
    CAGE_DEPLOYMENTS,
    RUN_LEDGER,
    STAGE_LOG,
    VOCAB_LINES,
)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


class Tables:
    """Named, lazily read input tables of one data folder."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir
        self._made: dict[str, DataFrame] = {}

    def once(self, name: str, make: Callable[[], DataFrame]) -> DataFrame:
        """The table derived from these under that name, made at its first use."""
        if name not in self._made:
            self._made[name] = make()
        return self._made[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name in TABLES:
            return read_table(self.spark, self.data_dir, name)
        raise AttributeError(name)


class ListedTables(Tables):
    """The tables with another listing, such as the rows that a stream has seen."""

    def __init__(self, spark: SparkSession, data_dir: str, listing: DataFrame):
        super().__init__(spark, data_dir)
        self.bucket_listing = listing


class EarlierTables(Tables):
    """The tables as they were at a time: only objects listed before it, and their bodies."""

    def __init__(self, spark: SparkSession, data_dir: str, until: datetime):
        super().__init__(spark, data_dir)
        self.until = until

    @property
    def bucket_listing(self) -> DataFrame:
        return read_table(self.spark, self.data_dir, BUCKET_LISTING).where(F.col("listed_at") < F.lit(self.until))

    @property
    def object_bodies(self) -> DataFrame:
        listed = self.bucket_listing.select("object_id").distinct()
        return read_table(self.spark, self.data_dir, OBJECT_BODIES).join(listed, "object_id", "left_semi")
