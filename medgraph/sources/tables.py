"""Named warehouse tables stored as Parquet under one root folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under ``root``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` from ``root``; filters and projections reach the scan."""
    return spark.read.parquet(table_path(root, name))


class RawTables:
    """The raw inputs of the graph and sales jobs, read lazily from one root."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def _read(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)

    @property
    def drugs(self) -> DataFrame:
        return self._read("drugs")

    @property
    def pubmed(self) -> DataFrame:
        return self._read("pubmed")

    @property
    def pubmed_json(self) -> DataFrame:
        return self._read("pubmed_json")

    @property
    def pubmed_scans(self) -> DataFrame:
        return self._read("pubmed_scans")

    @property
    def trials(self) -> DataFrame:
        return self._read("trials")

    @property
    def transactions(self) -> DataFrame:
        return self._read("retail_transactions")

    @property
    def nomenclature(self) -> DataFrame:
        return self._read("product_nomenclature")
