"""Read the crawl's stored tables with declared schemas.

A table folder holds one Parquet file or folder per table, named ``<table>.parquet``.  Reading
with the declared schema keeps types stable and lets Catalyst prune columns and push filters
into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from foodlens import schemas


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    schema = schemas.TABLE_SCHEMAS[name]
    return spark.read.schema(schema).parquet(table_path(folder, name))


def _listing_rows(spark: SparkSession, folder: str) -> DataFrame:
    """A listing CSV folder as the ``search_rows`` table; ids are unique and follow the file order."""
    from foodlens.sources.listing_csv import read_listings

    rows = read_listings(spark, folder, with_source_file=True)
    place = F.monotonically_increasing_id()
    rows = rows.select("*", place.alias("hit_id"), (place % (1 << 33) + 1).cast("int").alias("line_no"))
    return rows.select(*schemas.TABLE_SCHEMAS["search_rows"].names)


class Tables:
    """Lazy access to the named tables of one folder.

    ``sources`` overrides single tables with any Spark data source: name -> (format, location,
    options), e.g. the restaurant index behind a search-index connector.  Declared schemas
    apply either way.  ``listings`` names a listing CSV folder to use as the ``search_rows`` table.
    """

    def __init__(self, spark: SparkSession, folder: str,
                 sources: dict[str, tuple[str, str, dict[str, str]]] | None = None, listings: str | None = None):
        self.spark = spark
        self.folder = folder
        self.sources = dict(sources or {})
        self.listings = listings

    def __getattr__(self, name: str) -> DataFrame:
        if name not in schemas.TABLE_SCHEMAS:
            raise AttributeError(name)
        if name == "search_rows" and self.listings:
            return _listing_rows(self.spark, self.listings)
        if name in self.sources:
            fmt, location, options = self.sources[name]
            reader = self.spark.read.format(fmt).options(**options).schema(schemas.TABLE_SCHEMAS[name])
            return reader.load(location)
        return read_table(self.spark, self.folder, name)

    def path(self, name: str) -> str:
        if name in self.sources:
            return self.sources[name][1]
        return table_path(self.folder, name)

    def stream_path(self, name: str) -> str:
        """Where a stream over ``name`` reads: the override location, or a pattern for the table alone.

        Streams take folders and patterns but no single file, and a table may be one file.
        """
        if name in self.sources:
            return self.sources[name][1]
        return f"{self.folder.rstrip('/')}/{name}.parque[t]"

    def stream_source(self, name: str) -> tuple[str, str, dict[str, str]]:
        """(format, location, options) of a stream over ``name``."""
        if name in self.sources:
            return self.sources[name]
        return "parquet", self.stream_path(name), {}


def open_tables(spark: SparkSession, where: "str | Tables") -> Tables:
    """A ``Tables`` for a folder path, or the given ``Tables`` itself."""
    return where if isinstance(where, Tables) else Tables(spark, where)
