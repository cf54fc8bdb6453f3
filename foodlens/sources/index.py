"""The restaurant index and other document tables, behind a Spark data source.

A store is a Spark format plus options; the default is one Parquet folder per index name.
A deployment with a search-index connector passes its format and connection options instead;
nothing here assumes a particular service.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from foodlens import schemas


@dataclass(frozen=True)
class Store:
    """Where named tables live: a Spark format, its options, and a root for path-based formats."""

    root: str = ""
    format: str = "parquet"
    options: dict[str, str] = field(default_factory=dict)

    def location(self, name: str) -> str:
        if not self.root:
            return name
        return f"{self.root.rstrip('/')}/{name}"


def read_index(spark: SparkSession, store: Store, name: str,
               schema: T.StructType | None = schemas.RESTAURANT_INDEX) -> DataFrame:
    """Scan a whole index table with a declared schema."""
    reader = spark.read.format(store.format).options(**store.options)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(store.location(name))


def append_index(df: DataFrame, store: Store, name: str) -> None:
    """Append rows; documents get no ids of their own, so a re-run adds the rows again."""
    df.write.format(store.format).options(**store.options).mode("append").save(store.location(name))


def upsert_index(spark: SparkSession, df: DataFrame, store: Store, name: str, id_col: str) -> DataFrame:
    """Write documents by id: an existing id is replaced, other ids stay.

    File stores get a new version of the table (nothing deleted); the result is read back.
    A connector with its own document-id option can be given that option in ``store`` and
    used with ``append_index`` instead.
    """
    from foodlens.sources import versioned

    root = store.location(name)
    current = versioned.read_current(spark, root)
    merged = df if current is None else current.join(df.select(id_col), id_col, "left_anti").unionByName(df)
    return versioned.replace(merged, root)
