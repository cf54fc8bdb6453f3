"""From raw documents to packed training sequences.

Each stage reads what the stage before it wrote.  Documents of poor quality go, then exact copies,
then near copies; the sources are mixed to their target weights; the result is packed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from foodlens.llm.exact_dedup import find_exact_copies
from foodlens.llm.mixing import mix_sources, rotating_weights
from foodlens.llm.near_dedup import find_near_copies
from foodlens.llm.packing import pack_documents
from foodlens.llm.quality import score_quality
from foodlens.llm.rows import number_rows, unused_name
from foodlens.llm.tokens import default_tokenizer
from foodlens.workspace import location, new_run_id


def keep_good_documents(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop documents that the quality model, learned from the ``labels`` table, rejects."""
    labels = spark.read.parquet(f"{tables.rstrip('/')}/labels.parquet")
    score, predicted = unused_name(docs, "score"), unused_name(docs, "predicted")
    scored = score_quality(docs, labels, score_col=score, predicted_col=predicted)
    return scored.where(F.col(predicted) == 1).select(*docs.columns)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep the first of all rows whose texts are equal, white space aside."""
    rows, row = number_rows(docs, "drop_exact_copies")
    kept = find_exact_copies(rows, id_col=row).where("kept").select(row)
    return rows.join(kept, row, "left_semi").select(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep the first row of each group of documents that share 80% of their 5-word shingles."""
    rows, row = number_rows(docs, "drop_near_copies")
    kept = find_near_copies(rows, id_col=row).where("kept").select(row)
    return rows.join(kept, row, "left_semi").select(*docs.columns)


def mix_to_weights(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Repeat or leave out documents so that sources reach their shares; weights are 1, 2, 3, repeating."""
    rows, row = number_rows(docs, "mix_to_weights")
    mixed = mix_sources(rows, rotating_weights(rows), id_col=row).where("taken > 0")
    times = mixed.select(row, F.explode(F.sequence(F.lit(1), (F.col("taken") / F.col("size")).cast("int"))))
    return rows.join(times, row).select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Pack all documents into sequences of 4,096 tokens."""
    return pack_documents(docs, default_tokenizer())


STAGES = [
    ("quality", keep_good_documents),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("mix", mix_to_weights),
    ("pack", pack),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Apply all stages to the ``documents`` table; every stage's result is stored."""
    docs, run_id = spark.read.parquet(f"{tables.rstrip('/')}/documents.parquet"), new_run_id()
    for name, stage in STAGES:
        path = location(spark, "corpus_pipeline", name, run_id)
        stage(spark, docs, tables).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
