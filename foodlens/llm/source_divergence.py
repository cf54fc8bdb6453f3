"""Report how the sources of each language differ in the terms they use.

Every term of a language is described by how often a source has it and how often the language (or
another source) has it.  Most terms share these two counts with many others, so differences are
worked out once per pair of counts, a cell, and not once per term.  Cells are ranked by their
difference with the number of terms in them added up, cells of equal difference are merged, and only
the cells that reach the top are spelt out as terms again.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from foodlens.workspace import materialize

#: UTF-8 bytes as they count for terms: A-Z in lower case, and a space for all ASCII but letters.
_LETTERS = bytes(c if c > 127 or chr(c).isalpha() else 32 for c in range(256)).lower()
#: Distinct terms that a task adds up before it hands them on.
HELD_TERMS = 500_000
#: Probabilities are whole numbers of this part of one.
SCALE = 1_000_000_000


def audit_sources(documents: DataFrame, text_col: str = "text", lang_col: str = "lang", source_col: str = "source",
                  min_documents: int = 3, top_terms: int = 200) -> DataFrame:
    """Compare each source of a language with the other sources, and find its typical terms.

    Terms are runs of letters, with A-Z in lower case; a language keeps those in at least
    ``min_documents`` of its documents.  A source's count ``c`` of a term, with ``N`` occurrences of
    all ``V`` kept terms, gives p = 1 + floor(SCALE (c + 1) / (N + V)); p differs from q by
    floor((p - q)^2 / q).  All arithmetic is exact.

    Returns ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``.  In part ``pair``
    items are the language's other sources and the value is the difference from their q, added up
    over all kept terms.  In part ``term`` items are the ``top_terms`` terms that the source has more
    often than the whole language does.  Ranks go by falling value, then by the item's UTF-8 bytes.
    NULL in any of the three columns counts as empty; a source without terms is compared like
    others.  Repeated rows count each time.  Other columns are ignored.
    """
    rows = documents.select(*(F.coalesce(c, F.lit("")).alias(n) for c, n in
                              ((lang_col, "lang"), (source_col, "source"), (text_col, "text"))))
    kept = materialize(_kept_terms(rows, min_documents), "source_divergence", "terms")
    used = materialize(kept.select("lang", "term", "n_lang", F.inline("sources")), "source_divergence", "counts")

    langs = kept.groupBy("lang").agg(F.count(F.lit(1)).alias("v"), F.sum("n_lang").alias("all_lang"))
    sizes = used.groupBy("lang", "source").agg(F.sum("n").alias("all_source"))
    groups = (rows.select("lang", "source").distinct().join(sizes, ["lang", "source"], "left").join(langs, "lang", "left")
              .na.fill(0, ["v", "all_lang", "all_source"]))
    groups = materialize(groups, "source_divergence", "groups")

    pairs = _pair_values(kept, used, groups)
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    pairs = pairs.withColumn("rank", F.row_number().over(order))
    terms = _typical_terms(used, groups, top_terms)
    columns = ["lang", "source", "part", "item", "value", "rank"]
    return pairs.withColumn("part", F.lit("pair")).select(columns).unionByName(
        terms.withColumn("part", F.lit("term")).select(columns))


def _kept_terms(rows: DataFrame, min_documents: int) -> DataFrame:
    """(lang, term, n_lang, sources): kept terms with their count in every source that has them.

    Tasks have added up their own counts, so all counts of a term move once, to one place.
    """
    return (rows.mapInArrow(_count_terms, "lang string, source string, term string, n bigint, docs bigint")
            .repartition("lang", "term")
            .groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
            .groupBy("lang", "term")
            .agg(F.sum("n").alias("n_lang"), F.sum("docs").alias("docs"),
                 F.array_sort(F.collect_list(F.struct("source", "n"))).alias("sources"))
            .where(F.col("docs") >= min_documents).drop("docs"))


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences of each term, and documents with it, per group; handed on when ``HELD_TERMS`` are held."""
    held: dict[tuple[str, str], tuple[Counter, Counter]] = {}

    def close() -> Iterator[pa.RecordBatch]:
        for (lang, source), (counts, documents) in held.items():
            size = len(counts)
            yield pa.RecordBatch.from_arrays(
                [pa.repeat(lang, size), pa.repeat(source, size),
                 pa.array(list(counts), pa.binary()).cast(pa.string()), pa.array(list(counts.values()), pa.int64()),
                 pa.array(list(map(documents.__getitem__, counts)), pa.int64())], ["lang", "source", "term", "n", "docs"])
        held.clear()

    for batch in batches:
        for lang, source, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(2)):
            terms = text.as_buffer().to_pybytes().translate(_LETTERS).split()
            counts, documents = held.setdefault((lang, source), (Counter(), Counter()))
            counts.update(terms)
            documents.update(set(terms))
        if sum(len(counts) for counts, _ in held.values()) > HELD_TERMS:
            yield from close()
    yield from close()


def _share(count: Column | str, total: str, terms: str = "v") -> Column:
    """1 + floor(SCALE (count + 1) / (total + terms)) as a bigint; no step can overflow."""
    count = F.col(count) if isinstance(count, str) else count
    top = (F.lit(SCALE).cast("decimal(10,0)") * (count + 1).cast("decimal(19,0)")).alias("top")
    return 1 + F.call_function("div", top, (F.col(total) + F.col(terms)).cast("decimal(19,0)"))


def _difference(p: Column, q: Column) -> Column:
    return F.call_function("div", (p - q) * (p - q), q)


def _typical_terms(used: DataFrame, groups: DataFrame, top: int) -> DataFrame:
    """The ``top`` terms of every source that it has more often than its language."""
    keys = ["lang", "source"]
    cells = used.groupBy(*keys, "n", "n_lang").agg(F.count(F.lit(1)).alias("terms")).join(groups, keys)
    cells = cells.withColumns({"p": _share("n", "all_source"), "q": _share("n_lang", "all_lang")}).where("p > q")
    cells = cells.select(*keys, "n", "n_lang", "terms", _difference(F.col("p"), F.col("q")).alias("value"))

    falling = Window.partitionBy(*keys).orderBy(F.desc("value"))
    values = (cells.groupBy(*keys, "value").agg(F.sum("terms").alias("terms"))
              .withColumn("place", F.row_number().over(falling)).where(F.col("place") <= top)
              .withColumn("before", F.sum("terms").over(falling) - F.col("terms")).where(F.col("before") < top))
    chosen = cells.join(values.select(*keys, "value", "before"), [*keys, "value"]).drop("terms")
    chosen = materialize(chosen, "source_divergence", "top_cells")

    same = Window.partitionBy(*keys, "value").orderBy("term")
    spelt = used.join(chosen, [*keys, "n", "n_lang"]).withColumn("place", F.row_number().over(same))
    ranked = spelt.where(F.col("place") <= top).withColumn("rank", (F.col("before") + F.col("place")).cast("int"))
    return ranked.where(F.col("rank") <= top).select(*keys, F.col("term").alias("item"), "value", "rank")


def _pair_values(kept: DataFrame, used: DataFrame, groups: DataFrame) -> DataFrame:
    """(lang, source, item, value) for every two sources of a language.

    If f(a, b) is the difference for counts a and b, the sum over all terms is V f(0, 0), plus
    f(a, 0) - f(0, 0) for each term of the source, plus f(0, b) - f(0, 0) for each term of the other,
    plus f(a, b) - f(a, 0) - f(0, b) + f(0, 0) for each term of both.  So terms that a source lacks
    are never listed for it.  Two sources that share a term meet once, for both directions.
    """
    none = F.lit(0).cast("bigint")
    shares = groups.select("lang", "source", "all_source", "v", _share(none, "all_source").alias("p0")).where("v > 0")
    alike = kept.groupBy("lang", "sources").agg(F.count(F.lit(1)).alias("terms"))
    one = (alike.select("lang", "terms", "sources", F.inline("sources")).join(shares, ["lang", "source"])
           .select("lang", "terms", "sources", "source", _share("n", "all_source").alias("p"), "p0"))
    later = F.filter("sources", lambda s: s["source"] > F.col("source"))
    two = one.select("lang", "terms", "source", "p", "p0", F.inline(F.transform(
        later, lambda s: F.struct(s["source"].alias("item"), s["n"].alias("b")))))
    others = shares.select("lang", F.col("source").alias("item"), "all_source", "v", F.col("p0").alias("q0"))
    met = two.join(others, ["lang", "item"]).withColumn("q", _share("b", "all_source"))

    def added(p: str, q: str) -> Column:
        p, p0, q, q0 = (F.col(c) for c in (p, f"{p}0", q, f"{q}0"))
        parts = [_difference(x, y).cast("decimal(38,0)") for x, y in ((p, q), (p, q0), (p0, q), (p0, q0))]
        return F.sum(F.col("terms") * (parts[0] - parts[1] - parts[2] + parts[3]))

    both = met.groupBy("lang", "source", "item").agg(added("p", "q").alias("there"), added("q", "p").alias("back"))
    both = both.select("lang", F.inline(F.array(
        F.struct("source", "item", F.col("there").alias("value")),
        F.struct(F.col("item").alias("source"), F.col("source").alias("item"), F.col("back").alias("value")))))

    this = groups.select("lang", "source", "all_source", "v")
    other = groups.select("lang", F.col("source").alias("item"), F.col("all_source").alias("all_item"))
    pairs = materialize(this.join(other, "lang").where("source <> item"), "source_divergence", "pairs")
    counts = used.groupBy("lang", "source", "n").agg(F.count(F.lit(1)).alias("terms"))
    first = counts.select("lang", "source", F.col("n").alias("a"), none.alias("b"), "terms").join(pairs, ["lang", "source"])
    second = counts.select("lang", F.col("source").alias("item"), none.alias("a"), F.col("n").alias("b"), "terms") \
        .join(pairs, ["lang", "item"])
    every = pairs.select("*", none.alias("a"), none.alias("b"), F.col("v").alias("terms")).where("v > 0")

    def f(a: Column, b: Column) -> Column:
        return _difference(_share(a, "all_source"), _share(b, "all_item")).cast("decimal(38,0)")

    a, b = F.col("a"), F.col("b")
    sums = [
        (every, f(none, none)),
        (first, f(a, none) - f(none, none)),
        (second, f(none, b) - f(none, none)),
    ]
    keys = ["lang", "source", "item"]
    parts = [cells.groupBy(*keys).agg(F.sum(F.col("terms") * share).alias("value")) for cells, share in sums]
    total = both
    for part in parts:
        total = total.unionByName(part)
    total = total.groupBy(*keys).agg(F.sum("value").alias("value"))
    return pairs.select(*keys).join(total, keys, "left").select(*keys, F.coalesce("value", F.lit(0)).cast("bigint").alias("value"))
