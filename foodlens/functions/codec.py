"""Restaurant messages: JSON objects under the wire names, one per topic message.

Decoding parses every field as text first, so a numeric rating keeps its text (``8.0`` stays
``'8.0'``) and the sentinels survive; the reviewer count is parsed as an integer separately.
All parsing is Spark's own JSON reader, on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql import types as T

from foodlens.schemas import RESTAURANT, RESTAURANT_COLUMNS, SCHEME_PATTERN, WIRE_NAMES

# Every wire field as text.
TEXT_FIELDS = T.StructType([T.StructField(WIRE_NAMES[c], T.StringType(), True) for c in RESTAURANT_COLUMNS])
COUNT_FIELD = T.StructType([T.StructField(WIRE_NAMES["review_count"], T.LongType(), True)])
_INTEGER_TYPES = ["TINYINT", "SMALLINT", "INT", "BIGINT"]


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


_END = "~end~"


def parse_single(value: Column | str) -> Column:
    """The message as a variant when it is exactly one JSON value, else NULL.

    Spark's parser ignores what follows the first value, so the message is parsed as the first
    element of an array that must end with a marker.  Repeated keys are accepted.
    """
    SparkSession.active().conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    listed = F.try_parse_json(F.concat(F.lit("["), _c(value), F.lit(f',"{_END}"]')))
    ends = F.try_variant_get(listed, "$[1]", "string") == _END
    return F.when(ends, F.try_variant_get(listed, "$[0]", "variant"))


def is_object(value: Column | str) -> Column:
    """True when the message is exactly one JSON object (NULL gives false)."""
    return F.coalesce(F.schema_of_variant(parse_single(value)).startswith("OBJECT"), F.lit(False))


#: From the last match on, everything up to the next number that is not part of a string, and the number.
_NEXT_NUMBER = r'\G((?:"[^"\\]*+(?:\\.[^"\\]*+)*+"|[^"0-9-]++)*+)(-?[0-9][0-9.eE+-]*+)'


def quote_numbers(value: Column) -> Column:
    """JSON text with its numbers as strings, so that a parser keeps their spelling."""
    return F.regexp_replace(value, _NEXT_NUMBER, '$1"$2"')


def decode_records(messages: DataFrame, value: str = "value", keep: list[str] | None = None) -> DataFrame:
    """Messages to restaurant rows under English names, with a ``valid`` flag.

    Invalid messages (not one JSON object) keep their row with all twelve fields NULL.  A rating
    sent as a number keeps its spelling, such as ``5.70``.  Fields are read at the top level only.

    Rows pass through a generator, so that filters on the decoded columns are not evaluated by
    parsing the message again for each of them.
    """
    keep = keep if keep is not None else [c for c in messages.columns if c != value]
    count = F.from_json(_c(value), COUNT_FIELD).getField(WIRE_NAMES["review_count"])
    parsed = F.struct(is_object(value).alias("valid"), F.from_json(quote_numbers(_c(value)), TEXT_FIELDS).alias("_p"),
                      count.alias("_n"))
    staged = messages.select(*keep, F.col(value).alias("_value"), F.inline(F.array(parsed)))
    fields = [F.when(F.col("valid"), F.col("_n") if c == "review_count" else F.col("_p").getField(WIRE_NAMES[c])).alias(c)
              for c in RESTAURANT_COLUMNS]
    return staged.select(*keep, "valid", *fields, F.col("_value").alias(value))


def message_reason(value: Column | str) -> Column:
    """Why a message cannot be used, or 'ok'; the first applicable reason wins."""
    value = _c(value)
    parsed = parse_single(value)
    link = F.try_variant_get(parsed, "$.Link", "variant")
    link_text = F.try_variant_get(parsed, "$.Link", "string")
    count = F.try_variant_get(parsed, f'$["{WIRE_NAMES["review_count"]}"]', "variant")
    count_type = F.schema_of_variant(count)
    return (
        F.when(value == "", "empty")
        .when(parsed.isNull(), "not_json")
        .when(~F.schema_of_variant(parsed).startswith("OBJECT"), "not_object")
        .when(F.coalesce(F.schema_of_variant(link) != "STRING", F.lit(True)), "no_link")
        .when(~link_text.rlike(SCHEME_PATTERN), "bad_link")
        .when(count.isNotNull() & (count_type != "VOID") & ~count_type.isin(*_INTEGER_TYPES), "bad_count")
        .otherwise("ok")
    )


def encode_records(rows: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One JSON object per row under the wire names, in record order; NULLs are written out."""
    keep = keep or []
    record = F.struct(*[F.col(c).cast(RESTAURANT[c].dataType).alias(WIRE_NAMES[c]) for c in RESTAURANT_COLUMNS])
    return rows.select(*keep, F.to_json(record, {"ignoreNullFields": "false"}).alias("value"))
