import json
import os

import pytest

SCALES = ["sf0.01", "odd"]


def test_a_nested_field_is_not_the_restaurants_own(spark):
    # made-up messages
    from foodlens.functions.codec import decode_records
    from foodlens.schemas import WIRE_NAMES as W

    nested = f'"old": {{"{W["rating"]}": 5, "n": [1.50, "a \\" 2"]}}'
    own = f'"{W["rating"]}": 8.0'
    values = [f"{{{own}, {nested}}}", f"{{{nested}, {own}}}", f"{{{nested}}}", f'{{"{W["rating"]}": "7.10", {nested}}}',
              f'{{"{W["comments"]}": "{chr(92)}u00e9 3" , {own}0}}', f"{{{own}}} {{}}"]
    rows = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "msg_offset long, value string")
    got = [r.rating for r in decode_records(rows).orderBy("msg_offset").collect()]
    assert got == ["8.0", "8.0", None, "7.10", "8.00", None]


def test_filters_on_decoded_fields_do_not_parse_again(spark):
    from foodlens.functions.codec import decode_records

    rows = spark.createDataFrame([(1, "{}")], "msg_offset long, value string")
    plan = decode_records(rows).na.drop("any")._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_json") == 2
