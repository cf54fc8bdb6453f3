"""Plan properties that matter at scale, read from the executed physical plans."""

import os

from hypothesis import given, settings
from pyspark.sql import functions as F
from hypothesis import strategies as st

from foodlens.functions import text
from foodlens.plans import insights, listings
from tests.conftest import data_root

FOLDER = os.path.join(data_root(), "sf0.01")


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_flagship_stays_in_the_jvm_with_pushed_filters(spark):
    from foodlens.functions.province import gazetteer_slugs
    from foodlens.operators import insights as ops
    from foodlens.sources.tables import Tables

    t = Tables(spark, FOLDER)
    plan = plan_of(ops.city_insights(t.restaurant_index, gazetteer_slugs(t.provinces)))
    assert "EvalPython" not in plan
    assert "PushedFilters: [IsNotNull(rating), Not(EqualTo(rating,_._))]" in plan
    assert plan.count("Exchange") == 1


def test_top_k_limits_before_the_shuffle(spark):
    df = insights.top_rated_per_city(spark, FOLDER)
    df.collect()
    assert "WindowGroupLimit" in plan_of(df)
    top = listings.most_listed_links(spark, FOLDER)
    top.collect()
    assert "TakeOrderedAndProject" in plan_of(top)


@settings(max_examples=40, deadline=None)
@given(st.lists(st.text(alphabet=st.characters(blacklist_categories=["Cs"]), max_size=30), min_size=1, max_size=20))
def test_folding_is_idempotent_and_keeps_length(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    out = df.select(
        "s",
        text.fold_accents("s").alias("once"),
        text.fold_accents(text.fold_accents("s")).alias("twice"),
        text.replace_punctuation("s").alias("clean"),
        F.lower("s").alias("lower"),
    ).collect()
    for r in out:
        assert r.once == r.twice
        assert len(r.clean) == len(r.s)
        assert len(r.once) == len(r.lower)
