"""Command line for the jobs that run on their own, e.g. under ``spark-submit``.

    spark-submit -m foodlens.plans.submit city_insights --tables s3://bucket/tables \\
        --source restaurant_index=parquet:s3://bucket/index --output s3://bucket/insights

Locations, formats and connection options all come from the command line:

* ``--tables DIR``            folder holding ``<table>.parquet`` for every table not overridden
* ``--source NAME=FMT:LOC``   read table NAME with Spark format FMT from LOC
* ``--option NAME.KEY=VALUE`` an option for that source (repeatable)
* ``--output LOC``            where the job writes (table root, topic folder or stream root)
* ``--output-format FMT``     Spark format of an index or topic output (default parquet)
* ``--output-option K=V``     an option for it, such as a server or credentials (repeatable)
* ``--model LOC``             a saved comment model; the scoring jobs need one
* ``--lines LOC``             the JSON-lines file or folder that ``load_documents`` loads
* ``--listings LOC``          a listing CSV folder to enrich instead of the ``search_rows`` table
* ``--trigger INTERVAL``      streaming jobs: keep running with this processing-time trigger
"""

from __future__ import annotations

import argparse
import json

from pyspark.sql import SparkSession

from foodlens.plans import comments, enrich, feed, insights, pages
from foodlens.sources import documents
from foodlens.sources.index import Store
from foodlens.sources.tables import Tables
from foodlens.streaming import broker, enrichment, reviews
from foodlens.streaming import jobs as streams


SCORING = ("score_comments", "ingest_and_score_feed", "build_review_table", "stream_score_new_reviews")


def _jobs():
    def store(a):
        if not a.output and a.output_format == "parquet":
            return None
        return Store(root=a.output or "", format=a.output_format, options=_pairs(a.output_option))

    def topic(a):
        return {"format": a.output_format, "options": _pairs(a.output_option)}

    return {
        "city_insights": lambda s, t, a: insights.city_insights(s, t, insights=store(a)),
        "score_comments": lambda s, t, a: comments.score_comments(s, t, model_path=a.model, output=a.output),
        "train_comment_classifier": lambda s, t, a: comments.train_comment_classifier(s, t, model_path=a.output),
        "enrich_listings": lambda s, t, a: enrich.enrich_listings(s, t, output=a.output),
        "publish_restaurant_messages": lambda s, t, a: enrich.publish_restaurant_messages(
            s, t, topic_folder=a.output, **topic(a)),
        "crawl_search_pages": lambda s, t, a: pages.crawl_search_pages(s, t, output=a.output),
        "copy_index_with_constant": lambda s, t, a: feed.copy_index_with_constant(s, t, target=store(a)),
        "encode_index_messages": lambda s, t, a: feed.encode_index_messages(s, t, topic=a.output, **topic(a)),
        "load_documents": lambda s, t, a: documents.load_documents(s, a.lines, a.output),
        "ingest_and_score_feed": lambda s, t, a: streams.ingest_and_score_feed(
            s, t, model_path=a.model, root=a.output, trigger=_trigger(a)),
        "build_review_table": lambda s, t, a: pages.build_review_table(s, t, model_path=a.model, output=a.output),
        "crawl_enrich_publish": lambda s, t, a: enrich.crawl_enrich_publish(
            s, t, output=a.output, topic_folder=a.output and f"{a.output}/topic"),
        "backfill_index_from_topic": lambda s, t, a: feed.backfill_index_from_topic(s, t, added=a.output),
        "enrich_listings_stream": lambda s, t, a: enrichment.enrich_listings_stream(s, t, root=a.output, trigger=_trigger(a)),
        "stream_score_new_reviews": lambda s, t, a: reviews.stream_score_new_reviews(
            s, t, model_path=a.model, root=a.output, trigger=_trigger(a)),
        "ingest_broker_topic": lambda s, t, a: broker.ingest_broker_topic(s, t, root=a.output, trigger=_trigger(a)),
        "arrivals_per_10s": lambda s, t, a: streams.arrivals_per_10s(s, t, root=a.output, trigger=_trigger(a)),
        "stream_city_insights": lambda s, t, a: streams.stream_city_insights(s, t, root=a.output, trigger=_trigger(a)),
        "index_stream_city_insights": lambda s, t, a: streams.index_stream_city_insights(
            s, t, root=a.output, trigger=_trigger(a)),
    }


def _pairs(options: list[str]) -> dict[str, str]:
    return dict(option.split("=", 1) for option in options)


def _trigger(args) -> dict | None:
    return {"processingTime": args.trigger} if args.trigger else None


def parse_sources(specs: list[str], options: list[str]) -> dict[str, tuple[str, str, dict[str, str]]]:
    sources: dict[str, tuple[str, str, dict[str, str]]] = {}
    for spec in specs:
        name, rest = spec.split("=", 1)
        fmt, location = rest.split(":", 1)
        sources[name] = (fmt, location, {})
    for opt in options:
        target, value = opt.split("=", 1)
        name, key = target.split(".", 1)
        sources[name][2][key] = value
    return sources


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="foodlens.plans.submit", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", choices=sorted(_jobs()))
    parser.add_argument("--tables", required=True)
    parser.add_argument("--source", action="append", default=[])
    parser.add_argument("--option", action="append", default=[])
    parser.add_argument("--output")
    parser.add_argument("--output-format", default="parquet")
    parser.add_argument("--output-option", action="append", default=[])
    parser.add_argument("--lines")
    parser.add_argument("--listings")
    parser.add_argument("--model")
    parser.add_argument("--trigger")
    args = parser.parse_args(argv)
    if args.job in SCORING and not args.model:
        parser.error(f"{args.job} needs --model")
    if args.job == "load_documents" and not (args.lines and args.output):
        parser.error("load_documents needs --lines and --output")
    spark = SparkSession.builder.appName(f"foodlens-{args.job}").config("spark.ui.enabled", "false").getOrCreate()
    tables = Tables(spark, args.tables, parse_sources(args.source, args.option), args.listings)
    result = _jobs()[args.job](spark, tables, args)
    print(json.dumps({"job": args.job, "columns": result.columns}), flush=True)
    if args.trigger:
        spark.streams.awaitAnyTermination()


if __name__ == "__main__":
    main()
