"""Command line: ``python -m tagset training-set ...`` and ``python -m tagset evaluate ...``."""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from tagset.operators.metrics import metrics_with_labels
from tagset.operators.predictions import score_documents
from tagset.plans import catalogue, evaluation, exports
from tagset.sources.documents import read_evaluations
from tagset.sources.files import read_image_files
from tagset.sources.tables import SCHEMAS, read_table
from tagset.sources.tsv import read_tsv_schema


def _catalogue_table(spark: SparkSession, args: argparse.Namespace, name: str) -> DataFrame:
    if args.format == "tsv":
        return read_tsv_schema(spark, f"{args.data.rstrip('/')}/{name}.tsv", SCHEMAS[name])
    return read_table(spark, args.data, name)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="tagset")
    sub = parser.add_subparsers(dest="command", required=True)
    ts = sub.add_parser("training-set", help="write tag counts, vocabulary, label map and manifest")
    ts.add_argument("--data", required=True, help="folder with image_meta and keyword_top_images")
    ts.add_argument("--format", choices=["parquet", "tsv"], default="parquet",
                    help="tsv: tab-separated files without a header")
    ts.add_argument("--out", required=True, help="folder for the outputs")
    ts.add_argument("--images", help="folder of image files; also writes training records")
    ts.add_argument("--shards", type=int, help="number of training-record files")
    ts.add_argument("--threshold", type=int, default=catalogue.THRESHOLD)
    ts.add_argument("--url-prefix", default=catalogue.URL_PREFIX)
    ev = sub.add_parser("evaluate", help="metrics of one checkpoint, or of all with --all")
    ev.add_argument("--data", help="folder with evaluations; leave out for a connector")
    ev.add_argument("--format", default="parquet", help="parquet, json or the name of a connector")
    ev.add_argument("--option", action="append", default=[], metavar="NAME=VALUE",
                    help="setting of the source; may be repeated")
    ev.add_argument("--run")
    ev.add_argument("--step", type=int)
    ev.add_argument("--k", type=int, default=evaluation.K)
    ev.add_argument("--exclude", type=int, nargs="*", default=[])
    ev.add_argument("--all", action="store_true", help="every checkpoint")
    ev.add_argument("--labels", action="store_true", help="with --all: also label by label")
    ev.add_argument("--out", help="write the metrics to this folder as Parquet")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName("tagset").getOrCreate()
    if args.command == "training-set":
        out = args.out.rstrip("/")
        manifest = catalogue.run_training_set_job(
            spark,
            _catalogue_table(spark, args, "image_meta"),
            _catalogue_table(spark, args, "keyword_top_images"),
            f"{out}/tag_counts", f"{out}/vocabulary", f"{out}/label_map", f"{out}/manifest",
            url_prefix=args.url_prefix, threshold=args.threshold,
        )
        print(f"manifest rows: {manifest.count()}")
        if args.images:
            records = exports.training_records(manifest, read_image_files(spark, args.images))
            exports.replace_tfrecords(records, f"{out}/records", args.shards)
    else:
        path = f"{args.data.rstrip('/')}/evaluations.{args.format}" if args.data else None
        options = dict(option.split("=", 1) for option in args.option)
        docs = read_evaluations(spark, path, args.format, **options)
        if args.all and args.labels:
            metrics = metrics_with_labels(score_documents(docs, args.k, args.exclude))
        elif args.all:
            metrics = evaluation.metrics_by_checkpoint_of(docs, args.k, args.exclude)
        elif args.run is None or args.step is None:
            parser.error("--run and --step are required without --all")
        else:
            metrics = evaluation.evaluate_checkpoint(docs, args.run, args.step, args.k, args.exclude)
        if args.out:
            metrics.write.mode("overwrite").parquet(args.out)
        else:
            metrics = metrics.orderBy(*metrics.columns[:3]).cache()
            metrics.show(metrics.count(), False)


if __name__ == "__main__":
    main()
