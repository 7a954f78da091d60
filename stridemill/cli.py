"""Command-line interface to run an analysis, score requests with its results, or run a predefined query."""

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame

from stridemill.errors import DataQualityError, IncompleteModelError
from stridemill.operators.segments import with_headline
from stridemill.plans.analysis import run_analysis
from stridemill.plans.deployment import deploy
from stridemill.plans.study import SAMPLED_SETTINGS, Settings, Study
from stridemill.queries import (
    anomalies,
    archive,
    detectors,
    exploration,
    fitting,
    intake,
    live,
    preparation,
    segments,
    serving,
    studies,
    tracking,
)
from stridemill.session import build_session
from stridemill.sources.releases import release_folder
from stridemill.sources.results import load_serving_model
from stridemill.sources.tables import stream_table
from stridemill.sources.uploads import read_upload_files
from stridemill.streaming.requests import predict

_QUERY_MODULES = (
    intake,
    exploration,
    preparation,
    fitting,
    segments,
    tracking,
    detectors,
    anomalies,
    serving,
    archive,
    studies,
    live,
)
QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: query_fn
    for module in _QUERY_MODULES
    for name, query_fn in vars(module).items()
    if inspect.isfunction(query_fn)
    and query_fn.__module__ == module.__name__
    and not name.startswith("_")
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("stridemill").setLevel(logging.INFO)
    try:
        arguments.run(arguments)
    except (DataQualityError, IncompleteModelError) as error:
        print(f"stridemill: {error}", file=sys.stderr)
        return 1
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="stridemill", description="Analyse motion-sensor readings on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    analyze_parser = subparsers.add_parser(
        "analyze", help="run the whole analysis on CSV files"
    )
    analyze_parser.add_argument(
        "csv", help="a CSV file, or a folder or pattern of files"
    )
    analyze_parser.add_argument(
        "output", help="folder for tables, reports, models and results"
    )
    analyze_parser.add_argument(
        "--own-headers",
        action="store_true",
        help="read each (small) file by its own header",
    )
    analyze_parser.add_argument(
        "--sampled",
        action="store_true",
        help="fit on samples and choose k by silhouette",
    )
    analyze_parser.add_argument(
        "--resume",
        action="store_true",
        help="keep the stages that an earlier run finished",
    )
    analyze_parser.add_argument(
        "--minimum-rows",
        type=int,
        help="fail unless more complete readings than this remain",
    )
    analyze_parser.add_argument(
        "--k",
        type=int,
        nargs=2,
        metavar=("FROM", "TO"),
        help="the cluster counts to compare",
    )
    analyze_parser.set_defaults(run=_analyze)

    deploy_parser = subparsers.add_parser(
        "deploy", help="write a finished analysis's models as the model_* tables"
    )
    deploy_parser.add_argument("study", help="the output folder of the analysis")
    deploy_parser.add_argument(
        "data_dir", help="folder whose model tables are overwritten"
    )
    deploy_parser.set_defaults(run=_deploy)

    predict_parser = subparsers.add_parser(
        "predict", help="score arriving requests with a published model"
    )
    predict_parser.add_argument("export", help="the export folder of an analysis")
    predict_parser.add_argument(
        "data_dir", help="folder that holds score_requests.parquet"
    )
    predict_parser.add_argument(
        "output", help="folder for predictions, rejections and the stream's checkpoint"
    )
    predict_parser.add_argument(
        "--release",
        type=int,
        default=Settings.release_id,
        help="the exported release to score with",
    )
    predict_parser.add_argument(
        "--follow",
        action="store_true",
        help="keep running instead of stopping once caught up",
    )
    predict_parser.set_defaults(run=_predict)

    query_parser = subparsers.add_parser(
        "query", help="run a ready-made query on a data folder"
    )
    query_parser.add_argument("name", choices=QUERIES, metavar="NAME")
    query_parser.add_argument("data_dir")
    query_parser.add_argument(
        "--save",
        metavar="PATH",
        help="write the result to a new Parquet table instead of showing it",
    )
    query_parser.set_defaults(run=_query)

    subparsers.add_parser("list", help="list the ready-made queries").set_defaults(
        run=_list
    )
    return parser


def _analyze(arguments: argparse.Namespace) -> None:
    settings = SAMPLED_SETTINGS if arguments.sampled else Settings()
    if arguments.minimum_rows is not None:
        settings = replace(settings, minimum_rows=arguments.minimum_rows)
    if arguments.k:
        min_k, max_k = arguments.k
        settings = replace(
            settings, sweep=replace(settings.sweep, ks=tuple(range(min_k, max_k + 1)))
        )
    spark = build_session()
    study = Study(spark, arguments.output, settings)
    source = (
        read_upload_files(spark, arguments.csv)
        if arguments.own_headers
        else arguments.csv
    )
    run_analysis(study, source, arguments.resume)
    with_headline(study.report("clusters")).select(
        "cluster_id", "n", "pct", "top_activity"
    ).sort("cluster_id").show()
    study.report("anomaly_summary").show()


def _deploy(arguments: argparse.Namespace) -> None:
    deploy(Study(build_session(), arguments.study), arguments.data_dir)


def _predict(arguments: argparse.Namespace) -> None:
    spark = build_session()
    model = load_serving_model(
        spark, release_folder(spark, arguments.export, arguments.release)
    )
    job = predict(
        stream_table(spark, arguments.data_dir, "score_requests"),
        model,
        arguments.output,
    )
    if arguments.follow:
        job.start().awaitTermination()
    else:
        print(
            f"{job.catch_up().count():,} predictions, {job.read('rejected').count():,} rejected requests"
        )


def _query(arguments: argparse.Namespace) -> None:
    result_df = QUERIES[arguments.name](build_session(), arguments.data_dir)
    if arguments.save:
        result_df.write.parquet(arguments.save)
    else:
        result_df.show()


def _list(_: argparse.Namespace) -> None:
    for name, query_fn in QUERIES.items():
        print(f"{name:28}{inspect.getdoc(query_fn).splitlines()[0]}")
