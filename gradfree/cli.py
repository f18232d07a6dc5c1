"""Command-line interface: ``python -m gradfree train | evaluate | score | run | jobs``."""

from __future__ import annotations

import argparse
import ast
import importlib
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.sql import DataFrame

from gradfree import plans
from gradfree.plans.lifecycle import SAMPLE_TABLES, evaluate_model
from gradfree.plans.scoring import score_images
from gradfree.plans.training import check_image_settings, train_from_image_files
from gradfree.session import build_session
from gradfree.settings import Settings, parse_settings
from gradfree.sources.store import Store

MAX_DISPLAY_ROWS = 60


def main(argv: Sequence[str] | None = None) -> None:
    """Run a subcommand. Invalid arguments or settings cause an exit before Spark starts."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("gradfree").setLevel(logging.INFO)
    options.command(options)


def available_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the jobs defined in :mod:`gradfree.plans`, keyed by name."""
    jobs = {}
    for module_info in pkgutil.iter_modules(plans.__path__):
        if module_info.ispkg or module_info.name == "inputs":
            continue
        module = importlib.import_module(f"{plans.__name__}.{module_info.name}")
        for name, function in inspect.getmembers(module, inspect.isfunction):
            has_job_signature = list(inspect.signature(function).parameters)[:2] == [
                "spark",
                "data_dir",
            ]
            if (
                has_job_signature
                and function.__module__ == module.__name__
                and name[0] != "_"
            ):
                jobs[name] = function
    return jobs


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "gradfree", description="Gradient-free networks on Spark"
    )
    subparsers = parser.add_subparsers(required=True)

    train = subparsers.add_parser(
        "train", help="train a digit classifier from IDX files"
    )
    train.add_argument(
        "--input", required=True, help="drop folder, or folder with image_files"
    )
    train.add_argument(
        "--output", required=True, help="folder for images, history and weights"
    )
    train.add_argument(
        "--settings", required=True, type=_settings_file, help="key = value file"
    )
    train.add_argument(
        "--save-every",
        type=_positive,
        metavar="SWEEPS",
        help="save the whole state this often, and go on from the last save when started again",
    )
    train.set_defaults(command=_train)

    evaluate = subparsers.add_parser(
        "evaluate", help="measure a trained model on labelled samples"
    )
    evaluate.add_argument(
        "--model", required=True, help="output folder of a training job"
    )
    evaluate.add_argument("--input", required=True, help="folder with the table")
    evaluate.add_argument("--table", choices=SAMPLE_TABLES, default="digit_images")
    evaluate.set_defaults(command=_evaluate)

    score = subparsers.add_parser("score", help="score images with a trained model")
    score.add_argument("--model", required=True, help="output folder of a training job")
    score.add_argument("--input", required=True, help="folder with digit_images")
    score.add_argument("--output", required=True, help="folder for the predictions")
    score.set_defaults(command=_score)

    run = subparsers.add_parser("run", help="run any job")
    run.add_argument(
        "job", choices=available_jobs(), metavar="job", help="see the jobs command"
    )
    run.add_argument("--input", required=True, help="folder with the input tables")
    run.add_argument("--output", required=True, help="folder for the job's tables")
    run.add_argument(
        "--set",
        action="append",
        default=[],
        type=_job_argument,
        metavar="NAME=VALUE",
        help="a further argument of the job, such as network=compact or seeds=[1,2,3]",
    )
    run.set_defaults(command=_run)

    subparsers.add_parser("jobs", help="list the jobs").set_defaults(command=_list_jobs)
    return parser


def _settings_file(path: str) -> tuple[Settings, int | None]:
    try:
        settings, partitions = parse_settings(Path(path).read_text())
        check_image_settings(settings)
    except (OSError, ValueError) as error:
        raise argparse.ArgumentTypeError(str(error)) from error
    return settings, partitions


def _positive(text: str) -> int:
    if int(text) < 1:
        raise argparse.ArgumentTypeError("must be at least 1")
    return int(text)


def _job_argument(text: str) -> tuple[str, object]:
    name, value = text.split("=", 1)
    try:
        return name, ast.literal_eval(value)
    except (ValueError, SyntaxError):
        return name, value


def _train(options: argparse.Namespace) -> None:
    settings, _ = options.settings
    if (settings.activation, settings.hidden_rule) == ("sigmoid", "candidates"):
        logging.getLogger("gradfree").warning(
            "a sigmoid network hardly learns with the default hidden rule; "
            "try hidden_rule = newton, beta = 1, gamma = 10 and multiplier_start = 0"
        )
    spark = build_session("gradfree train")
    history_df = train_from_image_files(
        spark,
        options.input,
        options.output,
        *options.settings,
        save_every=options.save_every,
    )
    history_df.orderBy("epoch", "split").show(MAX_DISPLAY_ROWS)


def _evaluate(options: argparse.Namespace) -> None:
    spark = build_session("gradfree evaluate")
    evaluate_model(spark, options.model, options.input, options.table).orderBy(
        "split"
    ).show()


def _score(options: argparse.Namespace) -> None:
    spark = build_session("gradfree score")
    score_images(spark, options.input, options.output, model_dir=options.model).show(
        MAX_DISPLAY_ROWS
    )


def _run(options: argparse.Namespace) -> None:
    job = available_jobs()[options.job]
    job_kwargs = dict(options.set)
    accepted_params = list(inspect.signature(job).parameters)[2:]
    if unknown_params := sorted(job_kwargs.keys() - accepted_params):
        raise SystemExit(f"{options.job} takes no argument {', '.join(unknown_params)}")
    spark = build_session(f"gradfree {options.job}")
    if "output_dir" in accepted_params:
        result_df = job(
            spark, options.input, **job_kwargs | {"output_dir": options.output}
        )
    else:
        result_df = job(spark, options.input, **job_kwargs)
        result_df = Store(spark, options.output).publish(options.job, result_df)
    result_df.show(MAX_DISPLAY_ROWS)


def _list_jobs(options: argparse.Namespace) -> None:
    jobs = sorted(available_jobs().items())
    lines = (f"{name:30}{inspect.getdoc(job).splitlines()[0]}\n" for name, job in jobs)
    print("".join(lines), end="")
