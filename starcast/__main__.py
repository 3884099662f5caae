"""The command line: score pairs from raw files, or run any job on a folder of tables."""

import argparse
import importlib
import inspect
import pkgutil
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from starcast import plans
from starcast.functions.errors import ERROR_BUCKETS
from starcast.operators.boosting import BoostingSettings
from starcast.operators.item_cf import CoRaters
from starcast.plans.hybrid import FileOptions, HybridSettings, predict_from_files
from starcast.session import build_session
from starcast.sources.delivery import FEED_PATTERNS
from starcast.sources.quarantine import BrokenDelivery
from starcast.storage import publish_table


def find_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Discover the public functions in ``starcast.plans`` that have a ``data_dir`` parameter."""
    jobs = {}
    for module_info in pkgutil.iter_modules(
        plans.__path__, prefix=f"{plans.__name__}."
    ):
        if "._" in module_info.name:
            continue
        for name, job in vars(importlib.import_module(module_info.name)).items():
            is_module_function = (
                inspect.isfunction(job) and job.__module__ == module_info.name
            )
            if (
                is_module_function
                and name[0] != "_"
                and "data_dir" in inspect.signature(job).parameters
            ):
                jobs[name] = job
    return jobs


def predict(options: argparse.Namespace) -> None:
    boosting_settings = BoostingSettings(
        options.learning_rate,
        options.trees,
        options.depth,
        min_leaf_rows=options.min_leaf_rows,
        min_gain=options.min_gain,
    )
    settings = HybridSettings(
        boosting_settings, CoRaters(options.co_raters), options.model_weight
    )
    feed_paths = {
        feed: path for feed in FEED_PATTERNS if (path := getattr(options, feed))
    }
    file_options = FileOptions(feed_paths, options.strict, options.keep_order)
    paths = options.input_folder, options.pairs, options.output, options.work_dir
    try:
        result = predict_from_files(build_session(), *paths, settings, file_options)
    except BrokenDelivery as exc:
        raise SystemExit(f"Nothing was predicted: {exc}") from None
    print(f"Predictions written to {options.output}")
    for feed, count in result.rejected.items():
        print(f"rejected_{feed}_lines: {count}")
    if result.report is None:
        print("No pair has true stars, so there is nothing to evaluate.")
        return
    for name in ("evaluated_rows", "rmse", *ERROR_BUCKETS):
        print(f"{name}: {result.report[name]}")


def list_jobs(_: argparse.Namespace) -> None:
    for name, job in find_jobs().items():
        print(f"{name}: {job.__doc__.splitlines()[0]}")


def run_job(options: argparse.Namespace) -> None:
    job = find_jobs()[options.job]
    dir_options = {"output_dir": options.output_dir, "model_dir": options.model_dir}
    job_kwargs = {name: path for name, path in dir_options.items() if path}
    if unsupported := job_kwargs.keys() - inspect.signature(job).parameters.keys():
        raise SystemExit(f"{options.job} takes no {', '.join(unsupported)}")
    result = job(build_session(), options.data_dir, **job_kwargs)
    if options.result:
        publish_table(result, options.result)
    else:
        result.show(50, truncate=False)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="starcast", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    def add_command(
        name: str, action: Callable[[argparse.Namespace], None], help_text: str
    ):
        subparser = subparsers.add_parser(name, help=help_text, description=help_text)
        subparser.set_defaults(action=action)
        return subparser.add_argument

    defaults = HybridSettings()
    add = add_command(
        "predict", predict, "score pairs from raw files, write them as CSV and evaluate"
    )
    add("input_folder", help=f"folder with {', '.join(FEED_PATTERNS.values())}")
    add("pairs", help="headed CSV of user, business and, if known, the true stars")
    add("output", help="folder for the predictions")
    for feed, pattern in FEED_PATTERNS.items():
        add(
            f"--{feed}",
            metavar="PATH",
            help=f"a path or glob to read in place of {pattern}",
        )
    add("--strict", action="store_true", help="stop if any line is rejected")
    add(
        "--keep-order",
        action="store_true",
        help="write the lines in the order of the pairs",
    )
    add("--work-dir", help="keep the loaded feeds and the model here, and resume them")
    add("--learning-rate", type=float, default=defaults.trees.learning_rate)
    add("--trees", type=int, default=defaults.trees.tree_count)
    add("--depth", type=int, default=defaults.trees.max_depth)
    add("--min-leaf-rows", type=int, default=defaults.trees.min_leaf_rows)
    add(
        "--min-gain",
        type=float,
        default=defaults.trees.min_gain,
        help="least gain of a split",
    )
    add(
        "--model-weight",
        type=float,
        default=defaults.model_weight,
        help="the trees' share",
    )
    add(
        "--co-raters",
        choices=[scope.value for scope in CoRaters],
        default=defaults.co_raters.value,
    )

    add_command(
        "jobs", list_jobs, "list the jobs that run on a folder of Parquet tables"
    )

    add = add_command("run", run_job, "run one of those jobs")
    add("job", choices=find_jobs(), metavar="job")
    add("data_dir", help="folder of the input tables")
    add(
        "--result",
        help="write the result here as Parquet, in place of showing its first rows",
    )
    add(
        "--output-dir",
        help="where a job that stores tables, models or checkpoints keeps them",
    )
    add("--model-dir", help="a saved tree model to use in place of fitting one")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    options = build_parser().parse_args(argv)
    options.action(options)


if __name__ == "__main__":
    main()
