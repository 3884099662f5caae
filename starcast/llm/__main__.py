"""The command line of the corpus operators: run one of them on a folder of tables."""

import argparse
from collections.abc import Sequence

from starcast.llm import jobs
from starcast.session import build_session
from starcast.storage import publish_table

JOBS = {
    job.__name__: job
    for job in (
        jobs.html_main_text,
        jobs.quality_scores,
        jobs.toxicity_scores,
        jobs.secret_spans,
        jobs.line_dedup,
        jobs.identical_documents,
        jobs.near_duplicate_groups,
        jobs.passage_dedup,
        jobs.benchmark_contamination,
        jobs.packed_pieces,
    )
}


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="python -m starcast.llm",
        description=__doc__,
        epilog="jobs:\n"
        + "\n".join(f"  {name}: {job.__doc__}" for name, job in JOBS.items()),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    add = parser.add_argument
    add("job", choices=JOBS, metavar="job", help="one of the jobs below")
    add("data_dir", help="folder of the input tables")
    add(
        "--result",
        help="write the result here as Parquet, in place of showing its first rows",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    options = build_parser().parse_args(argv)
    result = JOBS[options.job](build_session(), options.data_dir)
    if options.result:
        publish_table(result, options.result)
    else:
        result.show(50, truncate=80)


if __name__ == "__main__":
    main()
