"""CLI with one subcommand per corpus job. Paths are positional; other parameters are options.

python -m kithstar.llm deduplicate crawl/documents crawl/distinct --radius 3
"""

import argparse
import inspect
import json
from collections.abc import Sequence

from kithstar.llm.jobs import JOBS
from kithstar.session import build_session

_ARGPARSE_KWARGS_BY_TYPE = {
    bool: {"action": "store_true"},
    int: {"type": int},
    float: {"type": float},
    dict | None: {"type": json.loads, "metavar": "JSON"},
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command line and run the selected job."""
    parser = argparse.ArgumentParser(
        "python -m kithstar.llm", description="Prepare training data."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for job in JOBS:
        name = job.__name__.replace("_", "-")
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            _add_parameter(subparser, parameter)
    options = vars(parser.parse_args(argv))
    job = options.pop("job")
    job(build_session(), **options)


def _add_parameter(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    if parameter.default is parameter.empty:
        parser.add_argument(parameter.name)
        return
    parser.add_argument(
        f"--{parameter.name.replace('_', '-')}",
        default=parameter.default,
        help="default: %(default)s",
        **_ARGPARSE_KWARGS_BY_TYPE.get(parameter.annotation, {}),
    )


if __name__ == "__main__":
    main()
