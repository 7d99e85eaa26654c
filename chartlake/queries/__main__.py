"""`python -m chartlake.queries` lists the ready-made queries; with a name and a folder it runs one."""

import argparse
import inspect
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from chartlake.queries import analytics, bronze, gold, jobs, quality, raw, silver
from chartlake.session import build_session


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    return {
        name: query
        for module in (jobs, raw, bronze, silver, gold, analytics, quality)
        for name, query in vars(module).items()
        if inspect.isfunction(query)
        and query.__module__ == module.__name__
        and not name.startswith("_")
    }


def main(argv: Sequence[str] | None = None) -> None:
    queries = discover_queries()
    parser = argparse.ArgumentParser(prog="chartlake.queries", description=__doc__)
    parser.add_argument("name", nargs="?", choices=queries, metavar="NAME")
    parser.add_argument(
        "folder", nargs="?", default=".", help="folder with the input tables"
    )
    parser.add_argument(
        "--output",
        help="new folder to write the result to as Parquet, instead of showing it",
    )
    args = parser.parse_args(argv)
    if not args.name:
        print(
            "\n".join(
                f"{name:<29}{query.__doc__.splitlines()[0]}"
                for name, query in queries.items()
            )
        )
        return
    result = queries[args.name](build_session(), args.folder)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show()


if __name__ == "__main__":
    main()
