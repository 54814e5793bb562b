"""Run a training-data query on a folder of Parquet tables, and store its result as Parquet."""

import argparse
import inspect
import sys
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

from starsift.llm import queries
from starsift.sources import filesystem

QUERIES = {
    name: query
    for name, query in inspect.getmembers(queries, inspect.isfunction)
    if query.__module__ == queries.__name__ and not name.startswith("_")
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m starsift.llm", description=__doc__)
    parser.add_argument("query", choices=QUERIES)
    parser.add_argument("input", help="folder of tables to read")
    parser.add_argument("output", help="where to write")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"starsift {args.query}").getOrCreate()
    try:
        filesystem.require_absent(spark, args.output)
        QUERIES[args.query](spark, args.input).write.parquet(args.output)
    except (AnalysisException, FileExistsError, FileNotFoundError, ValueError) as error:
        sys.exit(f"starsift: {error}")


if __name__ == "__main__":
    main()
