"""Command line: ``python -m tallyframe JOB FOLDER [--show N]``, or
``python -m tallyframe run_all CORPUS EDGES CELLS OUT`` for text folders.

Runs one job over the tables in FOLDER (``text_lines.parquet``,
``edge_lines.parquet``, ``follows.parquet``, ``cell_lines.parquet``,
``saved_outputs.parquet``) and prints the first rows of its result. Outputs
are written below the session's ``spark.checkpoint.dir``; those of ``run_all``
go to the folder OUT.
"""

from __future__ import annotations

import argparse
import sys

from tallyframe.plans import corpus, feed, graph, matrix, nightly

MODULES = (corpus, graph, feed, matrix)


def jobs() -> dict:
    out = {}
    for module in MODULES:
        for name in dir(module):
            fn = getattr(module, name)
            if callable(fn) and getattr(fn, "__module__", "") == module.__name__ and not name.startswith("_"):
                code = getattr(fn, "__code__", None)
                if code is not None and code.co_varnames[: code.co_argcount - len(fn.__defaults__ or ())] == ("spark", "folder"):
                    out[name] = fn
    return out


def main(argv: list[str] | None = None) -> int:
    known = jobs() | {"run_all": nightly.run_all}
    parser = argparse.ArgumentParser(prog="python -m tallyframe")
    parser.add_argument("job", choices=sorted(known))
    parser.add_argument("folders", nargs="+")
    parser.add_argument("--show", type=int, default=20)
    args = parser.parse_args(argv)
    if len(args.folders) != (4 if args.job == "run_all" else 1):
        parser.error("run_all takes CORPUS EDGES CELLS OUT, other jobs take one folder")

    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"tallyframe-{args.job}").getOrCreate()
    result = known[args.job](spark, *args.folders)
    result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
