"""Run one job on a folder of tables: ``python -m cellweights JOB DATA_DIR [--out PATH]``.

The job's result is shown (``--show``) or written as Parquet to a new location
(``--out``).  Spark settings come from the usual places (``spark-submit`` options,
``spark-defaults.conf``); ``--master`` is a convenience for local runs.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import DataFrame

from cellweights.plans import embeddings, labels, landed, pairs, text_files, trials, vectors
from cellweights.session import build_session
from cellweights.sources.parquet import write_new_parquet

MODULES = (pairs, landed, text_files, trials, vectors, embeddings, labels)


def jobs() -> dict:
    """Every ``job(spark, data_dir)`` of the plan modules, by name."""
    found = {}
    for module in MODULES:
        for name in getattr(module, "__all__", None) or dir(module):
            fn = getattr(module, name)
            if not callable(fn) or name.startswith("_") or getattr(fn, "__module__", "") != module.__name__:
                continue
            code = fn.__code__
            required = code.co_argcount - len(fn.__defaults__ or ())
            params = list(code.co_varnames[: code.co_argcount])
            returns = fn.__annotations__.get("return")
            if params[:2] == ["spark", "data_dir"] and required == 2 and returns in ("DataFrame", DataFrame):
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    available = jobs()
    parser = argparse.ArgumentParser(prog="cellweights", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=sorted(available))
    parser.add_argument("data_dir", help="folder holding <table>.parquet, or the text files of a text job")
    parser.add_argument("--out", help="write the result as Parquet to this new location")
    parser.add_argument("--show", type=int, default=20, help="rows to show when not writing")
    parser.add_argument("--master", help="Spark master, e.g. local[8]")
    args = parser.parse_args(argv)
    spark = build_session(f"cellweights {args.job}", args.master)
    result = available[args.job](spark, args.data_dir)
    if args.out:
        write_new_parquet(result, args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
