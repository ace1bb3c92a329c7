"""Run one catalog job from the command line and write its result as Parquet.

    python -m motocat extract_images /data/captures --out /data/catalog/page_images
    python -m motocat --list

The job reads the input tables in the given folder.  Without ``--out`` the
row count is printed.  Spark settings come from ``spark-submit`` or the
environment; the work folder is the cluster's ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import argparse
import inspect

from motocat.plans import jobs
from motocat.session import build_session
from motocat.streaming import jobs as stream_jobs


def available_jobs() -> dict:
    found = {}
    for module in (jobs, stream_jobs):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if (fn.__module__ == module.__name__ and not name.startswith("_")
                    and params[:2] == ["spark", "root"]):
                found[name] = fn
    return found


def main(argv=None) -> None:
    registry = available_jobs()
    parser = argparse.ArgumentParser(prog="python -m motocat", description=__doc__.split("\n\n")[0])
    parser.add_argument("job", nargs="?", choices=sorted(registry))
    parser.add_argument("tables", nargs="?", help="folder holding the input Parquet tables")
    parser.add_argument("--out", help="write the result here as Parquet (replacing it)")
    parser.add_argument("--partition-by", nargs="*", default=[], help="partition the written result")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        for name, fn in sorted(registry.items()):
            summary = (inspect.getdoc(fn) or "").split("\n")[0]
            print(f"{name:34s} {summary}")
        return
    if not args.tables:
        parser.error("the folder of input tables is required")
    spark = build_session()
    result = registry[args.job](spark, args.tables)
    if args.out:
        writer = result.write.mode("overwrite")
        if args.partition_by:
            writer = writer.partitionBy(*args.partition_by)
        writer.parquet(args.out)
    else:
        print(result.count())


if __name__ == "__main__":
    main()
