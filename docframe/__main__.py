"""Run a named job from the command line.

    python -m docframe list
    python -m docframe run sales_summary /data/sales --show 20
    python -m docframe run merge_doc_changes /data/sales --out /data/out/merged

``--master`` sets the Spark master (default: the environment's, e.g. from
spark-submit); ``--checkpoint`` sets ``spark.checkpoint.dir`` for jobs that
write intermediate or result collections.
"""

from __future__ import annotations

import argparse
import sys

from docframe.plans.catalog import jobs
from docframe.session import get_session


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m docframe")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the named jobs")
    run = sub.add_parser("run", help="run one job over a folder of tables")
    run.add_argument("job")
    run.add_argument("tables_dir")
    run.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")
    run.add_argument("--out", help="write the result as Parquet to this new folder")
    run.add_argument("--master")
    run.add_argument("--checkpoint")
    args = parser.parse_args(argv)

    catalog = jobs()
    if args.command == "list":
        for name, fn in sorted(catalog.items()):
            print(f"{name:32s} {(fn.__doc__ or '').strip().splitlines()[0]}")
        return 0
    if args.job not in catalog:
        print(f"unknown job {args.job!r}; see 'python -m docframe list'", file=sys.stderr)
        return 2
    conf = {"spark.checkpoint.dir": args.checkpoint} if args.checkpoint else {}
    spark = get_session(args.master, conf=conf)
    result = catalog[args.job](spark, args.tables_dir)
    if args.out:
        result.write.parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
