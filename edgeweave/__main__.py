"""Run one query over a tables folder: ``python -m edgeweave NAME TABLES_DIR``."""

from __future__ import annotations

import argparse
import importlib

from edgeweave.session import build_session

QUERY_MODULES = ["counts", "lines", "motifs", "ranking", "traversal", "clustering", "jobs",
                 "incremental", "streams", "approx", "groups", "accounts"]


def find_query(name: str):
    for module in QUERY_MODULES:
        mod = importlib.import_module(f"edgeweave.queries.{module}")
        fn = getattr(mod, name, None)
        if callable(fn) and not name.startswith("_"):
            return fn
    raise SystemExit(f"unknown query: {name}")


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument("query")
    parser.add_argument("tables_dir")
    parser.add_argument("--out", help="write the result as Parquet to this folder")
    parser.add_argument("--show", type=int, default=20, help="rows to print without --out")
    args = parser.parse_args()
    spark = build_session()
    df = find_query(args.query)(spark, args.tables_dir)
    if args.out:
        df.write.mode("overwrite").parquet(args.out)
    else:
        df.show(args.show, truncate=False)
    spark.stop()


if __name__ == "__main__":
    main()
