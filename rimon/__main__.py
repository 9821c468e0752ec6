"""Command line: run the monitoring refresh, or one report, over a table folder.

    python -m rimon refresh DATA_DIR OUT_DIR [--as-of YYYY-MM-DD] [--warehouse DB]
    python -m rimon report NAME DATA_DIR OUT_DIR
    python -m rimon list

On a cluster, zip the package and pass it with ``spark-submit --py-files``.

A report is written as a new Parquet version below ``OUT_DIR/NAME`` (see
:func:`rimon.sources.sinks.materialize`); nothing already there is removed.
Shuffle sizes follow the input (:func:`rimon.session.scale_conf`) unless the
session already sets them.
"""

from __future__ import annotations

import argparse
import datetime as dt
import inspect
import os
import sys
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from rimon.plans import dashboard, endpoints, history, lake, monitoring, publications, registry, taxonomy, warehouse

MODULES = (registry, history, endpoints, warehouse, dashboard, publications, taxonomy, lake, monitoring)


def reports() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Every job of the form ``(spark, data_dir) -> DataFrame``, by name."""
    found = {}
    for module in MODULES:
        for name in dir(module):
            fn = getattr(module, name)
            if (callable(fn) and not name.startswith("_") and getattr(fn, "__module__", "") == module.__name__
                    and fn.__code__.co_varnames[:2] == ("spark", "data_dir")):
                found[name] = fn
    return found


def _session(data_dir: str) -> SparkSession:
    from rimon.session import build_session, input_bytes, scale_conf
    spark = build_session("rimon")
    key = "spark.sql.shuffle.partitions"
    # Respect a value set at submit time or on the session; size from the input only when unset.
    if not spark.sparkContext.getConf().contains(key) and spark.conf.get(key) == "200":
        cores = max(1, spark.sparkContext.defaultParallelism)
        for key, value in scale_conf(input_bytes(spark, data_dir), cores).items():
            spark.conf.set(key, value)
    return spark


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="rimon", description=__doc__.split("\n")[0])
    sub = parser.add_subparsers(dest="command", required=True)
    ref = sub.add_parser("refresh", help="run every stage and load the warehouse")
    ref.add_argument("data_dir")
    ref.add_argument("out_dir")
    ref.add_argument("--as-of", type=dt.date.fromisoformat, default=None)
    ref.add_argument("--warehouse", default="reporting", help="database name; empty to skip the load")
    rep = sub.add_parser("report", help="write one report")
    rep.add_argument("name")
    rep.add_argument("data_dir")
    rep.add_argument("out_dir")
    rep.add_argument("--select", action="append", default=[], metavar="FACET=VALUE",
                     help="for dashboard reports: keep only these values; may be repeated")
    rep.add_argument("--as-of", type=dt.date.fromisoformat, metavar="DAY", help="the run date, for reports that depend on it")
    rep.add_argument("--tested-at", type=dt.datetime.fromisoformat, metavar="TIME", help="when endpoints were probed, for their audit")
    sub.add_parser("list", help="list the report names")
    args = parser.parse_args(argv)

    if args.command == "list":
        print("\n".join(sorted(reports())))
        return 0
    spark = _session(args.data_dir)
    if args.command == "refresh":
        from rimon.plans.refresh import refresh
        now = dt.datetime.now(dt.timezone.utc)
        report = refresh(spark, args.data_dir, args.out_dir, args.as_of or now.date(), now,
                         warehouse_db=args.warehouse or None)
        print(report)
        return 0
    jobs = reports()
    if args.name not in jobs:
        parser.error(f"unknown report {args.name!r}; see 'list'")
    options = {"as_of": args.as_of, "tested_at": args.tested_at, "selection": {}}
    for facet, _, value in (choice.partition("=") for choice in args.select):
        options["selection"].setdefault(facet, []).append(value)
    options = {name: value for name, value in options.items() if value}
    unknown = options.keys() - inspect.signature(jobs[args.name]).parameters.keys()
    if unknown:
        parser.error(f"report {args.name!r} takes no {' or '.join(sorted(unknown))}")
    from rimon.sources.sinks import materialize
    df = materialize(spark, lambda: jobs[args.name](spark, args.data_dir, **options), os.path.join(args.out_dir, args.name))
    print(f"{args.name}: {df.count()} rows")
    return 0


if __name__ == "__main__":
    sys.exit(main())
