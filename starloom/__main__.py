"""Command line: run a warehouse load or an audit with the current Spark settings.

    python -m starloom load-warehouse --sources /shared/raw --warehouse /shared/dw
    python -m starloom load-dimensions --group 4 --sources ... --warehouse ...
    python -m starloom load-facts --sources ... --warehouse ...
    python -m starloom audit --sources ... --warehouse ...

Sources are ``{sources}/{collection}.{format}``; pass ``--suffix ''`` for plain
folders. ``--jdbc-url`` makes the warehouse a set of database tables instead.
The Spark session comes from the environment (``spark-submit`` settings);
``spark.checkpoint.dir`` must name a folder shared by all executors.
"""

from __future__ import annotations

import argparse
from dataclasses import replace

from pyspark.sql import SparkSession

from starloom.plans import hospital
from starloom.plans.loads import load_dimensions, load_facts, load_warehouse, report
from starloom.plans.model_file import load_model
from starloom.plans.reports import dangling_ids, lookup_misses
from starloom.sources.documents import SourceCatalog
from starloom.sources.warehouse import Warehouse


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="starloom", description="Load documents into a star-schema warehouse.")
    p.add_argument("command", choices=["load-warehouse", "load-dimensions", "load-facts", "load-model", "audit"])
    p.add_argument("--sources", required=True, help="folder holding the source collections; for load-model the JSON file")
    p.add_argument("--format", default="parquet", help="Spark data source format of the collections")
    p.add_argument("--suffix", default=None, help="file suffix of a collection (default: the format)")
    p.add_argument("--warehouse", help="warehouse folder (Parquet tables)")
    p.add_argument("--jdbc-url", help="warehouse database URL (tables over JDBC)")
    p.add_argument("--jdbc-user")
    p.add_argument("--jdbc-password")
    p.add_argument("--group", type=int, choices=sorted(hospital.DIMENSION_GROUPS), help="dimension group to load")
    return p


def _warehouse(args: argparse.Namespace) -> Warehouse:
    if args.jdbc_url:
        opts = {k: v for k, v in (("user", args.jdbc_user), ("password", args.jdbc_password)) if v}
        return Warehouse(args.jdbc_url, kind="jdbc", options=opts)
    if not args.warehouse:
        raise SystemExit("--warehouse or --jdbc-url is required")
    return Warehouse(args.warehouse, schemas=dict(hospital.TABLE_SCHEMAS))


def main(argv: list[str] | None = None) -> None:
    args = _parser().parse_args(argv)
    spark = SparkSession.builder.appName(f"starloom {args.command}").getOrCreate()
    wh = _warehouse(args)
    if args.command == "load-model":
        wh = replace(wh, schemas={})
        report(spark, load_model(spark, args.sources, wh)).show(100, truncate=False)
        return
    sources = SourceCatalog(args.sources, fmt=args.format, suffix=args.suffix)
    if args.command == "load-warehouse":
        out = load_warehouse(spark, sources, wh)
    elif args.command == "load-dimensions":
        names = hospital.DIMENSION_GROUPS[args.group] if args.group else list(hospital.DIMENSIONS)
        out = report(spark, load_dimensions(spark, sources, wh, names))
    elif args.command == "load-facts":
        out = report(spark, load_facts(spark, sources, wh))
    else:
        dangling_ids(spark, wh).show(100, truncate=False)
        out = lookup_misses(spark, sources, wh)
    out.show(100, truncate=False)


if __name__ == "__main__":
    main()
