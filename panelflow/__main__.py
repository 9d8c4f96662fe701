"""Command line: ``python -m panelflow <command> ...`` (or through spark-submit).

  daily-load BASE TARGET [--run-date YYYY-MM-DD] [--prefix TEXT]
      run the daily incremental load of the dataset at BASE into TARGET; print the report
  run JOB BASE OUT
      run a read-only job (for example build_complete_panel, payload_quarantine) over BASE
      and write its result to OUT as Parquet

Global option ``--master`` (before the command) picks the Spark master; under spark-submit
leave it out.
"""

from __future__ import annotations

import argparse
import datetime as dt
import sys

READ_ONLY_MODULES = ("panelflow.plans.panels", "panelflow.plans.diagnostics",
                     "panelflow.plans.loading")


def _job(name: str):
    """A read-only job by name: a function of (spark, base) whose other parameters have
    defaults."""
    import importlib
    import inspect

    for module_name in READ_ONLY_MODULES:
        fn = getattr(importlib.import_module(module_name), name, None)
        if not inspect.isfunction(fn):
            continue
        params = list(inspect.signature(fn).parameters.values())
        if ([p.name for p in params[:2]] == ["spark", "base"]
                and all(p.default is not inspect.Parameter.empty for p in params[2:])):
            return fn
    raise SystemExit(f"unknown read-only job: {name}")


def main(argv: list[str] | None = None) -> int:
    from panelflow.functions.report import DEFAULT_SUBJECT_PREFIX
    from panelflow.session import build_session

    parser = argparse.ArgumentParser(prog="panelflow")
    sub = parser.add_subparsers(dest="command", required=True)
    load = sub.add_parser("daily-load")
    load.add_argument("base")
    load.add_argument("target")
    load.add_argument("--run-date", type=dt.date.fromisoformat, default=None)
    load.add_argument("--prefix", default=DEFAULT_SUBJECT_PREFIX)
    run = sub.add_parser("run")
    run.add_argument("job")
    run.add_argument("base")
    run.add_argument("out")
    parser.add_argument("--master", default=None,
                        help="Spark master; left to spark-submit when omitted")
    args = parser.parse_args(argv)

    spark = build_session(args.master)
    if args.command == "daily-load":
        from panelflow.plans.loading import daily_incremental_load

        report = daily_incremental_load(spark, args.base, args.target, args.run_date,
                                        args.prefix)
        for row in report.orderBy("panel_id").toLocalIterator():
            print(f"{row.panel_id}\t{row.status}\t{row.n_rows}")
    else:
        _job(args.job)(spark, args.base).write.parquet(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
