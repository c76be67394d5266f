"""Run one kandis job from the command line.

    python -m kandis list
    python -m kandis <job> <tables_dir> [--out <folder>] [--show <rows>]

Without ``--out`` the first rows are printed; with it the result is written as
Parquet to that folder, replacing what was there.
"""

from __future__ import annotations

import argparse
import importlib
import pkgutil
from collections.abc import Callable

import kandis.plans
from kandis.session import build_session


def jobs() -> dict[str, Callable]:
    """Every ``run_<name>`` job of :mod:`kandis.plans`, by name."""
    found: dict[str, Callable] = {}
    for info in pkgutil.iter_modules(kandis.plans.__path__):
        module = importlib.import_module(f"kandis.plans.{info.name}")
        for attr in dir(module):
            if attr.startswith("run_"):
                found[attr[4:]] = getattr(module, attr)
    return dict(sorted(found.items()))


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m kandis", description="Run one kandis job.")
    parser.add_argument("job", help="job name, or 'list'")
    parser.add_argument("tables_dir", nargs="?", help="folder holding <table>.parquet datasets")
    parser.add_argument("--out", help="write the result as Parquet to this folder")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    args = parser.parse_args(argv)
    registry = jobs()
    if args.job == "list":
        for name, fn in registry.items():
            doc = (fn.__doc__ or "").strip().splitlines()
            print(f"{name}: {doc[0] if doc else ''}")
        return
    if args.job not in registry or not args.tables_dir:
        parser.error(f"unknown job {args.job!r} or missing tables_dir; try 'list'")
    spark = build_session(f"kandis-{args.job}")
    result = registry[args.job](spark, args.tables_dir)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
