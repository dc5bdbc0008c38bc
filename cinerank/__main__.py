"""Run one job and write its result as Parquet.

    python -m cinerank JOB TABLES_DIR OUTPUT_DIR [--model MODEL_DIR] [--set name=value ...]

JOB is the name of a function in ``cinerank.plans.reports``, ``models``,
``ingest``, ``datasets``, ``neighbours``, ``history``, ``typed``, ``explanations``,
``genome``, ``approx`` or ``scoring``. Jobs in ``scoring`` need ``--model``, a folder written by an ALS model
save. ``--set`` passes keyword parameters such as ``min_ratings=100`` or ``user_id=42``.
"""

from __future__ import annotations

import argparse
import importlib

from cinerank.session import build_session

MODULES = ["reports", "models", "ingest", "datasets", "neighbours", "history", "typed", "explanations",
           "genome", "approx", "scoring"]


def _value(text: str):
    for cast in (int, float):
        try:
            return cast(text)
        except ValueError:
            pass
    return text


def find_job(name: str):
    for module in MODULES:
        job = getattr(importlib.import_module(f"cinerank.plans.{module}"), name, None)
        if callable(job) and not name.startswith("_"):
            return module, job
    raise SystemExit(f"unknown job {name!r}")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m cinerank", description=__doc__.splitlines()[0])
    parser.add_argument("job")
    parser.add_argument("tables_dir")
    parser.add_argument("output_dir")
    parser.add_argument("--model", help="folder of a saved ALS model, for scoring jobs")
    parser.add_argument("--set", action="append", default=[], metavar="NAME=VALUE")
    parser.add_argument("--master", default=None)
    args = parser.parse_args(argv)
    params = dict(item.split("=", 1) for item in args.set)
    params = {k: _value(v) for k, v in params.items()}
    module, job = find_job(args.job)
    spark = build_session(args.master, app_name=f"cinerank-{args.job}")
    if module == "scoring":
        if not args.model:
            raise SystemExit(f"{args.job} scores with a model: pass --model")
        from cinerank.plans.models import load_model
        result = job(spark, args.tables_dir, load_model(args.model)[0], **params)
    else:
        result = job(spark, args.tables_dir, **params)
    result.write.mode("errorifexists").parquet(args.output_dir)


if __name__ == "__main__":
    main()
