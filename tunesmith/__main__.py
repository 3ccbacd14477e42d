"""Run one job from the command line.

    python -m tunesmith JOB INPUT_DIR [--out PATH] [--param NAME=VALUE ...]

JOB is a function of :mod:`tunesmith.jobs` (for example ``top_listeners`` or
``lake_etl``); INPUT_DIR holds the input tables as ``<name>.parquet``. The
result is shown, or written as Parquet to ``--out``. Parameters are passed as
keyword arguments, converted to the type that the job declares.
"""

from __future__ import annotations

import argparse
import datetime as dt
import inspect
import typing

from pyspark.sql import SparkSession

from tunesmith import jobs
from tunesmith.session import recommended_settings


CONVERT = {int: int, float: float, dt.date: dt.date.fromisoformat, bool: lambda text: text.lower() in ("1", "true", "yes")}


def converted(job, params: dict[str, str]) -> dict:
    """The parameters' texts as values of the types that ``job`` declares for them."""
    hints = typing.get_type_hints(job)
    out = {}
    for name, text in params.items():
        if name not in hints:
            raise SystemExit(f"{job.__name__} has no parameter {name}")
        kinds = [k for k in (typing.get_args(hints[name]) or (hints[name],)) if k is not type(None)]
        out[name] = CONVERT.get(kinds[0], str)(text)
    return out


def available() -> list[str]:
    return sorted(n for n, f in vars(jobs).items()
                  if inspect.isfunction(f) and not n.startswith("_") and f.__module__ == jobs.__name__
                  and list(inspect.signature(f).parameters)[:2] == ["spark", "base_dir"])


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="tunesmith", description=__doc__.split("\n\n")[0])
    parser.add_argument("job", choices=available())
    parser.add_argument("input_dir")
    parser.add_argument("--out", help="write the result as Parquet here instead of showing it")
    parser.add_argument("--param", action="append", default=[], help="NAME=VALUE passed to the job")
    args = parser.parse_args(argv)

    builder = SparkSession.builder.appName(f"tunesmith-{args.job}")
    for key, value in recommended_settings().items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    params = dict(p.split("=", 1) for p in args.param)
    job = getattr(jobs, args.job)
    result = job(spark, args.input_dir, **converted(job, params))
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(50, truncate=False)
    spark.stop()


if __name__ == "__main__":
    main()
