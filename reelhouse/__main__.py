"""Run one job from the command line and write its result.

    spark-submit --py-files reelhouse.zip reelhouse/__main__.py female_count /data/tables /data/out/female_count
    python -m reelhouse --list

The result is written as Parquet (``--format`` picks another file format);
without an output path it is shown on the console.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from reelhouse import jobs

HELPERS = {
    "directors_export", "actors_export", "genres_export", "movie_records", "role_records", "link_records",
    "movie_state", "canonical_genres", "people_records", "actor_records", "director_records", "cast_pairs",
    "director_links",
}


def available() -> dict:
    """Public jobs of ``reelhouse.jobs`` taking (spark, tables folder)."""
    out = {}
    for name, fn in vars(jobs).items():
        if name.startswith("_") or name in HELPERS or not inspect.isfunction(fn) or fn.__module__ != jobs.__name__:
            continue
        params = list(inspect.signature(fn).parameters)
        if params[:2] == ["spark", "root"]:
            out[name] = fn
    return out


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="reelhouse", description="Run a film-catalogue job.")
    parser.add_argument("job", nargs="?", help="job name, see --list")
    parser.add_argument("tables", nargs="?", help="folder holding <name>.parquet tables")
    parser.add_argument("output", nargs="?", help="where to write the result; shown on the console if absent")
    parser.add_argument("--format", default="parquet", help="output file format (default parquet)")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    registry = available()
    if args.list or not args.job:
        print("\n".join(sorted(registry)))
        return
    if args.job not in registry or not args.tables:
        parser.error(f"unknown job or missing tables folder: {args.job}")
    spark = SparkSession.builder.appName(f"reelhouse-{args.job}").getOrCreate()
    result = registry[args.job](spark, args.tables)
    if args.output:
        result.write.mode("errorifexists").format(args.format).save(args.output)
    else:
        result.show(50, truncate=False)


if __name__ == "__main__":
    main()
