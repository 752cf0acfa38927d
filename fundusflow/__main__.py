"""Command line: run one job over a folder of input tables and write its result.

    python -m fundusflow JOB --tables DIR --out DIR [--param name=value ...]

Jobs that write several outputs (quarantines, histories, checkpoints, CSV submissions) write
them under --out; every job's returned table is also written to <out>/result as Parquet.
"""

from __future__ import annotations

import argparse
import ast
import inspect
import sys

from fundusflow.plans import grading, history, image_folders, image_heads, images, scores, text, training, transfer
from fundusflow.session import build_session

MODULES = (grading, images, history, scores, text, training, image_heads, image_folders, transfer)


def jobs() -> dict:
    found = {}
    for mod in MODULES:
        for name, fn in inspect.getmembers(mod, inspect.isfunction):
            if fn.__module__ != mod.__name__ or name.startswith("_"):
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "tables_dir"]:
                found[name] = fn
    found["attach_images"] = grading.attach_images_job
    return found


def _value(text_value: str):
    try:
        return ast.literal_eval(text_value)
    except (ValueError, SyntaxError):
        return text_value


def main(argv=None) -> int:
    parser = argparse.ArgumentParser(prog="fundusflow", description=__doc__.splitlines()[0])
    parser.add_argument("job", help="job name, e.g. score_screening_queue")
    parser.add_argument("--tables", required=True, help="folder holding <table>.parquet inputs")
    parser.add_argument("--out", required=True, help="output folder")
    parser.add_argument("--param", action="append", default=[], help="job parameter as name=value")
    parser.add_argument("--master", default=None, help="Spark master (default: from spark-submit)")
    args = parser.parse_args(argv)
    table = jobs()
    if args.job not in table:
        parser.error(f"unknown job {args.job}; known: {', '.join(sorted(table))}")
    fn = table[args.job]
    kwargs = dict(p.split("=", 1) for p in args.param)
    kwargs = {k: _value(v) for k, v in kwargs.items()}
    if "out_dir" in inspect.signature(fn).parameters:
        kwargs["out_dir"] = args.out.rstrip("/") + "/job"
    # Without --master, spark-submit (or the local default) decides where the job runs.
    spark = build_session(args.master, shuffle_partitions=None)
    result = fn(spark, args.tables, **kwargs)
    result.write.mode("overwrite").parquet(args.out.rstrip("/") + "/result")
    return 0


if __name__ == "__main__":
    sys.exit(main())
