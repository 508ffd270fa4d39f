"""Run one job by name over a data folder: ``python -m reachplan JOB DATA_DIR [--show N] [--out PATH]``.

Jobs are the ``(spark, data_dir)`` functions of ``reachplan.jobs`` and
``reachplan.streaming.jobs``. With ``--out`` the result is written as Parquet;
otherwise its first rows are shown.
"""

from __future__ import annotations

import argparse
import inspect

from reachplan import jobs
from reachplan.session import build_session
from reachplan.streaming import jobs as stream_jobs


def available() -> dict:
    out = {}
    for module in (jobs, stream_jobs):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ == module.__name__ and not name.startswith("_"):
                params = list(inspect.signature(fn).parameters)
                if params[:2] == ["spark", "data_dir"]:
                    out[name] = fn
    return out


def main() -> None:
    registry = available()
    parser = argparse.ArgumentParser(prog="python -m reachplan", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=sorted(registry))
    parser.add_argument("data_dir")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--out")
    parser.add_argument("--master", default="local[*]")
    args = parser.parse_args()
    spark = build_session(master=args.master)
    df = registry[args.job](spark, args.data_dir)
    if args.out:
        df.write.mode("overwrite").parquet(args.out)
    else:
        df.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
