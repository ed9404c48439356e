"""Command line.

    python -m clickscore list
    python -m clickscore <job> <tables_dir> [--out PATH] [--show N]
    python -m clickscore stream <tables_dir> <landing_dir> <lakehouse_dir> [--once] [--version V] [--profile P]
    python -m clickscore audit <gold_dir>

A job prints its first N rows, or writes its result as Parquet with --out.
``stream`` runs the scoring job on a landing folder with the vectors and
coefficients of <tables_dir>: with --once it drains what has landed and
stops, otherwise it keeps scoring new files until stopped. ``audit`` prints
the three Gold reports.
"""

from __future__ import annotations

import argparse
import sys


def _jobs(argv: list[str]) -> int:
    from clickscore.plans.catalog import JOBS
    from clickscore.session import build_session

    parser = argparse.ArgumentParser(prog="clickscore")
    parser.add_argument("job", help="job name, or 'list'")
    parser.add_argument("tables_dir", nargs="?")
    parser.add_argument("--out", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--master", default=None)
    args = parser.parse_args(argv)
    if args.job == "list":
        print("\n".join(sorted(JOBS) + ["stream", "audit"]))
        return 0
    if args.job not in JOBS or not args.tables_dir:
        parser.error(f"unknown job {args.job!r} or missing tables_dir; try 'list'")
    spark = build_session(f"clickscore-{args.job}", master=args.master)
    result = JOBS[args.job](spark, args.tables_dir)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


def _stream(argv: list[str]) -> int:
    from clickscore.session import build_session
    from clickscore.sources.files import read_table
    from clickscore.streaming.job import ScoringModel, run_scoring_job, start_scoring_job

    parser = argparse.ArgumentParser(prog="clickscore stream")
    parser.add_argument("tables_dir", help="folder with product_vectors and model_coeffs")
    parser.add_argument("landing_dir")
    parser.add_argument("lakehouse_dir")
    parser.add_argument("--version", default="v1")
    parser.add_argument("--profile", default="trained", choices=("trained", "demo"))
    parser.add_argument("--once", action="store_true", help="drain what has landed, then stop")
    parser.add_argument("--trigger", default="2 seconds")
    parser.add_argument("--master", default=None)
    args = parser.parse_args(argv)
    spark = build_session("clickscore-stream", master=args.master)
    model = ScoringModel.from_tables(
        read_table(spark, args.tables_dir, "product_vectors"), read_table(spark, args.tables_dir, "model_coeffs"),
        args.version, args.profile,
    )
    if args.once:
        run_scoring_job(spark, args.landing_dir, args.lakehouse_dir, model)
        return 0
    start_scoring_job(spark, args.landing_dir, args.lakehouse_dir, model, trigger=args.trigger)
    spark.streams.awaitAnyTermination()
    return 0


def _audit(argv: list[str]) -> int:
    from clickscore.plans.audit import audit_job
    from clickscore.session import build_session

    parser = argparse.ArgumentParser(prog="clickscore audit")
    parser.add_argument("gold_dir")
    parser.add_argument("--master", default=None)
    args = parser.parse_args(argv)
    spark = build_session("clickscore-audit", master=args.master)
    audit_job(spark, args.gold_dir).orderBy("report", "rank").show(100, truncate=False)
    return 0


def main(argv: list[str] | None = None) -> int:
    argv = list(sys.argv[1:] if argv is None else argv)
    if argv and argv[0] == "stream":
        return _stream(argv[1:])
    if argv and argv[0] == "audit":
        return _audit(argv[1:])
    return _jobs(argv)


if __name__ == "__main__":
    sys.exit(main())
