"""Command line for the scheduled jobs.

    python -m gravitas evaluate --root hdfs:///tradearea --out hdfs:///runs/2027-01

Under ``spark-submit``, submit a two-line script that calls
``gravitas.__main__.main()`` with the package shipped in ``--py-files``.

Jobs: ``discover`` (catchments, competitors, factor sheets and starting matrices
of every site), ``evaluate`` (weights, captures, matrices and share reports of
every scenario with matrix cells), ``merge-sites`` (apply the request log to the
sites table) and ``formats`` (the store formats analysts choose from). Outputs go
under ``--out``; a rerun with the same ``--out`` resumes an interrupted run.
"""

from __future__ import annotations

import argparse

from .plans import discovery, evaluation, masters, sites
from .session import build_session

JOBS = {
    "discover": lambda spark, root, out: discovery.run_discovery(spark, root, out),
    "evaluate": lambda spark, root, out: evaluation.run_evaluation(spark, root, out),
    "merge-sites": lambda spark, root, out: sites.site_request_merge(spark, root, out),
    "formats": lambda spark, root, out: masters.format_refresh(spark, root, out),
}


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="gravitas", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("--root", required=True, help="folder holding the input tables")
    parser.add_argument("--out", required=True, help="folder for this run's outputs")
    parser.add_argument("--master", default=None, help="Spark master, when not submitted")
    args = parser.parse_args(argv)
    spark = build_session(args.master, app=f"gravitas-{args.job}")
    # Resumable runs probe for finished steps; the misses are expected, not errors.
    spark.sparkContext.setLogLevel("ERROR")
    JOBS[args.job](spark, args.root, args.out)


if __name__ == "__main__":
    main()
