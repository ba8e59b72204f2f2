"""Command-line entry: run one job over a folder of extracts.

    spark-submit estatepulse/cli.py full-refresh /data/extracts
    python -m estatepulse.cli validate /data/extracts --show 20

The session comes from ``spark-submit`` (or a local one when run with python);
``spark.checkpoint.dir`` should name the shared folder that jobs write below.
"""

from __future__ import annotations

import argparse

from estatepulse.plans import arrivals, kpi, mart, refresh, validation
from estatepulse.session import build_session

JOBS = {
    "validate": validation.validate_sources,
    "kpis": kpi.property_month_kpis,
    "load-mart": mart.load_mart,
    "reports": mart.report_export,
    "full-refresh": refresh.full_refresh,
    "arrival-audit": arrivals.arrival_audit,
}


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="estatepulse", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("data_dir", help="folder holding the extracts as <table>.parquet")
    parser.add_argument("--show", type=int, default=20, help="result rows to print")
    args = parser.parse_args(argv)
    spark = build_session(f"estatepulse-{args.job}")
    result = JOBS[args.job](spark, args.data_dir)
    result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
