"""Command line for the daily jobs, for ``spark-submit`` or ``python -m logweave``.

    python -m logweave event-etl --input /logs/app/2026-03-05 --table /warehouse/events \
        --spec "device_id,upload_id,..." --profile manual --job event_etl \
        --date 2026-03-05 --report-root /reports
    python -m logweave event-etl --input /logs/app/2026-03-05 --table /warehouse/uploads --profile flat \
        --spec "device_id,upload_id,note" --job upload_etl --date 2026-03-05 --report-root /reports
    python -m logweave access-etl --input /logs/access/2026-03-05 --table /warehouse/access \
        --job access_etl --date 2026-03-05
    python -m logweave quarantine --tables /data/tables --out /warehouse/quarantine

``--table`` is a folder path (Parquet) or the name of an existing partitioned table.
The session comes from ``spark-submit`` settings; ``spark.checkpoint.dir`` should name a
shared folder.
"""

from __future__ import annotations

import argparse
import sys

from logweave.plans import jobs
from logweave.session import build_session
from logweave.sources.tables import read_table


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="logweave", description=__doc__.split("\n")[0])
    sub = parser.add_subparsers(dest="command", required=True)

    ev = sub.add_parser("event-etl", help="load one date of app-event logs and write its host report")
    ev.add_argument("--input", required=True)
    ev.add_argument("--table", required=True)
    ev.add_argument("--spec", help="field list; by default that of the profile")
    ev.add_argument("--profile", default="manual")
    ev.add_argument("--job", default="event_etl")
    ev.add_argument("--date", required=True)
    ev.add_argument("--report-root", required=True)

    ac = sub.add_parser("access-etl", help="load one date of Apache and nginx logs")
    ac.add_argument("--input", required=True)
    ac.add_argument("--table", required=True)
    ac.add_argument("--job", default="access_etl")
    ac.add_argument("--date", required=True)

    qu = sub.add_parser("quarantine", help="set aside unreadable app log lines")
    qu.add_argument("--tables", required=True, help="folder holding app_log_lines.parquet")
    qu.add_argument("--out", required=True)

    args = parser.parse_args(argv)
    spark = build_session(f"logweave-{args.command}")
    if args.command == "event-etl":
        jobs.run_event_etl(
            spark,
            jobs.EventEtlArgs(args.input, args.table, args.spec, args.profile, args.job, args.date, args.report_root),
        )
    elif args.command == "access-etl":
        jobs.run_access_etl(spark, jobs.AccessEtlArgs(args.input, args.table, args.job, args.date))
    else:
        lines = read_table(spark, args.tables, "app_log_lines").select("file_name", "line_no", "file_date", "line")
        jobs.write_quarantine(lines, args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
