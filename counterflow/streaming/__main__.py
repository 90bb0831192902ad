"""Keep the stored tables current: ``python -m counterflow.streaming UPDATE STORE [--landing FOLDER] [--as-of TIME]``.

Meant for ``spark-submit``, once an hour or so. ``districts`` loads the archives that landed since the last run and
refreshes the incidence; ``progress`` loads the deliveries that landed and publishes the forecasts they allow;
``report`` writes the forecast report as of a time, replacing that report day only. ``all`` loads both feeds, whose files
land in the folders ``districts`` and ``progress`` of the landing folder, and writes the report, as one job. All tables lie below STORE, as does
the streams' progress, so a run that was stopped is continued by the next one and nothing is stored twice.
"""

from __future__ import annotations

import argparse
from datetime import datetime, timezone

from counterflow.operators.forecast import forecast_report
from counterflow.journal import read_or_empty
from counterflow.plans.update import update_store
from counterflow.schemas import PROGRESS_SCHEMA
from counterflow.session import build_session
from counterflow.sources.tables import read_landed_files
from counterflow.streaming.districts import stream_district_archives
from counterflow.streaming.progress import stream_progress_timeline, write_report


def moment(text: str) -> datetime:
    """An ISO 8601 time; without an offset it is in UTC."""
    found = datetime.fromisoformat(text)
    return found if found.tzinfo else found.replace(tzinfo=timezone.utc)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m counterflow.streaming", description=__doc__)
    parser.add_argument("update", choices=["districts", "progress", "report", "all"])
    parser.add_argument("store")
    parser.add_argument("--landing", help="folder where the feed's files land; needed for all but report")
    parser.add_argument("--as-of", type=moment, help="time of the report; now, if left out")
    args = parser.parse_args(argv)
    if args.update != "report" and not args.landing:
        parser.error(f"{args.update} needs --landing")
    spark = build_session(f"counterflow-{args.update}")
    store = args.store.rstrip("/")
    if args.update == "districts":
        stream_district_archives(spark, args.landing, f"{store}/district_counts", f"{store}/district_quarantine",
                                 f"{store}/district_audit", f"{store}/_streams/districts",
                                 incidence_table=f"{store}/incidence").awaitTermination()
    elif args.update == "progress":
        stream_progress_timeline(spark, args.landing, f"{store}/progress_rows", f"{store}/progress_audit",
                                 f"{store}/_streams/progress", reports=f"{store}/published_reports",
                                 pages=f"{store}/forecast_pages").awaitTermination()
    elif args.update == "all":
        archives, deliveries = (read_landed_files(spark, f"{args.landing}/{feed}") for feed in ("districts", "progress"))
        update_store(spark, store, archives, deliveries, args.as_of or datetime.now(timezone.utc)).orderBy(
            "store", "day").where("added_rows > 0").show(1000, truncate=False)
    else:
        progress = read_or_empty(spark, f"{store}/progress_rows", PROGRESS_SCHEMA)
        write_report(forecast_report(progress, args.as_of or datetime.now(timezone.utc)), f"{store}/daily_reports")


if __name__ == "__main__":
    main()
