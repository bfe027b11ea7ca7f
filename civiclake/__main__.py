"""Command line for scheduled runs: ``python -m civiclake <job> <table folder> [output]``.

Jobs:
  validate-catalog  list broken catalog entries; exit status 1 when any exists
  ingest-trips      write the flat trip table from landed responses and print outcome counts
  publish-catalog   write one nested JSON document per theme
  profile-report    save every profile table of the cleaned employment table
  load-fleet        vehicles at a level (municipality, state, national or raw); options
                    after the output folder: level, state, first year, cap ("none" for no cap)
  load-benefits     benefit money and recipient rows at a level, same options
  load-jobs         newest raw employment moves; options after the output folder: state,
                    first year, cap
"""

from __future__ import annotations

import logging
import sys

from civiclake.session import build_session


JOBS = ("validate-catalog", "ingest-trips", "publish-catalog", "profile-report", "load-fleet", "load-benefits",
        "load-jobs")


def main(argv: list[str]) -> int:
    if len(argv) < 2 or argv[0] not in JOBS:
        print(__doc__)
        return 2
    job, folder = argv[0], argv[1]
    out = argv[2] if len(argv) > 2 else None
    logging.basicConfig(level=logging.INFO)
    spark = build_session(f"civiclake-{job}")
    if job == "validate-catalog":
        from civiclake.plans.catalog import BrokenCatalogError, validate_catalog
        try:
            validate_catalog(spark, folder, raise_on_broken=True, quarantine_dir=out)
        except BrokenCatalogError as error:
            print(error)
            return 1
        print("catalog is healthy")
        return 0
    if job == "ingest-trips":
        from civiclake.plans.trips import write_trip_table
        from civiclake.session import job_dir
        from civiclake.sources.tables import read_table
        path, counts = write_trip_table(read_table(spark, folder, "trip_responses"),
                                        out or job_dir(spark, "trip_table", base_dir=folder))
        print(path, counts)
        return 0
    if job == "publish-catalog":
        from civiclake.plans.catalog import publish_catalog
        print(publish_catalog(spark, folder, out).count(), "themes published")
        return 0
    if job in ("load-fleet", "load-benefits"):
        from pyspark.sql import Observation

        from civiclake.config import Level
        from civiclake.plans import benefits, fleet
        from civiclake.plans.extract import deliver
        from civiclake.session import job_dir
        options = argv[3:]
        level = Level(options[0]) if options else Level.MUNICIPALITY
        state = options[1] if len(options) > 1 and options[1] != "none" else None
        year = int(options[2]) if len(options) > 2 else 2018
        cap = None if len(options) > 3 and options[3] == "none" else (int(options[3]) if len(options) > 3 else 50_000)
        observation = Observation("delivered")
        if job == "load-fleet":
            df = fleet.load_fleet(spark, folder, fleet.fleet_request(level, year, state, cap), observation)
        else:
            df = benefits.load_benefits(spark, folder, benefits.benefit_request(level, year, state, cap), observation)
        path, rows = deliver(df, out or job_dir(spark, job, base_dir=folder), observation)
        print(f"{rows} rows delivered to {path}")
        return 0
    if job == "load-jobs":
        from pyspark.sql import Observation

        from civiclake.plans.employment import load_raw_job_moves
        from civiclake.plans.extract import deliver
        from civiclake.session import job_dir
        state, year, cap = (argv[3:6] + ["SP", "2018", "50000"][len(argv[3:6]):])
        observation = Observation("delivered")
        df = load_raw_job_moves(spark, folder, int(year), state, None if cap == "none" else int(cap), observation)
        path, rows = deliver(df, out or job_dir(spark, job, base_dir=folder), observation)
        print(f"{rows} rows delivered to {path}")
        return 0
    if job == "profile-report":
        from civiclake.plans.profiling import profile_report
        profile_report(spark, folder, out).show(truncate=False)
        return 0
    print(__doc__)
    return 2


if __name__ == "__main__":
    sys.exit(main(sys.argv[1:]))
