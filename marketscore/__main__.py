"""Command-line tasks that write tables.

    python -m marketscore score DATA_DIR OUT          score every market; replace the rounds scored
    python -m marketscore export-csv DATA_DIR OUT     write the score table as headed CSV (NA = missing)
    python -m marketscore ingest EXPORT TABLE QUARANTINE
    python -m marketscore publish DATA_DIR ARCHIVE    merge new scores into the versioned archive

Spark settings come from ``spark-submit`` or the environment, as for any job.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from marketscore import jobs
from marketscore.session import read_table
from marketscore.sources.exports import upsert_archive, write_score_table, write_scores_csv
from marketscore.sources.ingest import ingest_export


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="marketscore", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    sub = parser.add_subparsers(dest="task", required=True)
    for name in ("score", "export-csv", "publish"):
        p = sub.add_parser(name)
        p.add_argument("data_dir")
        p.add_argument("out")
    p = sub.add_parser("ingest")
    p.add_argument("export")
    p.add_argument("table")
    p.add_argument("quarantine")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"marketscore {args.task}").getOrCreate()
    if args.task == "score":
        write_score_table(jobs.score_markets(spark, args.data_dir), args.out)
    elif args.task == "export-csv":
        write_scores_csv(jobs.score_markets(spark, args.data_dir), args.out)
    elif args.task == "publish":
        published = read_table(spark, args.data_dir, "published_scores")
        print(upsert_archive(spark, args.out, jobs.score_markets(spark, args.data_dir), published=published))
    elif args.task == "ingest":
        ingest_export(spark, args.export, args.table, args.quarantine)


if __name__ == "__main__":
    main()
