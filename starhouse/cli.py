"""Command-line entry points.

    python -m starhouse.cli reset        --namespace music --location /warehouse/music
    python -m starhouse.cli music-etl    --log /raw/log_data --songs /raw/song_data \\
                                         --namespace music --location /warehouse/music
    python -m starhouse.cli rental-star  --tables /raw/shop --namespace rental --location /warehouse/rental
    python -m starhouse.cli report       --tables /raw/shop --name top_films --out /reports/top_films

Each command prints its small result table (one row per table or report row
count); the data itself is written by the cluster, never collected.
"""

from __future__ import annotations

import argparse
import datetime as dt

from starhouse.plans import music_load, rental, rental_load, shop
from starhouse.session import Tables, build_session

# Reports that read a folder of shop tables, by name.
REPORTS = {
    "top_films": rental.top_films,
    "top_cities": rental.top_cities,
    "film_city_month": rental.film_city_month,
    "rollup_day_rating_country": rental.rollup_day_rating_country,
    "drilldown_day_rating_district": rental.drilldown_day_rating_district,
    "slice_pg13": rental.slice_rating,
    "dice_rating_city_day": rental.dice,
    "subtotals_rating_city": rental.subtotals,
    "month_country_cube": rental.month_country_cube,
    "top_films_3nf": rental.top_films_3nf,
    "top_cities_3nf": rental.top_cities_3nf,
    "film_city_month_3nf": rental.film_city_month_3nf,
    "sales_by_film_category": shop.sales_by_film_category,
    "sales_by_store": shop.sales_by_store,
}


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="starhouse")
    parser.add_argument("--master", default=None, help="Spark master (omit on a cluster)")
    sub = parser.add_subparsers(dest="command", required=True)

    reset = sub.add_parser("reset", help="drop and create the music tables")
    reset.add_argument("--namespace", required=True)
    reset.add_argument("--location", required=True)

    etl = sub.add_parser("music-etl", help="stage the JSON files and load the validated music star")
    etl.add_argument("--log", required=True, help="prefix of the newline-delimited JSON log files")
    etl.add_argument("--songs", required=True, help="prefix of the catalogue JSON files")
    etl.add_argument("--namespace", required=True)
    etl.add_argument("--location", required=True)

    star = sub.add_parser("rental-star", help="build, validate and store the rental star")
    star.add_argument("--tables", required=True, help="folder of <table>.parquet shop tables")
    star.add_argument("--namespace", required=True)
    star.add_argument("--location", required=True)
    star.add_argument("--as-of", default=None, help="load date, YYYY-MM-DD (default: today)")

    report = sub.add_parser("report", help="run one report and write it as Parquet")
    report.add_argument("--tables", required=True)
    report.add_argument("--name", required=True, choices=sorted(REPORTS))
    report.add_argument("--out", required=True)

    args = parser.parse_args(argv)
    spark = build_session(master=args.master)
    if args.command == "reset":
        music_load.reset_tables(spark, args.namespace, args.location).show(truncate=False)
    elif args.command == "music-etl":
        music_load.run_etl(spark, args.log, args.songs, args.namespace, args.location).show(truncate=False)
    elif args.command == "rental-star":
        as_of = dt.date.fromisoformat(args.as_of) if args.as_of else dt.date.today()
        rental_load.build_and_store(spark, Tables(spark, args.tables), args.namespace, args.location,
                                    as_of).show(truncate=False)
    elif args.command == "report":
        REPORTS[args.name](Tables(spark, args.tables)).write.parquet(args.out)
        print(f"{args.name}: {spark.read.parquet(args.out).count()} rows")


if __name__ == "__main__":
    main()
