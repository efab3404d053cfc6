"""Run a job from the command line: ``python -m cartograph <job> <input folder> [--out FOLDER]``.

With spark-submit: ``spark-submit --py-files cartograph.zip -m cartograph nightly_refresh /data/exports
--out /data/artifacts``. Jobs that write artifacts write them under ``--out`` (default: a new folder
below the session's checkpoint folder); the others print their row count.
"""

from __future__ import annotations

import argparse

from cartograph.plans import catalog, forecast, graph, recommend, refresh, storefront
from cartograph.session import build_session

WRITING_JOBS = {
    "products_job": storefront.products_job,
    "popularity_job": storefront.popularity_job,
    "fbt_rules_job": storefront.fbt_rules_job,
    "category_graph_lift_job": graph.category_graph_lift_job,
    "category_graph_basic_job": graph.category_graph_basic_job,
    "forecast_job": forecast.forecast_job,
    "forecast_meta_job": forecast.forecast_meta_job,
    "storefront_recommendations_job": recommend.storefront_recommendations_job,
    "nightly_refresh": refresh.nightly_refresh,
}

COMPUTING_JOBS = {
    "recommendations_cli_job": recommend.recommendations_cli_job,
    "cart_totals_job": catalog.cart_totals_job,
    "search_log_matches": catalog.search_log_matches,
}


def main(argv: list[str] | None = None) -> None:
    """Parse the command line, run the chosen job and print its row count."""
    parser = argparse.ArgumentParser(prog="cartograph", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=sorted(WRITING_JOBS) + sorted(COMPUTING_JOBS))
    parser.add_argument("folder", help="folder holding the input Parquet tables")
    parser.add_argument("--out", default=None, help="folder for written artifacts")
    args = parser.parse_args(argv)
    spark = build_session()
    if args.job in WRITING_JOBS:
        result = WRITING_JOBS[args.job](spark, args.folder, args.out)
    else:
        result = COMPUTING_JOBS[args.job](spark, args.folder)
    print(f"{args.job}: {result.count()} rows")


if __name__ == "__main__":
    main()
