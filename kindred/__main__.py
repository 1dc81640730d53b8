"""Command line: ``python -m kindred <job> --tables <folder> --out <folder> [options]``.

Jobs:

* ``run`` — the prospecting run: balanced training table, candidate scores and contact list;
* ``run-csv`` — the same from raw CSV extracts (``--extracts <folder>``); only dim_customers comes from ``--tables``;
* ``sales-extract`` — the trailing-year sales extract as a headed CSV (``--as-of YYYY-MM-DD``);
* ``contacts`` — the cleaned customer dimension as a spreadsheet-safe CSV with a row index;
* ``enrich`` — the enriched seed enterprises as Parquet;
* ``scores`` — candidate scores as a headed CSV;
* ``balanced`` — the SMOTE-balanced training table as a headed CSV with a row index;
* ``contact-list`` — the scored, spreadsheet-safe contact list with a row index;
* ``segments`` — candidate scores by customer segment as a headed CSV;
* ``call-sheets`` — one headed CSV of ranked candidates for each warehouse (``--as-of``);
* ``backtest`` — how later customers rank under a model of earlier ones, as a headed CSV (``--cutoff yyyymmdd``);
* ``fit`` — fit the model on the seeds and save it in ``--out``;
* ``score-arrivals`` — score the candidate files that have newly landed in ``--landing`` with the model saved in ``--model``.

``run`` and ``run-csv`` also take ``--group``, ``--label-threshold`` and ``--rare-factor``, which multiplies all rare-value shares.

The tables folder holds one Parquet table per input (``<name>.parquet``).
"""

from __future__ import annotations

import argparse
import datetime as dt

from pyspark.sql import SparkSession


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="kindred")
    parser.add_argument("job", choices=["run", "run-csv", "sales-extract", "contacts", "enrich", "scores", "balanced",
                                        "contact-list", "segments", "call-sheets", "backtest", "fit", "score-arrivals"])
    parser.add_argument("--tables", help="folder of <table>.parquet inputs")
    parser.add_argument("--extracts", help="folder of <table>.csv extracts for run-csv")
    parser.add_argument("--single-line", action="store_true", help="no extract has line breaks inside fields: read large files in parallel")
    parser.add_argument("--out", required=True, help="output folder")
    parser.add_argument("--as-of", default="2019-03-20", help="as-of date of the sales extract")
    parser.add_argument("--as-of-year", type=int, default=2019, help="year that business ages count from")
    parser.add_argument("--group", default="AF", help="customer group of the candidates")
    parser.add_argument("--label-threshold", type=float, default=0.0, help="score above which a training row is labelled customer-like")
    parser.add_argument("--rare-factor", type=float, default=1.0, help="multiplies the shares below which attribute values are rare")
    parser.add_argument("--cutoff", type=int, default=20180320, help="date key that divides earlier from later customers")
    parser.add_argument("--landing", help="folder in which candidate files land")
    parser.add_argument("--model", help="folder of a saved model")
    args = parser.parse_args(argv)

    if not args.tables and args.job != "score-arrivals":
        parser.error(f"{args.job} needs --tables")

    def run_config():
        from kindred.operators.features import ENCODING_RULES
        from kindred.plans.prospecting import RunConfig
        from kindred.plans.studies import scaled_rules

        return RunConfig(as_of_year=args.as_of_year, group=args.group, label_threshold=args.label_threshold,
                         encoding_rules=scaled_rules(ENCODING_RULES, args.rare_factor))

    spark = SparkSession.builder.appName(f"kindred-{args.job}").getOrCreate()
    if args.job == "run":
        from kindred.plans.prospecting import run_prospecting
        from kindred.sources.io import read_table

        tables = [read_table(spark, args.tables, n)
                  for n in ("seed_customers", "dim_customers", "enterprise_links", "firmographics", "prospects")]
        result = run_prospecting(*tables, output_dir=args.out, config=run_config())
        if result.balance_error:
            print(f"balanced training table not written: {result.balance_error}")
    elif args.job == "run-csv":
        from kindred.plans.prospecting import run_from_csv
        from kindred.sources.io import read_table

        if not args.extracts:
            parser.error("run-csv needs --extracts")
        run_from_csv(spark, args.extracts, read_table(spark, args.tables, "dim_customers"), args.out,
                     run_config(), multi_line=not args.single_line)
    elif args.job == "sales-extract":
        from kindred.plans.sales import SalesCriteria, sales_extract_job

        sales_extract_job(spark, args.tables, args.out, SalesCriteria(as_of=dt.date.fromisoformat(args.as_of)))
    elif args.job == "contacts":
        from kindred.plans.contacts import customer_contact_cleanup, export_spreadsheet
        from kindred.sources.io import read_table

        export_spreadsheet(customer_contact_cleanup(read_table(spark, args.tables, "dim_customers")), args.out,
                           ["CustomerKey"])
    elif args.job == "enrich":
        from kindred.plans.linking import enrich_job

        enrich_job(spark, args.tables, args.out)
    elif args.job == "segments":
        from kindred.plans.segments import segment_prospecting_from_tables
        from kindred.sources.io import csv_sink

        csv_sink(segment_prospecting_from_tables(spark, args.tables), args.out)
    elif args.job == "call-sheets":
        from kindred.plans.call_sheets import call_sheets_job

        call_sheets_job(spark, args.tables, args.out, dt.date.fromisoformat(args.as_of))
    elif args.job == "backtest":
        from kindred.plans.studies import ranking_backtest
        from kindred.sources.io import csv_sink, read_table

        tables = [read_table(spark, args.tables, n) for n in ("invoice_lines", "enterprise_links", "firmographics")]
        csv_sink(ranking_backtest(*tables, cutoff=args.cutoff), args.out)
    elif args.job == "fit":
        from kindred.plans.likeness import Likeness
        from kindred.plans.profiling import load_enriched

        Likeness(as_of_year=args.as_of_year).fit(load_enriched(spark, args.tables)).save(args.out)
    elif args.job == "score-arrivals":
        from kindred.streaming.arrivals import start_arrival_scoring

        if not (args.landing and args.model):
            parser.error("score-arrivals needs --landing and --model")
        start_arrival_scoring(spark, args.landing, args.model, args.out, f"{args.out.rstrip('/')}-progress", args.group).awaitTermination()
    else:
        from kindred.plans import modelling

        job = {"scores": modelling.score_candidates_job, "balanced": modelling.balanced_training_job,
               "contact-list": modelling.contact_list_job}[args.job]
        job(spark, args.tables, args.out)


if __name__ == "__main__":
    main()
