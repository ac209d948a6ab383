"""Command-line entry point: train, predict or combine.

    python -m scorewise.plans.dispatch train   --domain consume --input LINES --base BASE
    python -m scorewise.plans.dispatch predict --domain consume --input LINES --base BASE
    python -m scorewise.plans.dispatch combine --base BASE

``train`` reads landed training lines and saves the domain's models under
``BASE/DOMAIN/model``; ``predict`` scores landed scoring lines with them into
``BASE/DOMAIN/predict``; ``combine`` joins the five prediction folders into
``BASE/composite``. Without ``--domain``, train and predict cover all five
domains. LINES is a Parquet table of lines or, with ``--csv``, a folder of CSV
text files; their lines are kept under ``BASE/csv-train`` or ``BASE/csv-predict``,
and a later run adds only the files that are new.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from scorewise.operators.domains import DOMAINS, get_domain
from scorewise.plans import model_jobs as mj
from scorewise.plans import score_jobs as sj
from scorewise.plans.landing_jobs import ingest_csv_files
from scorewise.session import build_session, new_work_dir, read_table
from scorewise.sources import score_store, storage

JOBS = ("train", "predict", "combine")


def dispatch(spark: SparkSession, job: str, base: str, domain: str | None = None,
             input_path: str | None = None, seed: int = 42, strict: bool = False, csv: bool = False) -> DataFrame:
    """Run one job; an unknown job or domain is an error."""
    if job not in JOBS:
        raise ValueError(f"unknown job {job!r}; expected one of {JOBS}")
    domains = [get_domain(domain).name] if domain else list(DOMAINS)
    if job != "combine":
        lines = ingest_csv_files(spark, input_path, f"{base.rstrip('/')}/csv-{job}") if csv else spark.read.parquet(input_path)
        if job == "train":
            return mj.train_domains(spark, lines, base, domains, seed, strict)
        return mj.predict_domains(spark, lines, base, base, domains, strict)
    target = score_store.composite_path(base)
    storage.refuse_existing(spark, target)
    keyed_by_line = "line_id" in spark.read.parquet(
        score_store.predict_path(base, next(iter(DOMAINS)))).columns
    composite = mj.combine_predictions(spark, base) if keyed_by_line \
        else sj.combine_saved_scores(spark, base)
    score_store.write_committed(composite, target)
    return spark.read.parquet(target)


def dispatch_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and predict the relation domain from the landed lines, then
    combine the five saved domain scores of ``domain_scores``."""
    base = new_work_dir(spark, "dispatch")
    dispatch(spark, "train", base, "relation", f"{data_dir.rstrip('/')}/training_csv_lines.parquet")
    dispatch(spark, "predict", base, "relation", f"{data_dir.rstrip('/')}/scoring_csv_lines.parquet")
    saved = new_work_dir(spark, "dispatch-scores")
    score_store.write_domain_scores(
        sj.sc.current_scores(read_table(spark, data_dir, "domain_scores")), saved)
    return dispatch(spark, "combine", saved)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="scorewise", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", choices=JOBS)
    parser.add_argument("--base", required=True, help="folder of models and scores")
    parser.add_argument("--domain", choices=sorted(DOMAINS))
    parser.add_argument("--input", help="Parquet table of landed lines, or folder of CSV files")
    parser.add_argument("--csv", action="store_true", help="the input is a folder of CSV files")
    parser.add_argument("--seed", type=int, default=42)
    parser.add_argument("--strict", action="store_true", help="fail on any bad line")
    args = parser.parse_args(argv)
    if args.job != "combine" and not args.input:
        parser.error("--input is required for train and predict")
    spark = build_session()
    dispatch(spark, args.job, args.base, args.domain, args.input, args.seed, args.strict,
             args.csv).show(20, False)


if __name__ == "__main__":
    main()
