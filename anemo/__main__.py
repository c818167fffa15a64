"""Run one job from the command line and write its result as Parquet.

    spark-submit --py-files anemo.zip -m anemo daily_turbine_summary /data/fleet /out/summary
    python -m anemo cleaned_readings /data/fleet /out/cleaned

Job names are the functions of ``anemo.plans.*`` that take (spark, data_dir).
"""

from __future__ import annotations

import argparse
import importlib

from pyspark.sql import DataFrame, SparkSession

from anemo.operators.lineage import drop_materialized

MODULES = ["cleaning", "fleet_reports", "quality", "corrections", "landing", "publishing", "models", "comparisons", "diagnostics", "forecast", "daily_load"]


def find_job(name: str):
    for module in MODULES:
        mod = importlib.import_module(f"anemo.plans.{module}")
        job = getattr(mod, name, None)
        if callable(job) and not name.startswith("_"):
            return job
    raise SystemExit(f"unknown job: {name}")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="anemo", description="Run an anemo job over a folder of fleet tables.")
    parser.add_argument("job", help="job name, for example daily_turbine_summary")
    parser.add_argument("data_dir", help="folder holding <table>.parquet datasets")
    parser.add_argument("output", help="folder to write the result to (Parquet, replaced)")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"anemo-{args.job}").getOrCreate()
    result = find_job(args.job)(spark, args.data_dir)
    if not isinstance(result, DataFrame):
        raise SystemExit(f"{args.job} does not return a table")
    result.write.mode("overwrite").parquet(args.output)
    drop_materialized(spark)


if __name__ == "__main__":
    main()
