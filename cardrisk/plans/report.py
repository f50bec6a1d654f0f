"""The whole default-risk analysis as one job: read, check, and write every report.

    python -m cardrisk.plans.report --input <tables folder> --output <reports folder>

Reports that share a scan are computed together: one statistics pass gives the
row count, empty-line count, column audit and the four summaries; one stacked
pass gives every defaults-by breakdown; the code audit also gives the target
distribution; one stacked pass gives the three limit-by tables. Independent
writes run as concurrent jobs, so small tables do not wait on each other. Each run writes
its tables into a new run folder and publishes them with a single commit marker,
so a rerun replaces all reports together and a failed run leaves the previous
reports readable and unchanged.
"""

from __future__ import annotations

import argparse
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardrisk import schema
from cardrisk.operators import correlation, profiles, quality, segments, summary
from cardrisk.plans import profile
from cardrisk.session import checkpoint_root
from cardrisk.sources import commits
from cardrisk.sources.client_csv import scan_client_csv
from cardrisk.sources.tables import read_code_book, read_table

REPORTS = [
    "row_count", "all_null_rows", "column_audit", "code_audit",
    "describe_client", "describe_status", "describe_bills", "describe_payments",
    "target_distribution",
    "defaults_by_sex", "defaults_by_education", "defaults_by_marriage",
    "defaults_by_pay_sep", "defaults_by_pay_aug", "defaults_by_pay_jul",
    "defaults_by_pay_jun", "defaults_by_pay_may", "defaults_by_pay_apr",
    "defaults_by_age", "defaults_by_limit",
    "class_profile", "class_profile_under_60", "means_by_age",
    "limit_by_education", "limit_by_marriage", "limit_by_sex",
    "corr_matrix", "corr_age_target",
]

# Breakdown column and output name of each defaults-by report.
DEFAULTS_BY = {
    "defaults_by_sex": ("SEX", "sex"),
    "defaults_by_education": ("EDUCATION", "education"),
    "defaults_by_marriage": ("MARRIAGE", "marriage"),
    "defaults_by_pay_sep": ("PAY_0", "pay_sep"),
    "defaults_by_pay_aug": ("PAY_2", "pay_aug"),
    "defaults_by_pay_jul": ("PAY_3", "pay_jul"),
    "defaults_by_pay_jun": ("PAY_4", "pay_jun"),
    "defaults_by_pay_may": ("PAY_5", "pay_may"),
    "defaults_by_pay_apr": ("PAY_6", "pay_apr"),
    "defaults_by_age": ("AGE", "age"),
    "defaults_by_limit": ("LIMIT_BAL", "limit_bal"),
}

LIMIT_BY = {
    "limit_by_education": ("EDUCATION", "education"),
    "limit_by_marriage": ("MARRIAGE", "marriage"),
    "limit_by_sex": ("SEX", "sex"),
}

DESCRIBE = {
    "describe_client": profile.DESCRIBE_CLIENT_COLUMNS,
    "describe_status": schema.STATUS_COLUMNS,
    "describe_bills": schema.BILL_COLUMNS,
    "describe_payments": schema.PAY_AMT_COLUMNS,
}


# Independent report writes run as concurrent Spark jobs from this many driver threads.
PARALLEL_WRITES = 8


def _write(df: DataFrame, path: str) -> DataFrame:
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def _int_or_double(column: str):
    return schema.CLIENT_TYPES[column].simpleString()


def _run_all(jobs: dict[str, Callable[[], object]]) -> dict[str, object]:
    """Run independent jobs concurrently; Spark schedules their tasks side by side."""
    with ThreadPoolExecutor(max_workers=PARALLEL_WRITES) as pool:
        futures = {name: pool.submit(job) for name, job in jobs.items()}
        return {name: f.result() for name, f in futures.items()}


def _write_profiles(clients: DataFrame, measures: dict[str, str], run_dir: str,
                    paths: dict[str, str]) -> None:
    """Both class profiles from one scan: the grouped aggregate is written once, then split."""
    grouped = _write(
        profiles.class_profiles_grouped(clients, measures, schema.TARGET, F.col("AGE") < 60),
        f"{run_dir}/_class_profiles",
    )
    everything, under_60 = profiles.split_class_profiles(grouped, measures, schema.TARGET)
    everything.write.mode("errorifexists").parquet(paths["class_profile"])
    under_60.write.mode("errorifexists").parquet(paths["class_profile_under_60"])


def build_reports(spark: SparkSession, clients: DataFrame, code_book: DataFrame,
                  run_dir: str, positions: dict[str, int] | None = None,
                  types: dict[str, str] | None = None) -> dict[str, str]:
    """Compute and write every report under ``run_dir``; returns report -> path.

    First the scans: shared intermediate tables (column statistics, code audit,
    default rates, limits per code) and the reports that need their own scan,
    written concurrently. Then every derived report, read from the small
    intermediate tables, also concurrently.
    """
    paths = {name: f"{run_dir}/{name}" for name in REPORTS}
    coded = sorted(r[0] for r in code_book.select("feature").distinct().collect())
    schema.require_columns(clients, coded)
    measures = profile.profile_measures()

    def put(name: str, build: Callable[[], DataFrame]) -> Callable[[], None]:
        return lambda: build().write.mode("errorifexists").parquet(paths[name])

    scans = _run_all({
        "_stats": lambda: _write(
            summary.column_statistics(clients, schema.CLIENT_COLUMNS, positions), f"{run_dir}/_stats"),
        "code_audit": lambda: _write(
            quality.code_audit(clients, code_book, coded), paths["code_audit"]),
        "_default_rates": lambda: _write(
            segments.default_rates(clients, schema.BREAKDOWN_FEATURES, schema.TARGET),
            f"{run_dir}/_default_rates"),
        "_limits": lambda: _write(
            profiles.count_and_mean_by_each(
                clients, [c for c, _ in LIMIT_BY.values()], "LIMIT_BAL", schema.TARGET),
            f"{run_dir}/_limits"),
        "_profiles": lambda: _write_profiles(clients, measures, run_dir, paths),
        "means_by_age": put("means_by_age", lambda: profiles.group_means(
            clients, "AGE", schema.CLIENT_COLUMNS)),
        "corr_matrix": put("corr_matrix", lambda: correlation.correlation_matrix(
            clients, schema.CLIENT_COLUMNS)),
        "target_distribution": put("target_distribution", lambda: summary.value_counts(
            clients, schema.TARGET)),
        "corr_age_target": put("corr_age_target", lambda: correlation.correlation(
            clients, "AGE", schema.TARGET)),
    })
    stats, rates, limits = scans["_stats"], scans["_default_rates"], scans["_limits"]

    stored_type = F.coalesce(*(F.when(F.col("feature") == c, F.lit(t)) for c, t in (types or {}).items()), F.col("dtype"))
    derived: dict[str, Callable[[], None]] = {
        "row_count": put("row_count", lambda: stats.limit(1).select("n_rows")),
        "all_null_rows": put("all_null_rows", lambda: stats.limit(1).select(
            F.col("n_all_null").alias("n_rows"))),
        "column_audit": put("column_audit", lambda: stats.select(
            "feature", "position", stored_type.alias("dtype"), "n_rows", "n_null")),
    }
    for name, cols in DESCRIBE.items():
        derived[name] = put(name, lambda cols=cols: stats.where(F.col("feature").isin(*cols)).select(
            "feature", "n", "mean", "stddev", "min", "max"))
    for name, (column, alias) in DEFAULTS_BY.items():
        derived[name] = put(name, lambda column=column, alias=alias: rates.where(
            F.col("feature") == column).select(
            F.col("value").cast(_int_or_double(column)).alias(alias), "n_clients", "n_defaults",
        ).orderBy(F.asc_nulls_last(alias)))
    for name, (column, alias) in LIMIT_BY.items():
        derived[name] = put(name, lambda column=column, alias=alias: limits.where(
            F.col("feature") == column).select(
            F.col("value").cast("int").alias(alias), "n_clients", "avg_limit_bal",
        ).orderBy(F.asc_nulls_last(alias)))
    _run_all(derived)
    return paths


def run_report(spark: SparkSession, input_dir: str, output_root: str, csv_path: str | None = None) -> DataFrame:
    """Write every report of the client file in ``input_dir`` under ``output_root``.

    With ``csv_path`` the client file is read from semicolon-delimited text there instead.
    Fails before writing anything when card_clients lacks one of the 25 columns.
    Returns one row per report: its name and the rows written (counted in one job).
    """
    raw = scan_client_csv(spark, csv_path) if csv_path else read_table(spark, input_dir, "card_clients")
    schema.require_columns(raw, schema.CLIENT_COLUMNS)
    clients = schema.conform(raw)
    code_book = read_code_book(spark, input_dir)
    root = output_root.rstrip("/")
    run_dir = f"{root}/runs/{uuid.uuid4().hex}"
    positions = {name: i + 1 for i, name in enumerate(raw.columns)}
    paths = build_reports(spark, clients, code_book, run_dir, positions, {f.name: f.dataType.simpleString() for f in raw.schema.fields})
    tagged = [spark.read.parquet(paths[name]).select(F.lit(name).alias("report")) for name in REPORTS]
    counted = dict(reduce(DataFrame.unionByName, tagged).groupBy("report").count().collect())
    counts = [(name, int(counted.get(name, 0))) for name in REPORTS]
    previous = commits.latest(spark, root)
    seq = 0 if previous is None else previous[0] + 1
    commits.commit(spark, root, seq, {"run": run_dir, "reports": {n: paths[n] for n in REPORTS}})
    return spark.createDataFrame(counts, "report string, n_rows bigint")


def read_report(spark: SparkSession, output_root: str, name: str) -> DataFrame:
    """The current (last published) version of one report."""
    found = commits.latest(spark, output_root)
    if found is None:
        raise FileNotFoundError(f"no published reports under {output_root}")
    return spark.read.parquet(found[1]["reports"][name])


def credit_default_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the report job on ``tables_dir``, publishing under the shared checkpoint folder."""
    return run_report(spark, tables_dir, f"{checkpoint_root(spark)}/credit_default_report")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description="Write every report of the default-risk profile.")
    parser.add_argument("--input", required=True, help="folder holding card_clients and code_book")
    parser.add_argument("--output", required=True, help="folder to publish the reports under")
    parser.add_argument("--csv", help="client file as semicolon-delimited text, instead of card_clients")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName("credit_default_report").getOrCreate()
    run_report(spark, args.input, args.output, args.csv).show(len(REPORTS), truncate=False)


if __name__ == "__main__":
    main()
