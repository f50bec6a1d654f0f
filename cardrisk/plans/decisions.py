"""Jobs for credit decisions: what separates defaulters, who owes most, what was known when, and new applicants."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardrisk import schema
from cardrisk.functions.stats import rate
from cardrisk.operators import association
from cardrisk.operators.merge import BASE_SOURCE, MAX_BROADCAST_KEYS, base_rows
from cardrisk.operators.quality import dedup_clients
from cardrisk.operators.segments import default_rates
from cardrisk.plans.deliveries import merged_clients, winning_updates, write_table
from cardrisk.session import fresh_folder
from cardrisk.sources import deliveries as parser
from cardrisk.sources.tables import read_clients, read_delivery_lines

#: What is known of an applicant, and the name of its factor.
APPLICATION_COLUMNS = {"LIMIT_BAL": "limit_factor", "SEX": "sex_factor", "EDUCATION": "education_factor",
                       "MARRIAGE": "marriage_factor", "AGE": "age_factor"}
#: Clients of average risk added to each attribute value, so that rare values stay near 1.
PRIOR_CLIENTS = 100


def information_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The breakdown attributes ranked by how well all their groups together separate defaulters."""
    return association.information_value(read_clients(spark, tables_dir), schema.BREAKDOWN_FEATURES, schema.TARGET)


def category_association(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Strength of dependence between the coded attributes."""
    coded = ["SEX", "EDUCATION", "MARRIAGE", *schema.STATUS_COLUMNS, schema.TARGET]
    return association.category_association(read_clients(spark, tables_dir), coded)


def risk_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of characteristics with their default rate, and the gain over each characteristic alone."""
    features = ["SEX", "EDUCATION", "MARRIAGE", *schema.STATUS_COLUMNS, "AGE", "LIMIT_BAL"]
    return association.risk_segments(read_clients(spark, tables_dir), features, schema.TARGET)


def default_rate_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Default rates per attribute value before and after the deliveries are merged."""
    before = dedup_clients(read_clients(spark, tables_dir), schema.ID)
    after = merged_clients(spark, tables_dir, winning_updates(spark, tables_dir))
    return association.default_rate_drift(before, after, schema.BREAKDOWN_FEATURES, schema.TARGET)


def debt_concentration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of the September debt, and of the debt that defaults, owed by each percentile of clients.

    Clients are sorted across partitions, which are counted, so that positions need no single sorted task.
    """
    clients = dedup_clients(read_clients(spark, tables_dir), schema.ID).where("Y in (0, 1) and BILL_AMT1 is not null")
    debts = clients.select("ID", "Y", F.greatest("BILL_AMT1", F.lit(0.0)).alias("debt"))
    ordered = write_table(debts.repartitionByRange(F.desc("debt"), "ID").withColumn("part", F.spark_partition_id()), fresh_folder(spark, "debts"))
    sizes = ordered.groupBy("part").agg(F.count(F.lit(1)).alias("size"))
    earlier = F.sum("size").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    firsts = sizes.select("part", F.coalesce(earlier, F.lit(0)).alias("first"))  # a row for each partition
    place = F.row_number().over(Window.partitionBy("part").orderBy(F.desc("debt"), "ID")) + F.col("first")
    percentile = F.expr(f"cast((100 * place + {max(ordered.count(), 1)} - 1) div {max(ordered.count(), 1)} as int)")
    groups = (ordered.join(firsts, "part").withColumn("place", place).groupBy(percentile.alias("percentile"))
              .agg(F.count(F.lit(1)).alias("n_clients"), F.sum("debt").alias("debt"),
                   F.sum(F.when(F.col("Y") == 1, F.col("debt")).otherwise(0.0)).alias("default_debt")))
    so_far = Window.orderBy("percentile")
    everyone = so_far.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    shares = [F.when(F.sum(c).over(everyone) != 0, F.when(F.col("percentile") == F.max("percentile").over(everyone), 1.0).otherwise(
        rate(F.sum(c).over(so_far), F.sum(c).over(everyone)))).alias(f"{c}_share") for c in ("debt", "default_debt")]
    return groups.select("percentile", "n_clients", "debt", "default_debt", *shares)


def client_version_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every state of each client's record with the time it held, written as a table keyed by ID and version.

    Only clients with deliveries are ordered in time; all others have one version.
    """
    columns = schema.CLIENT_COLUMNS
    loaded = parser.parse(read_delivery_lines(spark, tables_dir)).loaded
    updates = loaded.groupBy(F.col("ID").alias("_id"), "received_at").agg(
        F.max_by(F.struct(*columns, "file_name"), F.struct("file_name", "line_no")).alias("_row"))
    updates = write_table(updates.select("_row.*", "received_at").select(
        *columns, F.col("received_at").alias("valid_from"), F.col("file_name").alias("source")), fresh_folder(spark, "client_states"))
    base = base_rows(read_clients(spark, tables_dir)).select(*columns, F.lit(None).cast("timestamp").alias("valid_from"), "source")
    updated = write_table(updates.select("ID").distinct(), fresh_folder(spark, "updated_clients"))
    if updated.count() <= MAX_BROADCAST_KEYS:
        updated = F.broadcast(updated)
    order = Window.partitionBy("ID").orderBy(F.asc_nulls_first("valid_from"))
    state = F.struct(*columns)
    states = base.join(updated, "ID", "left_semi").unionByName(updates).withColumn("_before", F.lag(state).over(order))
    changed = states.where(~state.eqNullSafe(F.col("_before"))).drop("_before")
    changed = changed.select(*columns, F.row_number().over(order).alias("version"), "valid_from", F.lead("valid_from").over(order).alias("valid_to"), "source")
    single = base.join(updated, "ID", "left_anti").select(
        *columns, F.lit(1).alias("version"), "valid_from", F.lit(None).cast("timestamp").alias("valid_to"), "source")
    return write_table(changed.unionByName(single), fresh_folder(spark, "client_versions"))


def scored_applicants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """New applicants with the factors of their attributes, their default probability, and their outcome Y where it is known since.

    Applicants are delivered clients that the client file lacks. The scorecard, one factor per attribute value, is written first.
    """
    known_ids = read_clients(spark, tables_dir).select("ID").where("ID is not null").distinct()
    merged = merged_clients(spark, tables_dir, winning_updates(spark, tables_dir))
    applicants = merged.where(F.col("source") != BASE_SOURCE).join(known_ids, "ID", "left_anti").select("ID", "Y", *APPLICATION_COLUMNS)
    clients = merged.where("Y in (0, 1)").join(known_ids, "ID", "left_semi")
    n, d = clients.agg(F.count(F.lit(1)), F.coalesce(F.sum("Y"), F.lit(0))).first()
    o = n - d
    odds = d / o if d and o else None
    counts = default_rates(clients, list(APPLICATION_COLUMNS), "Y")
    factor = F.lit(None).cast("double") if odds is None else (
        (F.col("n_defaults") + PRIOR_CLIENTS * d / n) / (F.col("n_clients") - F.col("n_defaults") + PRIOR_CLIENTS * o / n) / odds)
    card = write_table(counts.select("feature", "value", factor.alias("factor")), fresh_folder(spark, "scorecard"))
    for column, name in APPLICATION_COLUMNS.items():
        values = card.where(F.col("feature") == column).select(F.col("value").alias("_value"), F.col("factor").alias(name))
        applicants = applicants.join(values, F.col(column).cast("double").eqNullSafe(F.col("_value")), "left").drop("_value")
    unseen = F.lit(None if odds is None else 1.0).cast("double")
    scored = applicants.select("ID", "Y", *[F.coalesce(F.col(name), unseen).alias(name) for name in APPLICATION_COLUMNS.values()])
    weight = F.lit(odds).cast("double")
    for name in APPLICATION_COLUMNS.values():
        weight = weight * F.col(name)
    return scored.withColumn("default_probability", weight / (1 + weight))


def application_scorecard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Default probability of new applicants from what known clients with the same attributes did."""
    return scored_applicants(spark, tables_dir).drop("Y")


def approval_cutoffs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each cut-off in percent: the applicants whose default probability it accepts, and how they and the others turned out."""
    applicants = scored_applicants(spark, tables_dir).where("default_probability is not null")
    p, near = F.col("default_probability"), F.ceil(F.col("default_probability") * 100)
    lowest = F.when(p <= (near - 1) / 100, near - 1).when(p > near / 100, near + 1).otherwise(near)  # the first cut-off that accepts it
    known = F.col("Y").isin(0, 1)
    groups = applicants.groupBy(lowest.cast("int").alias("cutoff")).agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("Y") == 1).alias("d"), F.count_if(F.col("Y") == 0).alias("o"), F.sum(F.when(known, p)).alias("p"))
    cutoffs = spark.range(101).select(F.col("id").cast("int").alias("cutoff")).join(groups, "cutoff", "left")
    so_far = Window.orderBy("cutoff").rowsBetween(Window.unboundedPreceding, 0)  # 101 rows
    rest = Window.orderBy("cutoff").rowsBetween(1, Window.unboundedFollowing)

    def total(column: str, over) -> Column:
        return F.coalesce(F.sum(column).over(over), F.lit(0))

    granted = total("d", so_far) + total("o", so_far)
    return cutoffs.select("cutoff", total("n", so_far).alias("n_granted"), total("d", so_far).alias("n_defaults"), total("o", rest).alias("n_good_denied"),
                          rate(total("d", so_far), granted).alias("default_rate"), rate(total("p", so_far), granted).alias("expected_rate"))
