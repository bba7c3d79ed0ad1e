"""Checks for source data quality issues that would silently cause blanks, dropped lines or wrong totals in reports."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, count_if, isnull, lit, when

from wardledger import rules
from wardledger.functions.dates import is_real
from wardledger.functions.labels import first_matching_label
from wardledger.functions.money import sum_or_zero
from wardledger.operators.skew import skew_aware_join, materialize_for_join
from wardledger.sinks.editions import new_edition
from wardledger.sources.literals import create_literal_df
from wardledger.sources.tables import Source, Tables, open_tables
from wardledger.storage import resolve_output_path

ACCEPTED = "ok"

# Maps each parent table to the (child table, column) pairs that reference its id.
FOREIGN_KEYS = {
    "encounters": [
        ("service_lines", "encounter_id"),
        ("treatments", "encounter_id"),
        ("appointments", "encounter_id"),
        ("pharmacy_bills", "encounter_id"),
        ("receptions", "encounter_id"),
    ],
    "charts": [
        ("service_lines", "chart_id"),
        ("treatments", "chart_id"),
        ("appointments", "chart_id"),
        ("exams", "chart_id"),
        ("encounters", "exam_chart_id"),
    ],
    "invoices": [("service_lines", "invoice_id")],
    "treatments": [("pharmacy_bills", "treatment_id")],
    "pharmacy_bills": [("pharmacy_lines", "bill_id")],
}


def _build_failure_conditions() -> dict[str, Column]:
    imbalance = col("total") - sum(
        map(col, ("other_funding", "insurer_pay", "co_pay", "self_pay"))
    )
    return {
        "no_encounter": isnull("encounter_id") | col("_orphan"),
        "no_time": ~is_real("performed_at"),
        "missing_amount": isnull("quantity") | imbalance.isNull(),
        "unbalanced": imbalance != 0,
    }


def with_validation_verdict(
    service_lines: DataFrame, encounters: DataFrame
) -> DataFrame:
    """Add `verdict`: the line's first failed validation check, or `ACCEPTED`.

    Lines are joined only to the orphaned encounter ids. That set is small, so the lines need no shuffle.
    """
    orphan_ids = (
        service_lines.select("encounter_id")
        .distinct()
        .join(encounters, "encounter_id", "left_anti")
    )
    orphans = materialize_for_join(orphan_ids).withColumn("_orphan", lit(True))
    verdict = first_matching_label(_build_failure_conditions(), ACCEPTED)
    return skew_aware_join(service_lines, orphans, "encounter_id").select(
        *service_lines.columns, verdict.alias("verdict")
    )


def quarantine_lines(tables: Tables, root: str) -> tuple[DataFrame, DataFrame]:
    """Write the `accepted` and `quarantine` tables as a new edition under `root`, and return them.

    Together they contain every service line. Quarantined lines retain the `verdict` column.
    """
    validated = with_validation_verdict(tables.service_lines, tables.encounters)
    is_accepted = col("verdict") == ACCEPTED
    outputs = {
        "accepted": validated.where(is_accepted).drop("verdict"),
        "quarantine": validated.where(~is_accepted),
    }
    with new_edition(tables.spark, root) as edition:
        for name, df in outputs.items():
            df.write.parquet(f"{edition.draft}/{name}")
    accepted, quarantined = (
        tables.spark.read.schema(df.schema).parquet(f"{edition.path}/{name}")
        for name, df in outputs.items()
    )
    return accepted, quarantined


def validate_service_lines(
    spark: SparkSession, source: Source, root: str | None = None
) -> DataFrame:
    """Quarantine invalid service lines, and return the count and total amount of written lines per verdict."""
    accepted, quarantined = quarantine_lines(
        open_tables(spark, source), resolve_output_path(spark, "validated_lines", root)
    )
    written_lines = (
        accepted.withColumn("verdict", lit(ACCEPTED))
        .unionByName(quarantined)
        .withColumn("stored", lit(True))
    )
    verdicts = create_literal_df(
        spark,
        [(verdict,) for verdict in (*_build_failure_conditions(), ACCEPTED)],
        "verdict string",
    )
    per_verdict = written_lines.unionByName(verdicts, allowMissingColumns=True).groupBy(
        "verdict"
    )
    return per_verdict.agg(
        count("stored").alias("line_count"), sum_or_zero("total").alias("total_amount")
    )


def broken_reference_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Check referential integrity by counting unset and orphaned references for each of the `FOREIGN_KEYS`."""
    tables = open_tables(spark, source)
    group_keys = ["child_table", "child_column"]
    all_foreign_keys = create_literal_df(
        spark, sum(FOREIGN_KEYS.values(), []), "child_table string, child_column string"
    )
    id_counts = reduce(
        DataFrame.unionByName,
        (_count_foreign_key_values(tables, parent) for parent in FOREIGN_KEYS),
    )

    is_unset = coalesce("id", lit(rules.NO_ID)) == rules.NO_ID
    is_orphan = ~is_unset & isnull("exists")
    return (
        id_counts.unionByName(all_foreign_keys, allowMissingColumns=True)
        .groupBy(*group_keys)
        .agg(
            sum_or_zero("count", "long").alias("row_count"),
            sum_or_zero(when(is_unset, col("count")), "long").alias("unset_rows"),
            sum_or_zero(when(is_orphan, col("count")), "long").alias("orphan_rows"),
            count_if(is_orphan).alias("orphan_ids"),
        )
    )


def _count_foreign_key_values(tables: Tables, parent: str) -> DataFrame:
    """Count rows per value of each foreign key to `parent`, and flag the values that exist using a single join."""
    references = (
        tables[child].select(lit(child), lit(column), column)
        for child, column in FOREIGN_KEYS[parent]
    )
    child_ids = reduce(DataFrame.union, references).toDF(
        "child_table", "child_column", "id"
    )
    parent_ids = (
        tables[parent].select(tables[parent].columns[0], lit(True)).toDF("id", "exists")
    )
    return child_ids.groupBy(*child_ids.columns).count().join(parent_ids, "id", "left")
