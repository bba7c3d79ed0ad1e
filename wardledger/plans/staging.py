"""Stage the source data for a report's period before computing the report."""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from wardledger.periods import BATCH_DAYS, Period
from wardledger.plans.needs import REPORT_REQUIREMENTS, ReportRequirements
from wardledger.sinks.editions import get_latest_edition, new_edition
from wardledger.sources.extract import Extract, open_extract
from wardledger.sources.tables import Source, Tables, open_tables
from wardledger.storage import intermediate_scope, create_scratch_folder


@dataclass(frozen=True)
class Staging:
    """The `stage` step of a `ReportJob`: each run writes the report's input data as a new edition under `root`.

    Without a `root`, file sources are read in place and database sources are staged to a temporary extract that does
    not outlive the application. For consistency, an extract is either read from a single database snapshot, which is
    released once the extract is written, or bounded by a single set of high-water marks.
    """

    needs: ReportRequirements
    root: str | None = None
    batch_days: int = BATCH_DAYS

    def __call__(self, source: Tables, period: Period) -> Tables:
        if not self.root and not source.database:
            return source
        root = self.root or create_scratch_folder(source.spark)
        with new_edition(
            source.spark, root
        ) as edition, intermediate_scope(), source.frozen() as snapshot:
            bounded_source = snapshot.up_to_now(self.needs.columns)
            self.needs.stage(
                Extract(
                    bounded_source,
                    self.needs.columns,
                    period,
                    self.batch_days,
                    edition.draft,
                )
            )
        return open_extract(source.spark, edition.path, self.needs.columns)

    def row_counts(self, spark: SparkSession) -> DataFrame:
        """Return the `staged_rows` count for each `table_name` in the latest edition under `root`."""
        staged_tables = open_extract(
            spark, get_latest_edition(spark, self.root), self.needs.columns
        )
        row_count = count("*").alias("staged_rows")
        table_counts = (
            staged_tables[name].agg(lit(name).alias("table_name"), row_count)
            for name in self.needs.columns
        )
        return reduce(DataFrame.union, table_counts)


def open_for_report(
    spark: SparkSession, source: Source, report_name: str, period: Period
) -> Tables:
    """Open the source tables for a built-in report. For a database, extract only the rows and columns the period needs."""
    return Staging(REPORT_REQUIREMENTS[report_name])(open_tables(spark, source), period)
