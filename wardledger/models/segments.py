"""Patient segmentation by recency, frequency and monetary value (RFM)."""

from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    datediff,
    format_string,
    greatest,
    lit,
    log,
    log1p,
    rint,
    stddev_pop,
    struct,
)

from wardledger.defaults import LAST_CLOSED_DAY, REPORTING_YEAR
from wardledger.functions.dates import date_literal, to_day
from wardledger.functions.money import sum_or_zero
from wardledger.operators.skew import skew_aware_join, materialize_for_join
from wardledger.periods import Period
from wardledger.plans.encounters import visits
from wardledger.plans.followup import (
    EXAMPLE_LINKS,
    FOLLOWUP_COLUMNS,
    ResultLinks,
    build_followup_rows,
)
from wardledger.plans.services import sum_encounter_charges
from wardledger.sources.tables import Source, open_tables
from wardledger.storage import materialize

_CELLS_PER_DEVIATION = 20
_TRAINING_SEEDS = (1, 2, 3)
_MAX_ITERATIONS = 30
_TOLERANCE = 0.005


def patient_segments(
    spark: SparkSession,
    source: Source,
    run_day: date = LAST_CLOSED_DAY,
    segments: int = 5,
) -> DataFrame:
    """Return each patient's days since the last visit, visit count and spending, with a k-means `segment_no`.

    Centroids are fitted on a fine grid weighted by patient count, so iteration cost does not depend on the number
    of patients. The lowest-cost model across several seeds assigns each patient to the nearest centroid.
    """
    tables = open_tables(spark, source)
    patients = materialize(
        visits(tables.encounters)
        .join(sum_encounter_charges(tables.service_lines), "encounter_id", "left")
        .groupBy("patient_id")
        .agg(
            datediff(date_literal(run_day), F.max(to_day("admitted_at"))).alias(
                "recency_days"
            ),
            count("*").alias("visit_count"),
            sum_or_zero("net").alias("net"),
        )
    )
    scaled_features = _standardize(
        patients,
        [col("recency_days"), log("visit_count"), log1p(greatest("net", lit(0)))],
    )
    cell = array(
        *(
            rint(feature * _CELLS_PER_DEVIATION) / _CELLS_PER_DEVIATION
            for feature in scaled_features
        )
    )
    grid = materialize(patients.groupBy(cell.alias("cell")).count().orderBy("cell"))
    if grid.count() < 2:
        return patients.withColumn("segment_no", lit(0))

    grid = grid.withColumn("features", array_to_vector("cell"))
    kmeans = KMeans(
        k=segments,
        weightCol="count",
        predictionCol="segment_no",
        maxIter=_MAX_ITERATIONS,
        tol=_TOLERANCE,
    )
    best_model = min(
        (kmeans.setSeed(seed).fit(grid) for seed in _TRAINING_SEEDS),
        key=lambda model: model.summary.trainingCost,
    )
    return best_model.transform(
        patients.withColumn("features", array_to_vector(array(*scaled_features)))
    ).drop("features")


def describe_segments(segmented: DataFrame) -> DataFrame:
    """Label each segment with its patient averages, e.g. "1.2 visits, last 45 days ago, 850,000 spent"."""
    averages = (
        avg(name).cast("double") for name in ("visit_count", "recency_days", "net")
    )
    name = format_string("%.1f visits, last %.0f days ago, %,.0f spent", *averages)
    return segmented.groupBy("segment_no").agg(name.alias("segment_name"))


def segmented_call_list(
    spark: SparkSession,
    source: Source,
    period: Period = REPORTING_YEAR,
    run_day: date = LAST_CLOSED_DAY,
    links: ResultLinks = EXAMPLE_LINKS,
) -> DataFrame:
    """Return the call list with `segment_code` and `segment_name` populated, to give staff each patient's profile."""
    tables = open_tables(spark, source)
    segmented = patient_segments(spark, tables, run_day)
    with_segment_names = skew_aware_join(
        segmented, materialize_for_join(describe_segments(segmented)), "segment_no"
    )
    patient_labels = with_segment_names.select(
        "patient_id",
        format_string("S%d", "segment_no").alias("segment_code"),
        "segment_name",
    )
    encounter_labels = skew_aware_join(
        tables.encounters.select("encounter_id", "patient_id"),
        patient_labels,
        "patient_id",
    )
    calls = build_followup_rows(tables, period, links).drop(
        "segment_code", "segment_name"
    )
    return skew_aware_join(
        calls, encounter_labels, "encounter_id", keys_from=tables.appointments
    ).select(*FOLLOWUP_COLUMNS)


def _standardize(df: DataFrame, features: list[Column]) -> list[Column]:
    """Scale each feature to zero mean and unit variance. Constant features become 0."""
    moments = df.agg(
        *(struct(avg(feature), stddev_pop(feature)) for feature in features)
    ).first()
    return [
        (feature - mean) / (stddev or 1.0)
        for feature, (mean, stddev) in zip(features, moments)
    ]
