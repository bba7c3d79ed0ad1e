"""SparkSession helpers for tests."""

from collections.abc import Callable, Mapping
from contextlib import contextmanager
from uuid import uuid4

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

from wardledger import build_session
from wardledger.operators.skew import HOT_KEY_ROWS

LARGE_TABLE_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    HOT_KEY_ROWS: "20",
}


def start_test_session() -> SparkSession:
    settings = {
        "spark.sql.shuffle.partitions": "8",
        # Results must not depend on the time zone, so use one with daylight saving and a 45-minute offset.
        "spark.sql.session.timeZone": "Pacific/Chatham",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
        "spark.ui.showConsoleProgress": "false",
    }
    spark = build_session("local[*]", settings)
    spark.sparkContext.setLogLevel("OFF")
    return spark


@contextmanager
def session_settings(spark: SparkSession, settings: Mapping[str, str]):
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def collect_stage_metrics(spark: SparkSession, action: Callable[[], object]) -> list:
    """Run `action` and return Spark's metrics for each stage it triggers."""
    context, tag = spark.sparkContext, uuid4().hex
    context.addJobTag(tag)
    try:
        action()
    finally:
        context.removeJobTag(tag)
    context._jsc.sc().listenerBus().waitUntilEmpty()
    jobs = map(
        context.statusTracker().getJobInfo,
        context._jsc.sc().statusTracker().getJobIdsForTag(tag),
    )
    status_store = context._jsc.sc().statusStore()
    stages = []
    for stage_id in {stage_id for job in jobs for stage_id in job.stageIds}:
        try:
            stages.append(status_store.lastStageAttempt(stage_id))
        except Py4JJavaError as error:
            # In a long session the status store evicts skipped stages first. They ran no tasks, so ignore them.
            if "No stage with id" not in str(error):
                raise
    assert stages
    return stages
