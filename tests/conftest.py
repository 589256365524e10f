import pytest
from pyspark.sql import SparkSession

from tests.builders import configured
from tickloom.operators.series import BLOCK_ROWS_SETTING

# Tests run thousands of tiny jobs. These settings reduce per-job overhead without affecting query plans.
_FAST_STARTUP_CONF = {
    "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=768m",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.ui.retainedExecutions": "10",
    "spark.ui.showConsoleProgress": "false",
}


@pytest.fixture(scope="session")
def spark():
    # A time zone with a half-hour offset and DST exposes results that depend on the session time zone.
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/St_Johns")
        .config("spark.driver.memory", "6g")
        .config("spark.ui.enabled", "false")
        .config("spark.stage.maxConsecutiveAttempts", "100")
        .config(map=_FAST_STARTUP_CONF)
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def small_blocks(spark):
    """Lower the block size so that series longer than about 40 rows are split across tasks."""
    with configured(spark, {BLOCK_ROWS_SETTING: 40}):
        yield


@pytest.fixture(params=["whole", "cut"])
def any_blocks(request):
    """Run a test once with one block per series, and once with longer series split into multiple blocks."""
    if request.param == "cut":
        request.getfixturevalue("small_blocks")
