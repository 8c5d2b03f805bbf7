"""Local Spark session shared by the tests."""

from contextlib import chdir

from pyspark.sql import SparkSession

from hemicycle.session import build_session


def start_session(shared_dir: str) -> SparkSession:
    spark_conf = {
        "spark.checkpoint.dir": shared_dir,
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        # The synthetic feed spans a DST transition in this time zone, which must not affect results.
        "spark.sql.session.timeZone": "Europe/Athens",
    }
    # Start outside the project root so Python workers cannot import the package, as on a cluster.
    with chdir(shared_dir):
        spark = build_session("local[*]", spark_conf)
    spark.sparkContext.setLogLevel("ERROR")
    return spark
