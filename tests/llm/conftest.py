"""A small session for the text operators; their rows are built by the tests."""

import pytest
from pyspark.sql import SparkSession


@pytest.fixture(scope="session")
def frame(spark: SparkSession):
    def build(rows, schema):
        return spark.createDataFrame(rows, schema).repartition(3)

    return build
