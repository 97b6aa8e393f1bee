from __future__ import annotations

import pytest
from pyspark.sql import DataFrame, SparkSession

from tests.llm.samples import EDGE_CASE_ROWS, documents, with_conflicting_columns


@pytest.fixture
def odd_docs(spark: SparkSession) -> DataFrame:
    return with_conflicting_columns(documents(spark, EDGE_CASE_ROWS))


@pytest.fixture
def no_docs(spark: SparkSession) -> DataFrame:
    return documents(spark, [])
