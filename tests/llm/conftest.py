from __future__ import annotations

import pytest

from tests.llm import rows


@pytest.fixture(scope="session")
def docs(spark):
    return spark.createDataFrame(rows.documents(), rows.SCHEMA).repartition(3).cache()


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], rows.SCHEMA)
