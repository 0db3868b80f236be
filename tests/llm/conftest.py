"""Shared fixtures that build small corpora for the text operator tests."""

import os
from collections.abc import Callable, Sequence

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from sparestock.llm.frames import BROADCAST_SETTING
from sparestock.sources.tables import create_small_df
from tests.llm.corpora import CONFLICTING_COLUMN_NAMES


@pytest.fixture(scope="session")
def tokenizer_dir() -> str:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.fail("set TOKENIZER_DIR to the folder that holds the tokenizer files")
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="session")
def table(spark) -> Callable[[Sequence[Sequence], str], DataFrame]:
    """Return a factory for DataFrames with three partitions.

    Extra columns are added whose names collide with the operators' intermediate columns.
    """

    def create_df(rows: Sequence[Sequence], schema: str) -> DataFrame:
        df = create_small_df(spark, rows, schema).repartition(3)
        extra_columns = [
            name for name in CONFLICTING_COLUMN_NAMES if name not in df.columns
        ]
        return df.withColumns({name: lit("mine") for name in extra_columns})

    return create_df


@pytest.fixture(scope="session")
def documents(table) -> Callable[[Sequence[Sequence]], DataFrame]:
    return lambda rows: table(list(rows), "doc_id long, text string")


@pytest.fixture(params=["broadcast", "shuffled"])
def either_join(request, setting) -> None:
    """Run a test with broadcast joins, and again with the shuffle joins used for large tables."""
    if request.param == "shuffled":
        setting("spark.sql.autoBroadcastJoinThreshold", "-1")
        setting(BROADCAST_SETTING, "-1")
