"""Tests for accessing source and warehouse tables through the Spark catalog."""

from dataclasses import replace
from uuid import uuid4

import pytest
from pyspark.sql import DataFrameWriter

from hearthledger import Sources
from hearthledger.plans.catalog import warehouse_catalog
from hearthledger.plans.giving_model import TABLES
from hearthledger.session import SCAN_BYTES
from hearthledger.sources.schemas import SOURCE_SCHEMAS
from hearthledger.streaming.gifts import stream_channel_feed
from tests.compare import (
    assert_matches_definition,
    run_reference_sql,
    get_physical_plan,
    collect_sorted_rows,
)


@pytest.fixture
def schema(spark, tmp_path) -> str:
    name = f"test_{uuid4().hex}"
    spark.sql(f"CREATE SCHEMA {name} LOCATION '{tmp_path / name}'")
    return name


def register_source_tables(spark, source_dir: str, prefix: str) -> dict[str, str]:
    for name in SOURCE_SCHEMAS:
        spark.catalog.createTable(
            prefix + name, f"{source_dir}/{name}.parquet", "parquet"
        )
    return {name: prefix + name for name in SOURCE_SCHEMAS}


def test_catalog_tables_reflect_latest_run(spark, empty_dir, messy_dir, stored, schema):
    for index, source_dir in enumerate([empty_dir, messy_dir]):
        source_tables = register_source_tables(
            spark, source_dir, f"{schema}.delivery{index}_"
        )
        settings = replace(
            stored, source_tables=source_tables, catalog_prefix=f"{schema}."
        )
        column_stats_df = warehouse_catalog(spark, "no folder", settings)
        for name in TABLES:
            assert_matches_definition(
                spark.newSession().table(f"{schema}.{name}"), name, source_dir
            )

    expected = []
    for name in TABLES:
        columns = zip(
            spark.table(f"{schema}.{name}").dtypes,
            zip(*run_reference_sql(messy_dir, f"FROM {name}").fetchall()),
        )
        for index, ((column, dtype), values) in enumerate(columns, start=1):
            expected.append(
                (
                    name,
                    column,
                    index,
                    dtype,
                    len(values),
                    values.count(None),
                    len(set(values) - {None}),
                )
            )
    assert collect_sorted_rows(column_stats_df) == sorted(expected)


def test_column_stats_use_small_input_splits(
    spark, messy_dir, session_options, monkeypatch
):
    split_size_key = "spark.sql.files.maxPartitionBytes"
    split_sizes = []
    original_write = DataFrameWriter.parquet
    session_options({split_size_key: "1g"})

    def spy_write(writer: DataFrameWriter, *args, **kwargs) -> None:
        if "distinct_count" in writer._df.columns:
            split_sizes.append(spark.conf.get(split_size_key))
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_write)
    column_stats_df = warehouse_catalog(spark, messy_dir)
    assert split_sizes == [str(SCAN_BYTES)] and spark.conf.get(split_size_key) == "1g"
    assert column_stats_df.count() == 55 and "Exchange" not in get_physical_plan(
        column_stats_df
    )


def test_catalog_source_table_can_be_streamed(spark, messy_dir, stored, schema):
    Sources(spark, messy_dir)["tx_data"].write.saveAsTable(f"{schema}.feed")
    channels_df = stream_channel_feed(
        spark, "no folder", replace(stored, source_tables={"tx_data": f"{schema}.feed"})
    )
    assert_matches_definition(channels_df, "stream_channel_feed", messy_dir)
