"""SQL catalog integration: read sources by name, publish warehouse tables and profile their columns."""

from __future__ import annotations

from dataclasses import replace
from functools import reduce
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from hearthledger.functions.expressions import aliased_columns
from hearthledger.plans.giving_model import TABLES
from hearthledger.plans.nightly import nightly_refresh
from hearthledger.session import bounded_tasks
from hearthledger.settings import DEFAULTS, Settings
from hearthledger.sources.extracts import Sources
from hearthledger.sources.schemas import SOURCE_SCHEMAS
from hearthledger.sources.scratch import stage


def warehouse_catalog(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Rebuild the five tables from named sources, publish them to the catalog, and profile every column.

    ``settings.source_tables`` gives the source table names; omitted sources get a temporary view over
    ``source_dir``. An unknown name, a missing column or a type mismatch fails the job before it publishes
    anything. Table names are prefixed with ``settings.catalog_prefix``, and profiling reads them via the catalog.
    """
    if settings.catalog_prefix is None:
        raise ValueError("a catalog needs a catalog_prefix, even if empty")
    sources = Sources(spark, source_dir, settings)
    sources.check()
    views = {
        name: f"{name}_{uuid4().hex}"
        for name in SOURCE_SCHEMAS
        if name not in settings.source_tables
    }
    try:
        for name, view in views.items():
            sources[name].createTempView(view)
        nightly_refresh(
            spark,
            source_dir,
            replace(settings, source_tables={**settings.source_tables, **views}),
        )
    finally:
        for view in views.values():
            spark.catalog.dropTempView(view)
    profiles = (
        _profile_table(name, spark.table(settings.catalog_prefix + name))
        for name in TABLES
    )
    # Each task holds the distinct values of every column in its split, so materialise while splits are small.
    with bounded_tasks(spark):
        return stage(reduce(DataFrame.unionByName, profiles))


def _profile_table(table_name: str, df: DataFrame) -> DataFrame:
    """Compute row, null and distinct counts per column in one pass. Partial aggregation avoids skew on common values."""
    column_specs = [
        (ordinal, *column) for ordinal, column in enumerate(df.dtypes, start=1)
    ]
    stack_args = ", ".join(
        f"{ordinal}, string({name})" for ordinal, name, _ in column_specs
    )
    grouped_values = df.selectExpr(
        f"stack({len(column_specs)}, {stack_args}) AS (column_no, value)"
    ).groupBy("column_no", "value")
    count_exprs = {
        "row_count": "sum(n)",
        "null_count": "sum(nvl2(value, 0, n))",
        "distinct_count": "count(value)",
    }
    column_stats = (
        grouped_values.agg(*aliased_columns(n="count(*)"))
        .groupBy("column_no")
        .agg(*aliased_columns(**count_exprs))
    )

    values_sql = ", ".join(
        f"('{table_name}', '{name}', {ordinal}, '{data_type}')"
        for ordinal, name, data_type in column_specs
    )
    schema_df = df.sparkSession.sql(
        f"VALUES {values_sql} AS (table_name, column_name, column_no, data_type)"
    )
    zero_filled_counts = aliased_columns(
        **{name: f"coalesce({name}, 0)" for name in count_exprs}
    )
    return schema_df.join(column_stats, "column_no", "left").select(
        *schema_df.columns, *zero_filled_counts
    )
