"""CSV I/O: ingest gift system extracts into a typed table and export lists."""

from __future__ import annotations

from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from hearthledger.functions.expressions import literal, aliased_columns
from hearthledger.functions.text import matches
from hearthledger.sources.files import Folder
from hearthledger.sources.schemas import AMOUNT, DAY, GIFT_KEY, NUMBER, SOURCE_SCHEMAS
from hearthledger.sources.scratch import staged_briefly
from hearthledger.sources.warehouse import StoredTable, Warehouse

# UTF-8 CSV with a header. Quotes are escaped by doubling, and a quoted value may span lines.
# An empty field is null, while "" is an empty string. Whitespace is preserved.
CSV_DIALECT = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Required format for each data type. A cast alone would accept '2024-7' and round '1.005'.
_TYPE_PATTERNS = {
    DAY: "[0-9]{4}-[0-9]{2}-[0-9]{2}",
    AMOUNT: r"[+-]?[0-9]+(\.[0-9]{1,2}0*)?",
    NUMBER: "[+-]?[0-9]+",
}

_EXPORT_MARKER = "_export"
_SPARE_FIELDS = 18

_SCHEMA = SOURCE_SCHEMAS["gift_details"]
# Fields to validate, in order. Only the first failure is reported.
_CHECKED_FIELDS = (
    "gift_dt",
    "gift_amt",
    "gift_amt_entry",
    "gift_no",
    "pledge_gift_no",
    "session_no",
)


class LoadedExtract(NamedTuple):
    """Valid typed rows, and quarantined rows with ``bad_field``, ``reason``, ``raw_text`` and ``file``."""

    gifts: StoredTable
    quarantine: StoredTable

    def outcomes(self) -> DataFrame:
        """Return every row of the extract with its ``outcome``. Unparseable values are null."""
        loaded = self.gifts.read().selectExpr(
            "*", "'loaded' AS outcome", "string(NULL) AS bad_field"
        )
        quarantined = self.quarantine.read().selectExpr(
            *_SCHEMA.names, "'quarantined' AS outcome", "bad_field"
        )
        return loaded.unionByName(quarantined)


def load_gift_extract(
    spark: SparkSession, extract_dir: str, warehouse: Warehouse
) -> LoadedExtract:
    """Overwrite the ``gift_details`` and ``gift_details_quarantine`` tables from a full extract.

    Records may end in LF or CRLF. An invalid header in any file fails the load before either table is
    modified. Jobs read the loaded table when ``Settings.source_tables`` maps ``gift_details`` to itself.
    """
    with staged_briefly(
        _parse_records(_read_records(spark, extract_dir)), spark
    ) as records:
        header_checks = records.groupBy("file").agg(
            *aliased_columns(headed="min_by(is_header, record_no)")
        )
        if failed_check := header_checks.filter("NOT headed").first():
            raise ValueError(
                f"the header does not conform to the declared columns in {failed_check.file}"
            )
        data_rows = records.filter("NOT is_header").drop("is_header", "record_no")
        quarantine = warehouse.table("gift_details_quarantine").replace(
            data_rows.filter("bad_field IS NOT NULL")
        )
        gifts = warehouse.table("gift_details").replace(
            data_rows.filter("bad_field IS NULL").select(*_SCHEMA.names)
        )
    return LoadedExtract(gifts, quarantine)


def export_list(
    df: DataFrame, warehouse: Warehouse, name: str, folder_by: str
) -> DataFrame:
    """Replace the warehouse directory ``name`` with a CSV export of ``df`` and read it back.

    Every field is quoted to preserve leading zeros in IDs. Files are written to a staging directory,
    which is moved into place once complete. The previous export is moved to the warehouse's
    ``_archive`` directory as an audit trail of what was sent.
    """
    spark = df.sparkSession
    options = {**CSV_DIALECT, "quoteAll": "true"}
    target_dir = Folder(spark, f"{warehouse.location}/{name}")
    if target_dir.exists() and not target_dir.holds(_EXPORT_MARKER):
        raise FileExistsError(f"{target_dir.location} is not an earlier export")
    staging_dir = Folder(spark, f"{warehouse.location}/_drafts/{name}-{uuid4().hex}")
    df.write.partitionBy(folder_by).options(**options).csv(staging_dir.location)
    staging_dir.create_text(_EXPORT_MARKER, name)
    if target_dir.exists():
        target_dir.move_to(f"{warehouse.location}/_archive/{name}-{uuid4().hex}")
    staging_dir.move_to(target_dir.location)
    return (
        spark.read.schema(df.schema)
        .options(**options)
        .csv(target_dir.location)
        .select(*df.columns)
    )


def _read_records(spark: SparkSession, extract_dir: str) -> DataFrame:
    """Read all records, including headers, as string fields plus ``raw_text``, ``file`` and ``record_no``."""
    # Spark only exposes raw text for corrupt records, so pad the schema with extra fields to force a
    # mismatch. If a record does match the padded field count, its text is rebuilt with to_csv.
    fields = [*_SCHEMA.names, *(f"_spare_{i}" for i in range(_SPARE_FIELDS))]
    schema = StructType(
        [StructField(name, StringType()) for name in [*fields, "_misfit"]]
    )
    # The default nullValue is the empty string, which would also turn "" into null. Use one that never matches.
    options = {
        **CSV_DIALECT,
        "header": "false",
        "nullValue": uuid4().hex,
        "columnNameOfCorruptRecord": "_misfit",
    }
    # If this is unset, the parser defaults it to NUL and drops that character from some quoted values.
    options["charToEscapeQuoteEscaping"] = '"'
    metadata_cols = aliased_columns(
        raw_text=f"coalesce(_misfit, to_csv(struct({', '.join(fields)})))",
        file="_metadata.file_path",
        record_no="monotonically_increasing_id()",
    )
    records = (
        spark.read.schema(schema)
        .options(**options)
        .csv(extract_dir)
        .select("*", *metadata_cols)
        .filter("raw_text != ''")
    )
    *leading_cols, last_col = _SCHEMA.names
    # Splitting on LF preserves line breaks inside quotes, but leaves a trailing CR on an unquoted last field.
    strip_cr_expr = rf"""if(endswith(raw_text, '"'), {last_col}, nullif(regexp_replace({last_col}, r'\r\z', ''), ''))"""
    return records.select(
        *leading_cols,
        *aliased_columns(**{last_col: strip_cr_expr}),
        "raw_text",
        "file",
        "record_no",
    )


def _cast_field(field: StructField) -> str:
    if field.dataType not in _TYPE_PATTERNS:
        return field.name
    cast_expr = f"try_cast({field.name} AS {field.dataType.simpleString()})"
    return (
        f"if({matches(field.name, _TYPE_PATTERNS[field.dataType])}, {cast_expr}, NULL)"
    )


def _parse_records(records: DataFrame) -> DataFrame:
    delimiter_count = """regexp_count(regexp_replace(raw_text, '(?<![^,])"(?:[^"]++|"")*+"', ''), ',')"""
    error_cases = [
        f"WHEN {delimiter_count} != {len(_SCHEMA) - 1} THEN array('record', 'wrong number of fields')"
    ]
    for name in _CHECKED_FIELDS:
        reason = f"{name} is not a valid {_SCHEMA[name].dataType.simpleString()}"
        expects_value = "true" if name in GIFT_KEY else f"{name} IS NOT NULL"
        error_cases.append(
            f"WHEN typed.{name} IS NULL AND {expects_value} THEN array('{name}', {literal(reason)})"
        )
    typed_fields = ", ".join(
        f"{_cast_field(field)} AS {field.name}" for field in _SCHEMA
    )
    matches_header = " AND ".join(
        f"lower({name}) <=> '{name}'" for name in _SCHEMA.names
    )
    error_cols = aliased_columns(
        bad_field="fault[0]", reason="fault[1]", raw_text="nvl2(fault, raw_text, NULL)"
    )
    return (
        records.select("*", *aliased_columns(typed=f"struct({typed_fields})"))
        .select("*", *aliased_columns(fault=f"CASE {' '.join(error_cases)} END"))
        .select(
            "typed.*",
            *error_cols,
            "file",
            "record_no",
            *aliased_columns(is_header=f"{matches_header} AND fault[0] != 'record'"),
        )
    )
