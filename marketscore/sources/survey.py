"""The vendor survey table: its readers and the types of its columns.

A table's own columns decide which items and options exist. Their types are declared,
by the known form or by name pattern, so a malformed export cannot change a
column's type and with it a score.
"""

from __future__ import annotations

import json
import re

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketscore.session import read_table, table_path
from marketscore.spec import DEFAULT_SPEC, ScoreSpec

# Select-many questions and their options, in export order.
OPTION_FAMILIES: dict[str, tuple[str, ...]] = {
    "accessibility_physical": (
        "curfew", "checkpoints", "flooding", "long_distance", "insecurity_route",
        "hazardous_roads", "hazardous_buildings", "prefer_not_answer", "no_issues", "dont_know",
    ),
    "accessibility_safety": ("theft", "violence", "harassment", "armed_presence", "no_issues", "dont_know"),
    "affordability_financial": ("no_credit", "high_fees", "no_bank_access", "cash_shortage", "no_issues", "dont_know"),
    "resilience_supply_chain": (
        "transport_cost", "fuel_shortage", "border_closure", "supplier_shortage", "no_difficulties", "dont_know",
    ),
    "modalities_which": (
        "cash_local", "cash_foreign", "mobile_money", "bank_transfer", "voucher", "credit", "dont_know",
    ),
}

# Items asked with availability, price, stock and restock time (rice_wholesale is a
# wholesale copy that scoring ignores), then items with availability and price only.
STOCKED_ITEMS: tuple[str, ...] = (
    "sorghum", "maize_grain", "rice", "rice_wholesale", "wheat_flour", "beans", "cooking_oil",
    "brown_sugar", "sugar",
)
PRICED_ITEMS: tuple[str, ...] = ("salt", "soap", "jerrycan", "charcoal")
# Asked for availability only: goods without a price, a currency and a summary.
AVAILABILITY_ONLY: tuple[str, ...] = ("firewood", "usd", "summary")

S, I, D = T.StringType(), T.IntegerType(), T.DoubleType()


def _options(family: str) -> list[T.StructField]:
    return [T.StructField(family, S)] + [T.StructField(f"{family}_{o}", I) for o in OPTION_FAMILIES[family]]


def survey_schema() -> T.StructType:
    """Declared schema of the vendor survey export."""
    fields = [
        T.StructField("submission_id", T.LongType()),
        T.StructField("interview_uuid", S),
        T.StructField("survey_round", S),
        T.StructField("start_time", T.TimestampType()),
        T.StructField("end_time", T.TimestampType()),
        T.StructField("submission_time", T.TimestampType()),
        T.StructField("collection_date", T.DateType()),
        T.StructField("enumerator_code", S),
        T.StructField("country", S),
        T.StructField("state", S),
        T.StructField("county", S),
        T.StructField("location", S),
        T.StructField("vendor_type", S),
        T.StructField("vendor_gender", S),
    ]
    fields += _options("accessibility_physical")
    fields.append(T.StructField("accessibility_social_access", S))
    fields += _options("accessibility_safety")
    for item in STOCKED_ITEMS:
        fields += [
            T.StructField(f"{item}_available", S),
            T.StructField(f"{item}_price_unit_ssp", D),
            T.StructField(f"{item}_stock_current", D),
            T.StructField(f"{item}_restock_duration", D),
        ]
    for item in PRICED_ITEMS:
        fields += [T.StructField(f"{item}_available", S), T.StructField(f"{item}_price_unit_ssp", D)]
    fields += [T.StructField(f"{item}_available", S) for item in AVAILABILITY_ONLY]
    fields += _options("affordability_financial")
    fields += [
        T.StructField("affordability_price_volatility", S),
        T.StructField("food_supplier_local_single", S),
        T.StructField("food_supplier_imported_single", S),
        T.StructField("nfi_supplier_single", S),
    ]
    fields += _options("resilience_supply_chain")
    fields.append(T.StructField("infrastructure_storage", S))
    fields += _options("modalities_which")
    fields.append(T.StructField("enumerator_notes", S))
    return T.StructType(fields)


def store_columns(spark: SparkSession, path: str, schema: T.StructType) -> None:
    """Add columns to the catalogue beside the survey table at ``path``, which spares readers the files' footers."""
    known = stored_columns(spark, path) or T.StructType([])
    new = [field for field in schema if field.name not in known.names]
    if new:
        row = [(T.StructType([*known, *new]).json(),)]
        spark.createDataFrame(row, "columns string").coalesce(1).write.mode("overwrite").parquet(f"{path.rstrip('/')}.columns")


def stored_columns(spark: SparkSession, path: str) -> T.StructType | None:
    """The catalogued columns of the survey table at ``path``, or None for a table without a catalogue."""
    try:
        row = spark.read.schema("columns string").parquet(f"{path.rstrip('/')}.columns").first()
    except AnalysisException:
        return None
    return T.StructType.fromJson(json.loads(row[0])) if row else None


def stored_survey_schema(spark: SparkSession, path: str, spec: ScoreSpec = DEFAULT_SPEC) -> T.StructType:
    """The columns that the table at ``path`` has, with declared types.

    Columns of the known form have its types. Others are double if named like a price,
    stock or restock time, int if named like an option, and else as stored. They come from
    the catalogue that ingesting keeps. For a table without one, the columns of all files are merged.
    """
    stored = stored_columns(spark, path) or spark.read.option("mergeSchema", True).parquet(path).schema
    known = {f.name: f for f in survey_schema()}
    families = (spec.physical, spec.safety, spec.financial, spec.supply_chain, spec.payment)

    def declared(field: T.StructField) -> T.StructField:
        name = field.name
        if name in known:
            return known[name]
        if spec.price_marker in name or name.endswith((spec.stock_suffix, spec.duration_suffix)):
            return T.StructField(name, D)
        if any(name.startswith(f.prefix + spec.separator) for f in families):
            return T.StructField(name, I)
        return field

    return T.StructType([declared(field) for field in stored])


def read_survey(spark: SparkSession, data_dir: str, schema: T.StructType | None = None) -> DataFrame:
    """The survey table of a data folder with all columns it has."""
    schema = schema or stored_survey_schema(spark, table_path(data_dir, "vendor_interviews"))
    return read_table(spark, data_dir, "vendor_interviews", schema)


def read_survey_columns(spark: SparkSession, data_dir: str) -> list[str]:
    """Column names as stored in the table itself (reads the footer only)."""
    return read_table(spark, data_dir, "vendor_interviews").columns


def normalise_header(name: str) -> str:
    """Header as a legal identifier: any other character becomes '.', as spreadsheet
    tools rewrite ``question/option`` to ``question.option``; a leading digit gets an 'X'."""
    cleaned = re.sub(r"[^0-9A-Za-z_.]", ".", name)
    return "X" + cleaned if cleaned[:1].isdigit() else cleaned


def read_survey_csv(spark: SparkSession, path: str, spec=None) -> DataFrame:
    """A headed CSV export of the survey, header names normalised.

    Only the empty field is missing; the text ``NA`` is an answer. Values are read
    as text and the numeric families cast by name pattern: option columns to int
    (``1`` and ``1.0`` alike; other text becomes NULL, for validation to flag),
    prices, stock and restock days to double.
    """
    from marketscore.operators.columns import price_columns, stock_columns

    spec = spec or DEFAULT_SPEC
    raw = (spark.read.option("header", True).option("nullValue", "").option("emptyValue", "")
           .option("multiLine", True).option("escape", '"').option("inferSchema", False).csv(path))
    renamed = raw.toDF(*[normalise_header(c) for c in raw.columns])
    families = [spec.physical, spec.safety, spec.financial, spec.supply_chain, spec.payment]
    options = {c for c in renamed.columns for f in families if c.startswith(f.prefix + spec.separator)}
    numbers = {c for _, c in price_columns(renamed.columns, spec)}
    numbers |= {c for _, s, d in stock_columns(renamed.columns, spec) for c in (s, d)}
    def option(c: str):
        value = F.col(f"`{c}`").try_cast("double")
        return F.when(value == F.floor(value), value.cast("int")).alias(c)

    return renamed.select(*[
        option(c) if c in options
        else F.col(f"`{c}`").try_cast("double").alias(c) if c in numbers
        else F.col(f"`{c}`")
        for c in renamed.columns
    ])


def rename_keys(df: DataFrame, mapping: dict[str, str]) -> DataFrame:
    """Map a country's administrative columns onto the market key names."""
    return df.withColumnsRenamed(mapping)
