"""Column roles: what a column is for decides whether it is scaled and whether models see it.

* ``measure``    numeric value; z-scored; model input
* ``indicator``  one-hot 0/1 byte; unscaled; model input
* ``epoch``      seconds since 1970 for a date; scaled to [0, 1] with one shared range;
                 not a model input
* ``identifier`` keys, text, timestamps, dates, booleans and segment labels; never scaled,
                 never a model input

A role set in a column's metadata (key ``role``) wins; otherwise it follows from the type
and name.
"""

from __future__ import annotations

from pyspark.sql import types as T

MEASURE = "measure"
INDICATOR = "indicator"
EPOCH = "epoch"
IDENTIFIER = "identifier"

MODEL_ROLES = (MEASURE, INDICATOR)

# Identifier columns of a visit line: text ids that must never be read as numbers.
VISIT_IDENTIFIERS = ("ship_id", "address1", "customer_id", "sales_rep_id", "item_id",
                     "old_item_id", "item_UPC", "old_item_UPC", "ship_list_pk",
                     "sales_rep_id_2", "list_header_id")

# Key and label columns that are numeric but are not quantities.
NUMERIC_KEYS = ("line_id", "zip_code", "cluster", "horizon", "period")

_TEXT_LIKE = (T.StringType, T.TimestampType, T.TimestampNTZType, T.DateType, T.BooleanType,
              T.BinaryType)


def role_of(field: T.StructField) -> str:
    """Role of one schema field."""
    meta = field.metadata or {}
    if "role" in meta:
        return meta["role"]
    if field.name in NUMERIC_KEYS:
        return IDENTIFIER
    if isinstance(field.dataType, _TEXT_LIKE):
        return IDENTIFIER
    if isinstance(field.dataType, T.ByteType):
        return INDICATOR
    if field.name.endswith("_int") and isinstance(field.dataType, (T.LongType, T.DoubleType)):
        return EPOCH
    if isinstance(field.dataType, T.NumericType):
        return MEASURE
    return IDENTIFIER


def roles(schema: T.StructType, columns=None) -> dict[str, str]:
    """Role of each column (of ``columns`` if given, in that order)."""
    by_name = {f.name: f for f in schema.fields}
    names = columns if columns is not None else [f.name for f in schema.fields]
    return {n: role_of(by_name[n]) for n in names}


def columns_with_role(schema: T.StructType, *wanted: str, columns=None) -> list[str]:
    return [n for n, r in roles(schema, columns).items() if r in wanted]
