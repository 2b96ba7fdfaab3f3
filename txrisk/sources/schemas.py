"""Declared schemas of the input tables. Schema inference is never used for CSV files or streams."""

from collections.abc import Iterable

from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

KEY = "transaction_id"
LABEL = "is_fraud"
TIME = "transaction_dt"
AMOUNT, CARD = "transaction_amt", "card1"

_LONG = LongType()
_INT = IntegerType()
_DOUBLE = DoubleType()
_TEXT = StringType()
_MOMENT = TimestampNTZType()

# Suffixes of the string-typed id_* columns; the rest are numeric.
_STRING_IDENTITY_FIELDS = {12, 15, 16, 23, 27, 28, 29, 30, 31, 33, 34, 35, 36, 37, 38}


def _schema(*fields: tuple[str, DataType]) -> StructType:
    return StructType([StructField(name, dtype) for name, dtype in fields])


def _numbered_fields(
    prefix: str, count: int, dtype: DataType
) -> Iterable[tuple[str, DataType]]:
    return ((f"{prefix}{number}", dtype) for number in range(1, count + 1))


TRANSACTIONS = _schema(
    (KEY, _LONG),
    (LABEL, _INT),
    (TIME, _LONG),
    (AMOUNT, _DOUBLE),
    ("product_cd", _TEXT),
    (CARD, _LONG),
    ("card2", _DOUBLE),
    ("card3", _DOUBLE),
    ("card4", _TEXT),
    ("card5", _DOUBLE),
    ("card6", _TEXT),
    *_numbered_fields("addr", 2, _DOUBLE),
    *_numbered_fields("dist", 2, _DOUBLE),
    ("p_emaildomain", _TEXT),
    ("r_emaildomain", _TEXT),
    *_numbered_fields("c", 14, _DOUBLE),
    *_numbered_fields("d", 15, _DOUBLE),
    *_numbered_fields("m", 9, _TEXT),
    *_numbered_fields("v", 339, _DOUBLE),
)

IDENTITY = _schema(
    (KEY, _LONG),
    *(
        (f"id_{number:02d}", _TEXT if number in _STRING_IDENTITY_FIELDS else _DOUBLE)
        for number in range(1, 39)
    ),
    ("device_type", _TEXT),
    ("device_info", _TEXT),
)

CSV_LINES = _schema(
    ("file_name", _TEXT),
    ("line_no", _INT),
    ("delivered_at", _MOMENT),
    ("line_text", _TEXT),
)

SCORE_LOG = _schema(
    (KEY, _LONG),
    ("model_name", _TEXT),
    ("score", _DOUBLE),
    ("scored_at", _MOMENT),
    (CARD, _LONG),
)

SCORE_REQUESTS = _schema(
    ("request_id", _LONG),
    ("requested_at", _MOMENT),
    ("received_at", _MOMENT),
    (CARD, _LONG),
    (AMOUNT, _DOUBLE),
    ("product_cd", _TEXT),
    ("card4", _TEXT),
    ("card6", _TEXT),
    ("tx_hour", _INT),
    ("day_name", _TEXT),
    ("p_emaildomain", _TEXT),
    *_numbered_fields("c", 14, _DOUBLE),
)

LABEL_REPORTS = _schema(
    ("report_id", _LONG),
    (KEY, _LONG),
    (LABEL, _INT),
    ("channel", _TEXT),
    ("reported_at", _MOMENT),
    ("note", _TEXT),
)

SCHEMAS_BY_TABLE = {
    "card_transactions": TRANSACTIONS,
    "tx_identity": IDENTITY,
    "csv_lines": CSV_LINES,
    "score_log": SCORE_LOG,
    "score_requests": SCORE_REQUESTS,
    "label_reports": LABEL_REPORTS,
}
