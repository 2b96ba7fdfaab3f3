"""Small test tables covering edge cases. All rows, including the malformed CSV lines, are synthetic."""

import datetime
import math
import random
import shutil
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StringType, StructType

from txrisk.sources import schemas

N_TRANSACTIONS = 300
HOT_CARD_ID = 7

# Clocks in New York skipped from 02:00 to 03:00 on this day.
DST_TRANSITION = datetime.datetime(2018, 3, 11, 2, 30)

_NAN = math.nan
_HOUR = datetime.timedelta(hours=1)
_DAY = datetime.timedelta(days=1)
_TICK = datetime.timedelta(microseconds=1)
_AMOUNTS = [
    None,
    _NAN,
    -5.0,
    0.0,
    0.01,
    0.49,
    0.5,
    50.0,
    200.0,
    1000.0,
    10_000.0,
    10_001.0,
    20_000.0,
    20_000.01,
]
_EDGE_CASE_TEXTS = [
    "",
    " ",
    "a",
    "A",
    "a ",
    "é",
    "é",
    "～",
    "\U0001f600",
    "it's",
    "${x}",
    "back\\slash",
    "x" * 3000,
]


def write_table(path: Path, schema: StructType, rows: list[dict]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, to_arrow_schema(schema)), path)


def write_tables(output_dir: Path, models_from: Path) -> None:
    """Write each generated table as three Parquet files in random row order, and copy the model tables."""
    rng = random.Random(5)
    transaction_rows = transactions(rng)
    tables = {
        "card_transactions": transaction_rows,
        "tx_identity": generate_identity_rows(rng),
        "csv_lines": csv_lines(rng),
        "score_log": score_log(rng, transaction_rows),
        "score_requests": score_requests(rng),
        "label_reports": label_reports(rng),
    }
    for name, rows in tables.items():
        rng.shuffle(rows)
        for part in range(3):
            write_table(
                output_dir / f"{name}.parquet" / f"{part}.parquet",
                schemas.SCHEMAS_BY_TABLE[name],
                rows[part::3],
            )
    for path in models_from.glob("model_*.parquet"):
        shutil.copyfile(path, output_dir / path.name)


def transactions(rng: random.Random) -> list[dict]:
    """Generate skewed transactions: a third share one hot card, many with the same timestamp.

    Cards with ids of 1,000 and above are linked into a chain by rare email domains.
    """
    rows = []
    for tx_id in range(N_TRANSACTIONS):
        is_fraud = int(tx_id % 5 == 0)
        row = {
            "transaction_id": tx_id,
            "is_fraud": is_fraud,
            "transaction_dt": rng.choice(
                [rng.randrange(-90_000, 15_800_000), 13_132_799, 13_132_800]
            ),
            "transaction_amt": rng.choice(
                [*_AMOUNTS, *(round(rng.expovariate(0.01), 3) for _ in range(20))]
            ),
            "product_cd": rng.choice(["W", "W", "C", "w", "(missing)", None]),
            "card1": rng.choice([None, *range(100, 130)]),
            "card4": rng.choice([*_EDGE_CASE_TEXTS, None]),
            "card6": rng.choice(["debit", "credit", None]),
            "p_emaildomain": rng.choice(
                ["quillmail.example"] * 30 + [*_EDGE_CASE_TEXTS, None]
            ),
            "m4": "M0" if tx_id % 2 else None,
            "c1": float(rng.randrange(4) + 6 * is_fraud),
            "c2": rng.choice([None, _NAN, -0.0, 0.0, 1.0, 2.5, 1e-300]),
            "d1": rng.gauss(is_fraud, 1) if tx_id % 2 else None,
            "d2": rng.gauss(0, 1) if tx_id % 2 == 0 else _NAN,
            "d3": 1.0 if tx_id < N_TRANSACTIONS // 2 - 1 else None,
            "v1": 0.1,
            "v2": 0.1 if tx_id % 2 else rng.random(),
            "v3": None if is_fraud else rng.random(),
            **{f"c{i}": float(rng.randrange(3 + 9 * is_fraud)) for i in range(3, 9)},
        }
        if tx_id % 29 == 0:
            row.update(
                {f"c{i}": float(tx_id // 15) for i in range(3, 15)}, product_cd="C"
            )
        row["v4"] = -2 * row["c1"] + rng.random()
        if tx_id % 3 == 0:
            offset = rng.choice([0, 0, 0, -1, 300, 301, 3600, 3601, 86_400, 86_401])
            row.update(card1=HOT_CARD_ID, transaction_dt=8_640_000 + offset)
        elif tx_id % 3 == 1:
            row.update(
                card1=1_000 + tx_id // 6 * 37 % 50,
                p_emaildomain=f"chain{(tx_id + 3) // 6}.example",
            )
        rows.append(row)
    return rows


def generate_identity_rows(rng: random.Random) -> list[dict]:
    """Generate identity records for most transactions, so that some identity columns are dense enough to be retained.

    Duplicates of a single record make up a third of the rows.
    """
    rows = [
        {
            "transaction_id": tx_id,
            "id_01": rng.choice([_NAN, *map(float, range(9))]),
            "id_02": rng.choice([None, _NAN, 3.0]),
            "id_31": rng.choice([None, None, "", "b"]),
            "device_type": rng.choice(["desktop", "mobile"]),
            "device_info": rng.choice(
                [
                    *[None] * 3,
                    *["Common OS"] * 2,
                    f"phone {tx_id % 150}",
                    "chain3.example",
                ]
            ),
        }
        for tx_id in range(40, N_TRANSACTIONS + 20)
    ]
    return [*rows, {"transaction_id": 1}, *rows[:20], *[rows[30]] * 150]


def make_csv_line(schema: StructType, **fields: object) -> str:
    def default_value(index: int, dtype: object) -> str:
        return "" if index % 3 else "t" if isinstance(dtype, StringType) else str(index)

    return ",".join(
        str(fields.get(field.name, default_value(index, field.dataType)))
        for index, field in enumerate(schema)
    )


def make_transaction_line(tx_id: object, **fields: object) -> str:
    return make_csv_line(
        schemas.TRANSACTIONS,
        **{"transaction_id": tx_id, "is_fraud": 0, "transaction_dt": 90_000, **fields},
    )


def make_identity_line(tx_id: object, **fields: object) -> str:
    return make_csv_line(schemas.IDENTITY, transaction_id=tx_id, **fields)


def csv_lines(rng: random.Random) -> list[dict]:
    numbers = [
        "1e3",
        "-.5",
        "+2.",
        '"7"',
        '""',
        " 1",
        "1 ",
        "NaN",
        "inf",
        "0x1F",
        "1d",
        "1e",
        ".",
        '"1,5"',
        "١",
    ]
    long_text = '"' + "é," * 4000 + '"'
    texts = [
        '"a,b"',
        '"say ""hi"""',
        'mid"quote',
        '"a"b',
        " pad ",
        '""',
        long_text,
        '"open, to the end',
        '"',
    ]
    edge_case_lines = [
        *(
            "",
            ",",
            make_transaction_line(900) + ",",
            make_transaction_line(901)[:200],
            make_transaction_line(""),
        ),
        *(
            make_transaction_line("9" * 20),
            make_transaction_line(902, card1="9" * 20),
            make_transaction_line(903, card1="1.5"),
        ),
        *(
            make_transaction_line(904, is_fraud=label)
            for label in ("", 2, -1, "yes", '"1"')
        ),
        *(
            make_transaction_line(905, transaction_dt=timestamp)
            for timestamp in ("", -1, "soon")
        ),
        *(
            make_transaction_line(910 + n, transaction_amt=number, v339=number)
            for n, number in enumerate(numbers)
        ),
        *(
            make_transaction_line(940 + n, p_emaildomain=text)
            for n, text in enumerate(texts)
        ),
    ]
    header = ",".join(schemas.TRANSACTIONS.names)
    corrections = [
        make_transaction_line(n % 3 + 904, transaction_amt=n) for n in range(40)
    ]
    early_lines = [
        make_transaction_line(281, transaction_amt=1),
        make_transaction_line(5, transaction_amt=""),
    ]
    identity_edge_cases = [
        make_identity_line(270 + 2 * n, id_02=number)
        for n, number in enumerate(numbers)
    ]
    files = {
        ("transaction_1.csv", 0): [
            header,
            *(make_transaction_line(280 + n, is_fraud=int(n == 0)) for n in range(30)),
        ],
        ("transaction_2.csv", 1): [header, *edge_case_lines],
        ("transaction_10.csv", 1): [header.upper(), *corrections],
        ("transaction_3.csv", -1): [None, *early_lines],
        ("transaction_4.csv", 2): [header],
        ("transactions.csv", 2): [header, make_transaction_line(6)],
        ("identity_1.csv", -2): [
            "",
            *(
                make_identity_line(280 + n, device_info=text)
                for n, text in enumerate(texts)
            ),
        ],
        ("identity_2.csv", 3): ["", make_identity_line(""), *identity_edge_cases],
    }
    rows = [
        {
            "file_name": name,
            "line_no": line_no,
            "delivered_at": DST_TRANSITION + days * _DAY,
            "line_text": text,
        }
        for (name, days), lines in files.items()
        for line_no, text in enumerate(lines, 1)
        if text is not None
    ]
    return rows + rng.sample(rows, 25)


def make_score_timestamp(tx_id: int) -> datetime.datetime:
    """Return a transaction's scoring timestamp. Values span five calendar months, with none in January."""
    return DST_TRANSITION + [0, 0, 1, 0, -12, 25, -75][tx_id % 7] * _DAY


def score_log(rng: random.Random, transaction_rows: list[dict]) -> list[dict]:
    """Generate scores for two typical models and four edge-case models.

    The edge cases are: no fraud labels, only fraud labels, no flagged transactions, and tightly clustered scores.
    """
    edge_case_scores = [None, _NAN, 0.0, 0.01, 0.446, 0.5, 0.99, 1.0]
    rows = []
    for row in [
        *transaction_rows,
        {"transaction_id": -1, "is_fraud": 0, "card1": None},
    ]:
        tx_id = row["transaction_id"]
        is_fraud = row["is_fraud"]
        base_score = (rng.random() + 0.6 * is_fraud) / 1.6
        scores = {
            "champion": rng.choice([*edge_case_scores, *[base_score] * 16]),
            "baseline": round(base_score, 1),
            "silent": 0.001 * base_score,
            "crowded": 0.3 + 1e-9 * base_score,
            "only_fraud" if is_fraud else "no_fraud": base_score,
        }
        common_fields = {
            "transaction_id": tx_id,
            "scored_at": make_score_timestamp(tx_id),
            "card1": row["card1"],
        }
        rows += [
            {**common_fields, "model_name": name, "score": score}
            for name, score in scores.items()
        ]
    return rows + rng.sample(rows, 100) + [rows[5]] * 800


def score_requests(rng: random.Random) -> list[dict]:
    rows = {}
    for i in range(400):
        requested_at = (
            DST_TRANSITION
            + rng.randrange(-30, 30) * _HOUR
            + rng.choice([0, 0, 1, -1]) * _TICK
        )
        received_at = requested_at + rng.choice(
            [0 * _HOUR, _TICK, _HOUR, 3 * _HOUR, -_HOUR, _DAY, _DAY + _TICK, 3 * _DAY]
        )
        rows[i % 300, received_at] = {
            "request_id": i % 300,
            "requested_at": requested_at,
            "received_at": received_at,
            "card1": rng.choice(
                [HOT_CARD_ID, HOT_CARD_ID, HOT_CARD_ID, None, -3, rng.randrange(20)]
            ),
            "transaction_amt": rng.choice([*_AMOUNTS, 1e12, 12.345, 99.99, 700.0]),
            "product_cd": rng.choice(["W", "C", "c", None]),
            "tx_hour": rng.choice([None, 0, 3, 3, 12, 23, 23, 24, -1]),
            "day_name": rng.choice(
                [None, None, "Monday", "Monday", "Sunday", "Sunday", "monday", ""]
            ),
            **{
                f"c{n}": rng.choice([None, _NAN, 0.0, 25.0 * (i % 2)])
                for n in range(1, 15)
            },
        }
    distinct_rows = list(rows.values())
    return distinct_rows + [distinct_rows[0]] * 200


def label_reports(rng: random.Random) -> list[dict]:
    """Generate skewed label reports: a third reference one transaction, and many fall on or near a cutoff time."""
    rows = []
    for report_id in rng.sample(range(1_000), 450):
        tx_id = rng.choice(
            [10, rng.randrange(-5, N_TRANSACTIONS + 5), rng.randrange(N_TRANSACTIONS)]
        )
        rows.append(
            {
                "report_id": report_id,
                "transaction_id": tx_id,
                "is_fraud": rng.choice([0, 1, 1, None]),
                "channel": rng.choice(["review", "review", "chargeback"]),
                "reported_at": make_score_timestamp(tx_id)
                + rng.choice([-_TICK, 0 * _HOUR, _HOUR + _TICK, _DAY, _DAY + _TICK]),
                "note": rng.choice([None, "word " * 500]),
            }
        )
    return rows + rows[:40]
