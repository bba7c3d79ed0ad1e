"""Source table generators for tests. All names, phone numbers and notes are synthetic."""

import random
import unicodedata
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from wardledger.sources.schemas import AMOUNT, DAY, SCHEMAS, TIME

UNSET = "0001-01-01"
OLD_PLACEHOLDER = "2001-01-01"

_PARSERS = {AMOUNT: Decimal, TIME: datetime.fromisoformat, DAY: date.fromisoformat}


def make_arrow_table(table_name: str, rows: list[dict]) -> pa.Table:
    """Build an Arrow table with a source table's schema. Amounts, dates and timestamps may be strings."""
    schema = SCHEMAS[table_name]

    def cast_value(column: str, value: object) -> object:
        parse = _PARSERS.get(schema[column].dataType)
        return parse(str(value)) if parse and value is not None else value

    return pa.Table.from_pylist(
        [{key: cast_value(key, row[key]) for key in row} for row in rows],
        to_arrow_schema(schema),
    )


def make_dataframe(spark: SparkSession, table_name: str, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table(table_name, rows), SCHEMAS[table_name]
    )


def _normalize_nfd(text: str) -> str:
    return unicodedata.normalize("NFD", text)


_NOTES = [
    "",
    " ",
    "rest",
    "a,b",
    'say "ah"',
    "one\ntwo",
    "one\r\ntwo",
    "\ttab ",
    "007",
    "Đỡ",
    _normalize_nfd("Đỡ"),
    "😀",
    "￥",
]
_TEXTS = {
    "patient_name": [
        "Lê An",
        "LÊ  AN ",
        _normalize_nfd("Lê An"),
        "Lê Ân",
        "Lê Anh",
        "Lê n",
        "Bo",
        "a test",
        "A TEST",
        " ",
    ],
    "phone": [
        "",
        "  ",
        "\t",
        "none",
        "12345",
        "000000000",
        *(f"000 555-01{n:02}" for n in range(25)),
        "0005550100",
    ],
    "main_icd10": ["", "A01", "A01", "B02", "B02", "C03", "Z00.0", "z00.0"],
    "main_diagnosis": [
        "",
        "Ho",
        "Sốt",
        "KHÁM SỨC KHỎE TỔNG QUÁT",
        "Khám sức khỏe tổng quát\n",
    ],
    "service_code": ["dv_0306", *(f"S{n}" for n in range(14))] * 3 + ["DV_0306"],
    "discount_reason": [
        "",
        " ",
        "Ưu đãi",
        " ƯU ĐÃI ",
        _normalize_nfd("Ưu đãi"),
        "ưu  đãi",
    ],
    "exam_request": ["", " ", "ab", "😀", "abc"],
    "sales_owner": ["Mai", "mai", "Tú"],
    "referrer_code": ["C1", "C2", "C3"],
    "referrer_group": ["Clinics", "Clinics", "clinics", "TỰ ĐẾN", "Tự đến"],
}
_NUMBERS = {
    "birth_year": [1980, 1980, 1980, 2024, 0, 2205],
    "gender_code": [1, 1, 2, 3],
    "encounter_type": [1, 2, 2, 3],
    "payer_code": [1, 2, 3],
    "paid_flag": [1, 1, 0, 2],
    "approved_flag": [1, 0],
    "status": [0, 9, 9, 9, 9, 9],
    "discharge_type": [7, 1, 1, 1, 1, 1],
    "invoice_type": [1, 1, 1, 3],
    "cancelled": [0, 0, 0, 0, 1],
    "ward_id": [1, 1, 2, 0],
    "group_id": [1, 7, 8, 99],
    "subgroup_id": [0, 1, 2, 3, 4] * 3 + [100049],
    "room_id": [0, 1, 2, 3, 99] * 8 + [65],
    "performing_room_id": [0, 1, 2, 3, 99] * 8 + [272],
    "quantity": [1, 1, 1, 1, 2, 0, -1, "0.5"],
    "drug_quantity": [10, "0.5", "1.25", 100, 0, -1],
    "total": [100, 100, 100, 300, 1000, -100, 0],
    "other_funding": [0, 0, 0, 10, -10],
    "co_pay": [0, 0, 20],
    "insurer_pay": [0, 0, 80],
}
_KEYS = {
    "encounter_id": 150,
    "chart_id": 120,
    "invoice_id": 60,
    "treatment_id": 240,
    "bill_id": 120,
    "patient_id": 50,
}
_ROW_COUNTS = {
    "service_lines": 1500,
    "exams": 200,
    "receptions": 400,
    "pharmacy_lines": 500,
    "appointments": 300,
}
# Dates near period boundaries, plus DST transitions in the test session's time zone.
_DAYS = "2024-12-31 2025-01-01 2025-04-06 2025-06-30 2025-07-01 2025-09-28 2025-11-23 2025-11-30 2025-12-01".split()
_DAYS += "2025-12-03 2025-12-16 2025-12-20 2025-12-21 2025-12-31 2026-01-01 2026-01-15 2026-01-31 2026-02-03".split()
_TIMES_OF_DAY = [
    "00:00:00",
    "02:30:00",
    "02:50:00",
    "03:00:00",
    "03:50:00",
    "04:50:00.000001",
    "23:59:59.999999",
]
_LAPSED_PATIENT = [
    {
        "encounter_id": 900 + i,
        "patient_id": 900,
        "phone": "000 555-0199",
        "admitted_at": day,
    }
    for i, day in enumerate(_DAYS[:2])
]


def _generate_edge_case_value(column: str, data_type, rng: random.Random) -> object:
    """Sample a value from a small pool so that ties, duplicates and boundary cases are common."""
    key_column = column.removeprefix("exam_")
    if rng.random() < 0.05:
        return None
    if key_column in _KEYS:
        return rng.choice(
            [1, 1, 1, 0, *(rng.randint(1, _KEYS[key_column] + 5) for _ in range(6))]
        )
    if data_type == TIME:
        return f"{rng.choice([*_DAYS, UNSET, UNSET, OLD_PLACEHOLDER])} {rng.choice(_TIMES_OF_DAY)}"
    if data_type == DAY:
        return date.fromisoformat(rng.choice(_DAYS)) + timedelta(
            days=rng.choice([-1, 0, 0])
        )
    if column in _TEXTS or data_type.typeName() == "string":
        return rng.choice(_TEXTS.get(column, _NOTES))
    return rng.choice(
        _NUMBERS.get(
            column, [0, 100, 100, "33.33", -50] if data_type == AMOUNT else range(9)
        )
    )


def _make_edge_case_lookups() -> list[dict]:
    referrer_groups = {
        1: "Clinics",
        2: "Đoàn KHÁM SỨC KHỎE",
        3: _normalize_nfd("Khám sức khỏe"),
        4: None,
    }
    parent_ids = {1: 1, 2: 1, 3: 1, 4: 3, 5: 2, 6: 4, 7: None, 8: 1}
    kinds = "room department staff service_group service_subgroup ward district province referrer".split()
    rows = [
        {"kind": "referrer_group", "entry_id": entry_id, "entry_name": name}
        for entry_id, name in referrer_groups.items()
    ]
    for kind in kinds:
        for entry_id, parent_id in parent_ids.items():
            code, name = f"C{entry_id % 4}" if entry_id % 4 else None, (
                f"{kind} {entry_id % 5}" if entry_id != 3 else None
            )
            rows.append(
                {
                    "kind": kind,
                    "entry_id": entry_id,
                    "entry_code": code,
                    "entry_name": name,
                    "parent_id": parent_id,
                }
            )
    return rows


def make_edge_case_rows(table_name: str, seed: int = 0) -> list[dict]:
    """Generate rows with nulls, placeholders, orphaned foreign keys, zero IDs, duplicates and a hot key (ID 1)."""
    if table_name == "lookups":
        return _make_edge_case_lookups()
    rng = random.Random(f"{table_name} {seed}")
    schema = SCHEMAS[table_name]
    key_column = schema.names[0]
    row_count = _ROW_COUNTS.get(table_name) or _KEYS.get(key_column, 40)
    rows = [
        {
            field.name: _generate_edge_case_value(field.name, field.dataType, rng)
            for field in schema
        }
        for _ in range(row_count)
    ]
    if table_name in _ROW_COUNTS or key_column not in _KEYS:
        return rows + rng.sample(rows, row_count // 10)
    keyed_rows = [row | {key_column: i} for i, row in enumerate(rows)]
    return keyed_rows + _LAPSED_PATIENT if table_name == "encounters" else keyed_rows


def write_edge_case_tables(output_dir: Path, seed: int = 0) -> str:
    for table_name in SCHEMAS:
        pq.write_table(
            make_arrow_table(table_name, make_edge_case_rows(table_name, seed)),
            output_dir / f"{table_name}.parquet",
        )
    return str(output_dir)
