"""Small test tables dominated by edge cases: nulls, ties, duplicates, orphaned foreign keys and a hot key.

All names and malformed text here are synthetic.
"""

from __future__ import annotations

import csv
import math
from datetime import date, datetime, timedelta
from decimal import Decimal
from random import Random

from tests.support import make_csv_text, make_staging_row, make_upload_row
from wardstar.schema import (
    BRANCH_TABLES,
    CALENDAR,
    FACTS,
    FIELD_NAMES,
    NAME_DIMENSIONS,
    PATIENT,
    PATIENT_KEY,
    RAW,
    STAGING,
    UPLOADS,
)

PERSON_NAMES = [
    "Velmo Brask",
    "velmo BRASK",
    "Dr. velmo brask MD",
    "MR.\tvelmo\N{NO-BREAK SPACE}brask iii ",
    "Velmo Brask Jr.",
    "velmo jr.x",
    " Mr. Ana",
    "Mrs. Dr. ana md phd sold",
    "Prof. José Ñandú",
    "josé mdé éMD",
    "o'brask-tuvin d’tor 2nd",
    "",
    " \t",
    "Dr. " + "x" * 100,
    "é" * 101,
    None,
]
HOSPITAL_NAMES = [
    "Kelwick Clinic",
    "Kelwick, Clinic and",
    "and Kelwick  Clinic,",
    "Kelwick Clinic and, ",
    "KELWICK CLINIC AND\n",
    "Kelwick Clinic and\r\n",
    " and Kelwick Clinic",
    'The "Old" Ward',
    "Anders and",
    "and",
    ",",
    "h" * 101,
    None,
]
DATE_TEXTS = [
    "2025-02-30",
    "31/01/2025",
    "2024-3-1",
    "2024-03-01\n",
    " 2024-03-01",
    "2024-03-01 10:00",
    "",
    None,
]
AMOUNTS = [
    0.0,
    -0.0,
    1.005,
    -1.005,
    2.675,
    1e-9,
    9999999999.994,
    9999999999.995,
    -3e10,
    math.nan,
    None,
]
MEMBER_NAMES = [
    "Velmo Brask",
    "Velmo Brasc",
    "velmo brask",
    "Velmo Bras",
    "Vélmo Bras",
    "Ana",
    "An",
    "A",
    "",
]

# Two strings whose xxhash64 values collide for every seed.
HASH_COLLISION_STRINGS = [
    "99999Z29" + "x" * 24 + "Z9749zz1" + "x" * 24,
    "9999iCzN" + "x" * 24 + "2M99WO4z" + "x" * 24,
]

EDGE_CASE_VALUES = {
    "patient_name": PERSON_NAMES,
    "age": [39, 41, -1, 0, 999, None],
    "gender": ["Male", "female", "Female ", "g" * 51, None],
    "blood_type": ["O-", "b" * 11, None],
    "medical_condition": ["Ana", "Zith, Type II", None],
    "doctor": PERSON_NAMES,
    "hospital": HOSPITAL_NAMES,
    "insurance_provider": ["An", "GWET MUTUAL", "N/A", None],
    "billing_amount": [-100.0, *AMOUNTS],
    "room_number": [-7, 2**31 - 1, None],
    "admission_type": ["Urgent", "PLANNED", None],
    "medication": ["A", "Kvo 50 µg", "m" * 101, None],
    "test_results": ["Abnormal", "Abnormal", "abnormal", "Abnormal ", None],
}

DAYS = [
    start + timedelta(n)
    for start in (date(2021, 3, 1), date(2022, 12, 20), date(2024, 2, 25))
    for n in range(45)
]
UNKNOWN_ID = -99


def date_id(day: date) -> int:
    return int(day.strftime("%Y%m%d"))


def make_calendar_row(day: date) -> dict:
    return {
        "date_id": date_id(day),
        "full_date": day,
        "cal_year": day.year,
        "cal_month": day.month,
        "cal_day": day.day,
        "cal_quarter": (day.month + 2) // 3,
    }


def _generate_admission(
    rng: Random, edge_case_values: dict, edge_case_rate: float = 0.15
) -> dict:
    admission_date = rng.choice(
        [date(2024, 3, 1), date(2024, 10, 2), date(2024, 10, 3), date(2019, 12, 31)]
    )
    row = make_staging_row(
        date_of_admission=admission_date,
        discharge_date=admission_date + timedelta(rng.choice([4, 4, 4, 0, -2])),
    )
    return row | {
        name: rng.choice(values)
        for name, values in edge_case_values.items()
        if rng.random() < edge_case_rate
    }


def _generate_raw_admission(rng: Random, edge_case_rate: float = 0.15) -> dict:
    row = _generate_admission(rng, EDGE_CASE_VALUES, edge_case_rate)
    for name in ("date_of_admission", "discharge_date"):
        row[name] = (
            rng.choice(DATE_TEXTS)
            if rng.random() < edge_case_rate / 2
            else row[name].isoformat()
        )
    return row


def _generate_raw_rows(rng: Random) -> list[dict]:
    records = [_generate_raw_admission(rng) for _ in range(300)]
    records += rng.choices(records, k=100) + [_generate_raw_admission(rng, 0)] * 200
    records += [records[-1] | {"billing_amount": amount} for amount in AMOUNTS * 2]
    records += [
        records[-1] | {"medication": text, "batch_id": batch_id}
        for batch_id, text in enumerate(HASH_COLLISION_STRINGS)
    ]
    rng.shuffle(records)
    return [
        {
            "row_no": 2**33 - 3 * position,
            "batch_id": rng.choice([-1, 2, 2, 5, 2**40]),
            "received_at": datetime(2025, 1, 1)
            + timedelta(hours=rng.choice([-1, 0, 13, 48])),
        }
        | record
        for position, record in enumerate(records)
    ]


def _generate_uploads(rng: Random) -> list[dict]:
    header = make_csv_text([])
    record = make_csv_text([make_staging_row()]).removeprefix(header)
    csv_texts = [
        "",
        "\n\r\n",
        header,
        header.strip(),
        "\N{ZERO WIDTH NO-BREAK SPACE}\n\n" + header + "\n" + record + "\r\n\r\n",
        header.replace(",", ";") + record,
        header.replace("Age", "age").replace("Doctor", " Doctor") + record,
        header + record + record.replace("Velmo Brask", "dr. velmo brask"),
        header + record + record.strip() + ",one too many\n",
        header + "Short Record,41\n",
        header + record + 'Cut Off,"never closed\n' + record,
        header + record + " \n",
        *(
            header + record.replace(",40,", f",{age},")
            for age in ("forty", " 40", "40.0", "+40", "2147483648", "NA")
        ),
        *(
            header + record.replace("100.0", amount)
            for amount in ("1e3", ".5", "5.", "inf", "1e999", "1d", '"1,0"')
        ),
        header + record.replace("Drunavol", '5" patch').replace("Planned", '"Plan"ned'),
        make_csv_text(
            [make_staging_row(Ward=ward) for ward in ("1", "2", "2", "", "NA")],
            ["Ward", *FIELD_NAMES],
        ),
        make_csv_text(
            [make_staging_row(Name="x"), make_staging_row(Name="y")],
            [*FIELD_NAMES, "Name", ""],
        ),
        make_csv_text(
            [
                make_staging_row(medication="A\r\nB"),
                make_staging_row(medication='\n\n",\r'),
            ],
            ["Two\nlines", *FIELD_NAMES],
        ),
        header + record + 'Cut Off,"inside its last quote',
        # These uploads supply dates that existing facts reference but the calendar dimension lacks.
        *(
            make_csv_text([make_staging_row(discharge_date=day)])
            for day in DAYS + DAYS[:40]
            if day.day == 7
        ),
    ]
    for _ in range(40):
        rows = [_generate_raw_admission(rng, 0.05) for _ in range(rng.randrange(5))]
        quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        csv_texts.append(
            make_csv_text(
                rows, rng.sample(FIELD_NAMES, len(FIELD_NAMES)), quoting=quoting
            )
        )
    csv_texts += ["", *[header + record] * 30]
    uploads = [
        make_upload_row(i, text, received_at=datetime(2025, 1, rng.randrange(1, 9)))
        for i, text in enumerate(csv_texts)
    ]
    uploads += [
        make_upload_row(500 + i, header + record, file_name=name)
        for i, name in enumerate([None, "a.CSV", "csv"])
    ]
    return uploads + rng.choices(uploads, k=20)


def _generate_warehouse(rng: Random) -> dict[str, list[dict]]:
    tables = {
        CALENDAR: [make_calendar_row(day) for day in DAYS if day.day != 7],
        PATIENT.table: [
            {"patient_id": 2**32 + 2 * i}
            | {
                name: value
                for name, value in _generate_admission(
                    rng, EDGE_CASE_VALUES, 0.2
                ).items()
                if name in PATIENT_KEY
            }
            | {
                "patient_name": rng.choice(MEMBER_NAMES),
                "age": rng.choice([38, 39, 40, 42, 43, 60, -1, None]),
            }
            for i in range(90)
        ],
    }
    for dimension in NAME_DIMENSIONS:
        default_name = make_staging_row()[dimension.fields[0]]
        names = [
            default_name + " and",
            default_name,
            default_name,
            default_name.upper(),
            "and",
            *MEMBER_NAMES,
        ]
        tables[dimension.table] = [
            {dimension.id_column: 3 * i - 4, dimension.name_column: name}
            for i, name in enumerate(names)
        ]

    facts = []
    for _ in range(500):
        admission_date = rng.choice(DAYS)
        dates = {
            "admission_date_id": admission_date,
            "discharge_date_id": admission_date + timedelta(rng.randrange(-1, 5)),
        }
        fact = {
            name: date_id(day) if rng.random() < 0.95 else None
            for name, day in dates.items()
        }
        for dimension in (PATIENT, *NAME_DIMENSIONS):
            _unreferenced_id, hot_id, *other_ids = (
                member[dimension.id_column] for member in tables[dimension.table]
            )
            fact[dimension.id_column] = (
                hot_id
                if rng.random() < 1 / 3
                else rng.choice([*other_ids, None, UNKNOWN_ID])
            )
        fact |= {
            name: rng.choice(EDGE_CASE_VALUES[name])
            for name in ("room_number", "admission_type", "test_results")
        }
        amount = rng.choices(
            ["100.00", "100.01", "100.04", "0.00", "-100.00", "9999999999.99"],
            [20, 9, 3, 1, 1, 1],
        )
        facts.append(fact | {"billing_amount": Decimal(amount[0])})
    facts += rng.choices(facts, k=60)
    rng.shuffle(facts)
    return tables | {
        FACTS: [fact | {"admission_id": 2**35 + 5 * i} for i, fact in enumerate(facts)]
    }


def _fact_to_staging_row(warehouse: dict[str, list[dict]], fact: dict) -> dict:
    """Denormalize a fact into a staging row by looking up its dimension keys."""
    row = {name: fact.get(name) for name in FIELD_NAMES} | {
        "billing_amount": float(fact["billing_amount"])
    }
    for dimension in (PATIENT, *NAME_DIMENSIONS):
        for member in warehouse[dimension.table]:
            if member[dimension.id_column] == fact[dimension.id_column]:
                row |= {
                    field: member[column] for field, column in dimension.columns.items()
                }
    dates_by_id = {day["date_id"]: day["full_date"] for day in warehouse[CALENDAR]}
    return row | {
        "date_of_admission": dates_by_id.get(fact["admission_date_id"]),
        "discharge_date": dates_by_id.get(fact["discharge_date_id"]),
    }


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    rng = Random(seed)
    warehouse = _generate_warehouse(rng)
    staging_rows = [_generate_admission(rng, EDGE_CASE_VALUES) for _ in range(200)] + [
        make_staging_row()
    ] * 100
    staging_rows += [
        make_staging_row(billing_amount=amount)
        for amount in (*AMOUNTS, math.inf, -math.inf)
    ]
    staging_rows += [
        _fact_to_staging_row(warehouse, fact) for fact in warehouse[FACTS][:60]
    ]
    overlength_row = {"admission_type": "t" * 51, "doctor_name": "\N{HOSPITAL}" * 101}
    branch_tables = {
        name: [*warehouse[table], *warehouse[table][:3], {}, overlength_row]
        for table, name in BRANCH_TABLES.items()
    }
    return (
        warehouse
        | branch_tables
        | {
            STAGING: staging_rows,
            RAW: _generate_raw_rows(rng),
            UPLOADS: _generate_uploads(rng),
        }
    )
