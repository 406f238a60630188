"""Generate a small edge-case dataset with many ties, boundary values, nulls and hot keys.

All patients and payloads, including the malformed ones, are synthetic. Timestamps fall on a coarse
grid with one microsecond of jitter, so exact thresholds such as 6 or 50 hours are hit often.
"""

import json
import random
from datetime import datetime, timedelta
from pathlib import Path

from pyspark.sql.types import IntegerType, StringType

from tests.support import NOW, append_parquet_file
from wardflow import schemas

PARTNER_EVENTS_SCHEMA = schemas.build_schema(
    patient_id=StringType(),
    hospital_id=IntegerType(),
    department=StringType(),
    age=IntegerType(),
    admission_time=StringType(),
    discharge_time=StringType(),
    triage_level=IntegerType(),
    handover_note=StringType(),
)

# The last two IDs sort differently as UTF-8 bytes and as UTF-16 code units.
PATIENT_IDS = ["hot"] * 25 + [f"p{i}" for i in range(40)]
PATIENT_IDS += [None, None, "", "P1", "p1 ", "7", "Ａ", "\U0001f600"]
GENDERS = ["Female", "Female", "Male", "NA", "", None, "not disclosed"]
AGES = [40, 40, 40, 41, 1, 9, 100, 0, -1, 101, None]
DEPARTMENTS = ["ICU"] * 4 + ["icu", "", None, "Pédiatrie", "Pédiatrie", "x" * 201]
HOSPITAL_IDS = [1, 1, 1, 2, 3, None]
BED_IDS = [1, 1, 2, 3, 4, 5, None]
STAY_HOURS = [None, -2, 0, 2, 2, 4, 6, 24, 50, 50, 52, 170]

# Events cluster near these times; the first cluster spans the DST start in the session time zone.
BASE_TIMESTAMPS = [
    datetime(2023, 10, 3),
    datetime(2023, 11, 2),
    datetime(2024, 1, 1),
    NOW,
    NOW,
]


class EdgeCaseRowGenerator(random.Random):
    def nudge(self) -> timedelta:
        return timedelta(microseconds=self.choice([0, 0, 0, 0, 0, 0, 1, -1]))

    def time(self) -> datetime:
        return (
            self.choice(BASE_TIMESTAMPS)
            - timedelta(hours=2 * self.randrange(100))
            + self.nudge()
        )

    def admission(self) -> dict:
        start = self.time()
        stay_hours = self.choice(STAY_HOURS)
        end = (
            None
            if stay_hours is None
            else start + timedelta(hours=stay_hours) + self.nudge()
        )
        return {
            "patient_id": self.choice(PATIENT_IDS),
            "gender": self.choice(GENDERS),
            "age": self.choice(AGES),
            "department": self.choice(DEPARTMENTS),
            "admission_time": start,
            "discharge_time": end,
            "bed_id": self.choice(BED_IDS),
            "hospital_id": self.choice(HOSPITAL_IDS),
        }

    def events(self, count: int) -> list[dict]:
        """Generate a mix of new admissions, duplicate retries and corrections."""
        rows = []
        for i in range(count):
            row, draw = self.admission(), self.random()
            if rows and draw < 0.3:
                updated_fields = ["discharge_time", "gender"] if draw < 0.1 else []
                row = self.choice(rows) | {name: row[name] for name in updated_fields}
            lag = (
                timedelta(hours=self.choice([-1, 0, 1, 2, 72, 80, 400])) + self.nudge()
            )
            metadata = {
                "event_id": 3 * i - 30,
                "ingested_at": row["admission_time"] + lag,
            }
            rows.append(row | metadata)
        return rows

    def time_text(self, ts: datetime | None) -> str | None:
        if ts is None:
            return self.choice(
                [None, "", "pending", "2024", "T07:30", "2024-02-30T08:00:00"]
            )
        east_ts = ts + timedelta(minutes=330)
        west_ts = ts - timedelta(minutes=210)
        tz_variants = [
            f"{ts.isoformat()}Z",
            f"{east_ts.isoformat()}+05:30",
            f"{west_ts}-03:30",
        ]
        return self.choice([ts.isoformat(), str(ts), str(ts.date()), *tz_variants])

    def with_text_times(self, row: dict) -> dict:
        admission_time = row["admission_time"] if self.random() < 0.95 else None
        return row | {
            "admission_time": self.time_text(admission_time),
            "discharge_time": self.time_text(row["discharge_time"]),
        }

    def payload(self, row: dict) -> str | None:
        record = self.with_text_times(row)
        fields = {
            name: record[name] for name in self.sample(schemas.ADMISSION.names, 8)
        }
        if self.random() < 0.3:
            name = self.choice([*fields, "Age", "note"])
            fields[name] = self.choice(
                [7, 42.5, "42", 2**31, True, "true", [1], {"a": 1}, "{"]
            )
        if self.random() < 0.1:
            fields.popitem()
        text = json.dumps(fields, ensure_ascii=self.random() < 0.5)
        malformed = [
            None,
            "",
            " \t\n",
            "{}",
            "null",
            f"[{text}]",
            text[:-1],
            text[:40],
            text + "x",
        ]
        return self.choice(malformed) if self.random() < 0.15 else text

    def bronze(self, count: int) -> list[dict]:
        rows = [
            row | {schemas.PAYLOAD_COLUMN: self.payload(row)}
            for row in self.events(count)
        ]
        for row in self.sample(rows, count // 5):
            row[schemas.PAYLOAD_COLUMN] = rows[0][schemas.PAYLOAD_COLUMN]
        return rows

    def messages(self, count: int) -> list[dict]:
        rows, offsets = [], {0: 0, 1: 2**40, 2: 5}
        for row in self.bronze(count):
            partition = self.choice([0, 0, 1, 2])
            text = row[schemas.PAYLOAD_COLUMN]
            offsets[partition] += self.choice([1, 1, 1, 1, 2, 9])
            message = {
                "msg_offset": offsets[partition],
                "msg_partition": partition,
                "topic": "admissions",
                "msg_value": (
                    None
                    if text is None
                    else text.encode().replace(b"\xc3\xa9", b"\xe9")
                ),
                "enqueued_at": row["ingested_at"],
            }
            rows += [message] * self.choice([1, 1, 1, 1, 1, 2, 3])
        return self.sample(rows, len(rows))

    def partner_events(self, count: int) -> list[dict]:
        extra_fields = {
            "triage_level": 3,
            "handover_note": "first line\nzweite Zeile ü",
        }
        return [
            self.with_text_times(self.admission()) | extra_fields for _ in range(count)
        ] * 2

    def versions(self, count: int) -> list[dict]:
        return [
            self.admission()
            | {
                "surrogate_key": 2 * i - 3,
                "patient_id": self.choice(PATIENT_IDS[:45] + [None, ""]),
                "effective_from": self.time(),
                "effective_to": self.choice(
                    [None, self.time(), self.time(), self.time()]
                ),
                "is_current": self.random() < 0.3,
            }
            for i in range(count)
        ]

    def wards(self) -> list[dict]:
        pairs = [
            (name, hospital)
            for name in dict.fromkeys(DEPARTMENTS)
            for hospital in (1, 2, None)
        ]
        return [
            {"surrogate_key": 2 * i, "department": name, "hospital_id": hospital}
            for i, (name, hospital) in enumerate(self.sample(pairs, len(pairs) - 3))
        ]

    def facts(self, count: int) -> list[dict]:
        return [
            row
            | {
                "fact_record_id": row["event_id"],
                "patient_sk": self.choice(
                    [None, 0, -1] + [2 * self.randrange(160) - 3] * 7
                ),
                "department_sk": self.choice([None, 1] + [2 * self.randrange(18)] * 8),
                "admission_date": row["admission_time"].date(),
                "length_of_stay_hours": self.choice(
                    [None, -3.5, 0.0, 7.25, 50.0, 50.5, 99.0]
                ),
                "is_currently_admitted": self.random() < 0.6,
                "record_ingestion_timestamp": NOW,
            }
            for row in self.events(count)
        ]


def write_edge_case_tables(output_dir: Path, seed: int, keep_rows: bool = True) -> str:
    """Write the seven standard tables as Parquet, leaving them empty if ``keep_rows`` is false."""
    generator = EdgeCaseRowGenerator(seed)
    tables = {
        "topic_messages": (generator.messages(300), schemas.TOPIC_MESSAGES),
        "bronze_events": (generator.bronze(600), schemas.BRONZE_EVENTS),
        "patient_events": (generator.events(900), schemas.PATIENT_EVENTS),
        "partner_events": (generator.partner_events(60), PARTNER_EVENTS_SCHEMA),
        "dim_patient": (generator.versions(160), schemas.DIM_PATIENT),
        "dim_department": (generator.wards(), schemas.DIM_DEPARTMENT),
        "fact_patient_operations": (
            generator.facts(400),
            schemas.FACT_PATIENT_OPERATIONS,
        ),
    }
    for name, (rows, schema) in tables.items():
        append_parquet_file(
            output_dir / f"{name}.parquet", rows if keep_rows else [], schema
        )
    return str(output_dir)
