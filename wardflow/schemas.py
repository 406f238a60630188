"""Table schemas. All timestamps are ``timestamp_ntz`` values in UTC."""

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def build_schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def select_fields(schema: StructType, *names: str) -> StructType:
    """Return a schema containing only the named fields of ``schema``."""
    return StructType([schema[name] for name in names])


PAYLOAD_COLUMN = "healthcare_event_payload"

# A ward is one department of one hospital; bed ids are unique only within a hospital.
WARD_KEY = ["hospital_id", "department"]
BED_KEY = ["hospital_id", "bed_id"]

TOPIC_MESSAGES = build_schema(
    msg_offset=LongType(),
    msg_partition=IntegerType(),
    topic=StringType(),
    msg_key=BinaryType(),
    msg_value=BinaryType(),
    enqueued_at=TimestampNTZType(),
)

# Bronze ingested from the topic: rows are keyed by partition and offset.
BRONZE_MESSAGES = build_schema(
    msg_partition=IntegerType(),
    msg_offset=LongType(),
    enqueued_at=TimestampNTZType(),
    healthcare_event_payload=StringType(),
)

# Bronze ingested by a loader that assigns an event id to each row.
BRONZE_EVENTS = build_schema(
    event_id=LongType(),
    ingested_at=TimestampNTZType(),
    healthcare_event_payload=StringType(),
)

# The eight fields of an admission report, which every silver table must have.
ADMISSION = build_schema(
    patient_id=StringType(),
    gender=StringType(),
    age=IntegerType(),
    department=StringType(),
    admission_time=TimestampNTZType(),
    discharge_time=TimestampNTZType(),
    bed_id=IntegerType(),
    hospital_id=IntegerType(),
)

PATIENT_EVENTS = StructType(
    [BRONZE_EVENTS["event_id"], *ADMISSION, BRONZE_EVENTS["ingested_at"]]
)

DIM_PATIENT = build_schema(
    surrogate_key=LongType(),
    patient_id=StringType(),
    gender=StringType(),
    age=IntegerType(),
    effective_from=TimestampNTZType(),
    effective_to=TimestampNTZType(),
    is_current=BooleanType(),
)

DIM_DEPARTMENT = build_schema(
    surrogate_key=LongType(),
    department=StringType(),
    hospital_id=IntegerType(),
)

FACT_PATIENT_OPERATIONS = build_schema(
    fact_record_id=LongType(),
    patient_sk=LongType(),
    department_sk=LongType(),
    admission_time=TimestampNTZType(),
    discharge_time=TimestampNTZType(),
    admission_date=DateType(),
    length_of_stay_hours=DoubleType(),
    is_currently_admitted=BooleanType(),
    bed_id=IntegerType(),
    record_ingestion_timestamp=TimestampNTZType(),
)
