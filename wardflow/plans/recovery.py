"""Reparse quarantined payloads, recovering only unambiguous values.

Three defects can be fixed without guessing: a truncated payload keeps its complete fields, a
single object inside an array is unwrapped, and ``"42"`` or ``42.0`` is cast to the integer 42.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, regexp_extract, regexp_replace, when
from pyspark.sql.types import IntegerType, StringType

from wardflow.functions.measures import has_patient
from wardflow.operators.json_objects import parse_fields
from wardflow.schemas import ADMISSION, PATIENT_EVENTS, PAYLOAD_COLUMN, build_schema

RECOVERED_EVENTS = "recovered_events"

_JSON_ARRAY_PATTERN = r"(?s)\A\s*+\[(.*)\]\s*+\z"

# Match an object's leading scalar fields that end in a comma; the next value may be truncated.
_JSON_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
_COMPLETE_FIELDS_PATTERN = rf"\A\s*+\{{(?:\s*+{_JSON_STRING_PATTERN}\s*+:\s*+(?:{_JSON_STRING_PATTERN}|[\w.+-]++)\s*+,)++"


def recover_events(quarantine: DataFrame) -> DataFrame:
    """Return the quarantined rows that yield a patient id when reparsed, as events.

    The ``remedy`` column is 'retyped', 'unwrapped' or 'closed'. Unrecoverable fields are null,
    and no value-level repairs are applied.
    """
    payload = col(PAYLOAD_COLUMN)
    remedy = (
        when(col("reason") == "wrong_type", "retyped")
        .when(payload.rlike(_JSON_ARRAY_PATTERN), "unwrapped")
        .otherwise("closed")
    )
    repaired_payload = (
        when(col("remedy") == "retyped", payload)
        .when(
            col("remedy") == "unwrapped",
            regexp_extract(payload, _JSON_ARRAY_PATTERN, 1),
        )
        .otherwise(
            regexp_replace(
                regexp_extract(payload, _COMPLETE_FIELDS_PATTERN, 0), r",\z", "}"
            )
        )
    )
    candidates = (
        quarantine.filter(col("reason").isin("malformed", "wrong_type"))
        .withColumn("remedy", remedy)
        .select("event_id", "ingested_at", "remedy", repaired_payload.alias("mended"))
    )

    field_types = {field.name: field.dataType for field in ADMISSION}
    integer_fields = [
        name for name, data_type in field_types.items() if data_type == IntegerType()
    ]
    relaxed_schema = build_schema(
        **field_types | dict.fromkeys(integer_fields, StringType())
    )
    return (
        parse_fields(candidates, "mended", relaxed_schema)
        .filter(has_patient())
        .withColumns({name: _parse_integer(col(name)) for name in integer_fields})
        .select(*PATIENT_EVENTS.names, "remedy")
    )


def _parse_integer(text: Column) -> Column:
    digits = regexp_extract(text, r"\A\s*+(-?\d++)(?:\.0++)?\s*+\z", 1)
    return when(digits != "", digits.try_cast("int"))
