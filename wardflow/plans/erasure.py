"""Erase patients from every layer, regardless of the case or position of their id in a record."""

from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    explode,
    lit,
    lower,
    nullif,
    regexp_extract_all,
    split,
)

from wardflow.operators.joins import with_membership_flag
from wardflow.plans.silver import event_id
from wardflow.plans.silver_table import (
    BRONZE,
    EVENTS,
    read_bronze,
    read_silver,
    require_complete,
)
from wardflow.plans.star import DEPARTMENTS, FACTS, PATIENTS
from wardflow.schemas import PAYLOAD_COLUMN
from wardflow.scratch import checkpointed
from wardflow.sources.table_folder import TableFolder

ERASURE_RECEIPT = "erasure_receipt"

# The lookahead also matches overlapping ids.
_UUID_PATTERN = r"(?=(\p{XDigit}{8}(?:-\p{XDigit}{4}){3}-\p{XDigit}{12}))"


class LayerPaths(NamedTuple):
    """Paths of the bronze, silver and gold layers."""

    bronze: str
    silver: str
    gold: str


class IncompleteErasureError(RuntimeError):
    """A file under the target path still contains a requested id, so nothing was published."""


def erase_patients(
    requests: DataFrame, layers: LayerPaths, target: str, table_format: str = "parquet"
) -> TableFolder:
    """Publish all layers to ``target``, excluding the patients listed in ``requests``.

    Every UUID within a ``patient_id`` of ``requests`` is erased. A row is dropped if its patient
    id or payload contains one (case-insensitive), and dropping a patient version cascades to its
    facts. ``ERASURE_RECEIPT`` lists each erased row by ``table_name`` and ``row_id``, and contains
    no patient ids.

    Tables are published atomically after all their files have been checked for the ids, so an
    interrupted run is safe to retry. Nothing is deleted in place: ``target`` becomes the path of
    every layer, and the old folders must be retired separately. Later requests need a new
    ``target``.
    """
    spark = requests.sparkSession
    requested_ids = checkpointed(
        requests.select(_explode_uuids(_extract_uuids(requests))).distinct()
    )
    bronze = read_bronze(spark, layers.bronze, table_format)
    gold = TableFolder(spark, layers.gold)
    tables = TableFolder(spark, target, table_format=table_format)

    def erase_rows(
        name: str, df: DataFrame, row_id: Column, extra_condition: Column = lit(False)
    ) -> DataFrame:
        """Write the table without the matching rows, and return the erased row ids."""
        matching_id_lists = checkpointed(_find_matching_id_lists(df, requested_ids))
        flagged = with_membership_flag(
            df, "_is_named", _extract_uuids(df), matching_id_lists, row_id
        )
        should_erase = col("_is_named") | extra_condition
        retained = tables.replace(
            name, flagged.filter(~should_erase).drop("_is_named", "_lost_version")
        )
        erased_ids = checkpointed(
            flagged.filter(should_erase).select(row_id.alias("row_id"))
        )
        require_complete(df.count(), retained.count() + erased_ids.count())
        all_files_df = spark.read.load(
            f"{target}/{name}",
            table_format,
            retained.schema,
            recursiveFileLookup="true",
        )
        if not _find_matching_id_lists(all_files_df, requested_ids).isEmpty():
            raise IncompleteErasureError(
                f"{target}/{name} holds files of earlier requests"
            )
        return erased_ids

    erased = {
        BRONZE: erase_rows(BRONZE, bronze, event_id(bronze)),
        EVENTS: erase_rows(
            EVENTS, read_silver(spark, layers.silver, table_format), col("event_id")
        ),
        PATIENTS: erase_rows(PATIENTS, gold.read(PATIENTS), col("surrogate_key")),
    }
    patient_sk = col("patient_sk")
    fact_id = col("fact_record_id")
    facts = with_membership_flag(
        gold.read(FACTS), "_lost_version", patient_sk, erased[PATIENTS], fact_id
    )
    erased[FACTS] = erase_rows(FACTS, facts, fact_id, col("_lost_version"))
    if DEPARTMENTS in gold:
        tables.replace(DEPARTMENTS, gold.read(DEPARTMENTS))

    receipts = [
        row_ids.select(lit(name).alias("table_name"), col("row_id").cast("string"))
        for name, row_ids in erased.items()
    ]
    tables.replace(ERASURE_RECEIPT, reduce(DataFrame.union, receipts))
    tables.publish()
    return tables


def _find_matching_id_lists(df: DataFrame, requested_ids: DataFrame) -> DataFrame:
    """Return the distinct ``_extract_uuids`` values that contain a UUID in ``requested_ids``.

    Lists are deduplicated before the join, so a frequent placeholder id is looked up only once.
    """
    id_lists = df.select(_extract_uuids(df).alias("_named")).distinct()
    matches = id_lists.select("_named", _explode_uuids(col("_named"))).join(
        requested_ids, "uuid"
    )
    return matches.select("_named").distinct()


def _extract_uuids(df: DataFrame) -> Column:
    """Extract all UUIDs in a row's payload or patient id as a lowercase, space-separated string."""
    text = concat_ws(
        " ", *[name for name in (PAYLOAD_COLUMN, "patient_id") if name in df.columns]
    )
    return lower(array_join(regexp_extract_all(text, lit(_UUID_PATTERN)), " "))


def _explode_uuids(ids: Column) -> Column:
    return explode(split(nullif(ids, lit("")), " ")).alias("uuid")
