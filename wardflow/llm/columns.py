"""Column expressions and naming helpers shared across operators."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, regexp_replace


def normalise_whitespace(text: Column) -> Column:
    """Collapse each run of ASCII whitespace to a single space. Null is treated as empty."""
    return regexp_replace(coalesce(text, lit("")), r"[ \x09-\x0D]{2,}|[\x09-\x0D]", " ")


def column_named(name: str) -> Column:
    """Reference a column by its exact name, quoted so that dots are treated literally."""
    return col("`" + name.replace("`", "``") + "`")


def make_unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name
