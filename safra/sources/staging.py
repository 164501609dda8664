"""Typed view of the all-text staging copies of the star tables.

An empty text or NULL becomes NULL; keys and codes become bigint, year and
decade smallint, the reference date a date (yyyy-mm-dd), measures
decimal(18,2). Text that does not convert, or is out of range, becomes NULL
instead of failing the load. The flag accepts only 'true' and 'false' in any
case. State and region keep their text (empty becomes NULL); names and the
crop group pass through unchanged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from safra import schemas

DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"

# Columns that keep their text, with empty text meaning NULL.
NULLABLE_TEXT = ("uf", "regiao")
# Columns copied as they are.
PASS_THROUGH = ("municipio", "produto", "grupo")


def _present(c: str) -> Column:
    return F.nullif(F.col(c), F.lit(""))


def cast_column(c: str, dtype) -> Column:
    """The typed value of staging column `c` (NULL when it does not convert)."""
    v = _present(c)
    if c in PASS_THROUGH:
        return F.col(c)
    if c in NULLABLE_TEXT:
        return v
    if c == "flag_area_inconsistente":
        low = F.lower(v)
        return F.when(low == "true", F.lit(True)).when(low == "false", F.lit(False)) \
            .cast("boolean")
    if c == "data_referencia":
        return F.when(v.rlike(DATE_TEXT), v.try_cast("date")).cast("date")
    return v.try_cast(dtype)


def typed_columns(table: str) -> list[str]:
    """Columns of `table` that undergo a type conversion."""
    return [f.name for f in schemas.STAR[table].fields
            if f.name not in PASS_THROUGH and f.name not in NULLABLE_TEXT]


def cast_table(staged: DataFrame, table: str, keep_text: bool = False) -> DataFrame:
    """The staging table with every column converted to its warehouse type.

    With `keep_text`, `_linha` keeps the staged text of the row as JSON.
    """
    fields = schemas.STAR[table].fields
    extra = [F.to_json(F.struct(*[f.name for f in fields])).alias("_linha")] if keep_text else []
    return staged.select(*[cast_column(f.name, f.dataType).alias(f.name) for f in fields], *extra)


def cast_rejects(staged: DataFrame, table: str) -> DataFrame:
    """Per typed column: non-empty values and those that become NULL when cast."""
    cols = typed_columns(table)
    aggs = []
    for c in cols:
        given = F.col(c).isNotNull() & (F.col(c) != "")
        lost = given & cast_column(c, schemas.STAR[table][c].dataType).isNull()
        aggs += [F.count_if(given).alias(f"v_{c}"), F.count_if(lost).alias(f"r_{c}")]
    counts = staged.agg(*aggs)
    stacked = F.explode(F.array(*[F.struct(F.lit(c).alias("coluna"),
                                           F.col(f"v_{c}").cast("long").alias("valores"),
                                           F.col(f"r_{c}").cast("long").alias("rejeitados"))
                                  for c in cols]))
    name = table
    return counts.select(stacked.alias("s")).select(F.lit(name).alias("tabela"), "s.*")
