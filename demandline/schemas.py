"""Declared schemas of the planning extract tables and of the job outputs.

Every column is nullable: the extract is raw and the jobs must treat NULL with
SQL three-valued logic rather than rely on cleaned input. Quantities are exact
decimals with three places, the precision of the source system's unit fields.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

QTY: DecimalType = DecimalType(18, 3)


def _struct(*cols: tuple[str, DataType]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in cols])


S, I, L, D, T, B = StringType(), IntegerType(), LongType(), DateType(), TimestampType(), BooleanType()

RESB = _struct(
    ("rsnum", L), ("rspos", I), ("werks", S), ("matnr", S), ("bdart", S), ("bdter", D),
    ("bdmng", QTY), ("enmng", QTY), ("meins", S), ("lgort", S), ("aufnr", S), ("plnum", S),
    ("xloek", S), ("kzear", S), ("changed_at", T),
)
VBAK = _struct(("vbeln", S), ("erdat", D), ("auart", S), ("vkorg", S), ("kunnr", S))
VBAP = _struct(
    ("vbeln", S), ("posnr", I), ("werks", S), ("matnr", S), ("bedae", S), ("kwmeng", QTY),
    ("meins", S), ("pstyv", S), ("arktx", S),
)
VBUP = _struct(("vbeln", S), ("posnr", I), ("gbsta", S))
VBEP = _struct(
    ("vbeln", S), ("posnr", I), ("etenr", I), ("mbdat", D), ("edatu", D), ("wmeng", QTY),
    ("bmeng", QTY), ("ingested_at", T),
)
LIPS = _struct(
    ("vbeln", S), ("posnr", I), ("vgbel", S), ("vgpos", I), ("matnr", S), ("werks", S),
    ("lfimg", QTY), ("erdat", D), ("ingested_at", T),
)
LIKP = _struct(("vbeln", S), ("lfart", S), ("erdat", D), ("wadat_ist", D))
LOB_DAYS = _struct(
    ("material", S), ("location", S), ("z_date", D), ("start_actual", QTY), ("in_transit", QTY),
    ("forecasted", QTY), ("requirement_a", QTY), ("requirement_b", QTY), ("z_start", QTY),
    ("z_end", QTY),
)

#: Source tables by name, as they are stored in a planning extract folder.
TABLES: dict[str, StructType] = {
    "resb": RESB,
    "vbak": VBAK,
    "vbap": VBAP,
    "vbup": VBUP,
    "vbep": VBEP,
    "lips": LIPS,
    "likp": LIKP,
    "lob_days": LOB_DAYS,
}

#: Columns of the requirement table that the forecast reads.
RESB_FORECAST_COLUMNS = [
    "rsnum", "rspos", "werks", "matnr", "bdart", "bdter", "bdmng", "enmng",
    "lgort", "aufnr", "plnum", "xloek", "kzear",
]

#: Columns of the daily stock projection, in stored order.
LOB_COLUMNS = [f.name for f in LOB_DAYS.fields]

#: Key columns of the forecast table.
FORECAST_KEY = ["LOCATION", "MATERIAL", "DEMAND_TYPE"]


def month_column(n: int) -> str:
    """Storage name of forecast month column ``n``.

    Month ``n`` is labelled ``Current_Month+n`` in reports; a ``+`` is not
    a portable column name, so the stored table uses ``Current_Month_n``.
    """
    return "Current_Month" if n == 0 else f"Current_Month_{n}"


def month_label(n: int) -> str:
    """Report header of forecast month ``n`` as the planning sheet shows it."""
    return "Current_Month" if n == 0 else f"Current_Month+{n}"


def forecast_schema(months: int = 18) -> StructType:
    """Schema of the wide forecast table for a horizon of ``months`` months."""
    cols = [(c, S) for c in FORECAST_KEY]
    cols += [(month_column(n), QTY) for n in range(months + 1)]
    cols += [("TIMESTAMP", T)]
    return _struct(*cols)
