"""Names, valid ranges and explicit schemas of the cohort tables."""

from __future__ import annotations

from pyspark.sql import types as T

# The six symptom scores in the order every analysis lists them: interview
# social, communication and repetitive behaviour, then observation social,
# communication and repetitive behaviour.
SCORES: tuple[str, ...] = ("a_social", "a_comm", "a_repet", "b_social", "b_comm", "b_repet")

# Valid range of each score, inclusive.
SCORE_RANGES: dict[str, tuple[float, float]] = {
    "a_social": (0.0, 30.0),
    "a_comm": (0.0, 26.0),
    "a_repet": (0.0, 12.0),
    "b_social": (0.0, 14.0),
    "b_comm": (0.0, 8.0),
    "b_repet": (0.0, 8.0),
}

# Valid range of full-scale IQ, inclusive, and the valid sex codes.
FIQ_RANGE: tuple[float, float] = (1.0, 250.0)
SEX_CODES: tuple[int, ...] = (1, 2)
MALE, FEMALE = 1, 2
ADULT_AGE = 18.0

# Header cells a well-formed intake sheet must carry, each exactly once, after
# trimming and lower-casing. The repetitive-behaviour columns arrive as "rrb".
INTAKE_HEADER_FIELDS: tuple[str, ...] = (
    "a_social", "a_comm", "a_rrb", "b_comm", "b_social", "b_rrb", "sex", "age", "fiq",
)

_SCORE_FIELDS_FILE_ORDER = [
    T.StructField(name, T.DoubleType())
    for name in ("a_social", "a_comm", "a_repet", "b_comm", "b_social", "b_repet")
]

PARTICIPANTS = T.StructType(
    [
        T.StructField("subject_id", T.LongType()),
        T.StructField("site_code", T.StringType()),
        *_SCORE_FIELDS_FILE_ORDER,
        T.StructField("sex", T.IntegerType()),
        T.StructField("age", T.DoubleType()),
        T.StructField("fiq", T.DoubleType()),
        T.StructField("assessed_at", T.TimestampType()),
        T.StructField("notes", T.StringType()),
    ]
)

SITES = T.StructType(
    [
        T.StructField("site_code", T.StringType()),
        T.StructField("site_name", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("opened_on", T.DateType()),
    ]
)

INTAKE_BATCHES = T.StructType(
    [
        T.StructField("batch_id", T.LongType()),
        T.StructField("site_code", T.StringType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("sheet_name", T.StringType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("declared_rows", T.IntegerType()),
        T.StructField("header", T.ArrayType(T.StringType())),
    ]
)

INTAKE_ROWS = T.StructType(
    [
        T.StructField("batch_id", T.LongType()),
        T.StructField("row_index", T.IntegerType()),
        T.StructField("subject_id", T.LongType()),
        *_SCORE_FIELDS_FILE_ORDER,
        T.StructField("sex", T.IntegerType()),
        T.StructField("age", T.DoubleType()),
        T.StructField("fiq", T.DoubleType()),
        T.StructField("assessed_at", T.TimestampType()),
        T.StructField("loaded_at", T.TimestampType()),
    ]
)

# Schemas of the tables this library reads by name. Tables without an entry are
# read with the schema stored in their files.
TABLE_SCHEMAS: dict[str, T.StructType] = {
    "participants": PARTICIPANTS,
    "sites": SITES,
    "intake_batches": INTAKE_BATCHES,
    "intake_rows": INTAKE_ROWS,
}
