"""Raw uploaded CSV lines into typed listing rows.

Each uploaded file arrives as ``(dataset_id, line_no, line)`` rows. Line 1 of
a file is its header, in English or Spanish, in any column order. The header
rows (one per file) are joined back to the body lines, so every line is parsed
on its own with column expressions: no file is gathered into one task.

Malformed lines are not dropped silently: ``parse_uploads`` returns them with
a reason, and ``ingest`` writes them to a quarantine table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from homescope.session import new_work_path
from homescope.sources.tables import append_new

# Header names a file may use, in Spanish and English, and the listing column each means.
HEADER_NAMES = {
    "precio": "price",
    "area_m2": "area",
    "habitaciones": "rooms",
    "banos": "baths",
    "ano_construccion": "year_built",
    "zona": "zone_id",
    "fecha": "listed_on",
    "tipo": "category",
    "price": "price",
    "area": "area",
    "rooms": "rooms",
    "baths": "baths",
    "year_built": "year_built",
    "zone_id": "zone_id",
    "listed_on": "listed_on",
    "category": "category",
}
# Field texts (after trimming) that mean a missing value.
MISSING_TOKENS = [
    "", "NA", "N/A", "n/a", "null", "NULL", "nan", "NaN", "-nan", "-NaN", "#N/A", "#N/A N/A", "#NA",
    "None", "<NA>", "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN",
]
# A leading byte-order mark (U+FEFF), as a Java regular expression.
BOM_PATTERN = r"^\x{FEFF}"
DECIMAL = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
INTEGER = r"^[+-]?[0-9]+$"
# Commas that separate fields: those followed by an even number of quotes.
FIELD_SEPARATOR = ',(?=(?:[^"]*"[^"]*")*[^"]*$)'

DOUBLE_COLUMNS = ["price", "area"]
LONG_COLUMNS = ["rooms", "baths", "year_built", "zone_id"]
TEXT_COLUMNS = ["listed_on", "category"]
OUTPUT = ["dataset_id", "line_no", *DOUBLE_COLUMNS, *LONG_COLUMNS, *TEXT_COLUMNS]


def _field(raw: Column) -> Column:
    """A field without its quotes; null when it is a missing-value token."""
    text = F.regexp_replace(raw, '"', "")
    return F.when(~F.trim(text).isin(*MISSING_TOKENS), text)


def parse_uploads(lines: DataFrame) -> DataFrame:
    """Every body line with its typed fields and ``reason`` (null when accepted)."""
    canon = F.create_map(*[x for k, v in HEADER_NAMES.items() for x in (F.lit(k), F.lit(v))])
    headers = lines.where(F.col("line_no") == 1).select(
        "dataset_id",
        F.regexp_replace("line", BOM_PATTERN, "").alias("_header"),
    )
    headers = headers.withColumn(
        "_names", F.transform(F.split("_header", ","), lambda x: F.coalesce(canon[F.lower(F.trim(x))], F.lit("")))
    )
    body = lines.where(F.col("line_no") > 1).join(headers, "dataset_id")
    fields = F.split(F.col("line"), FIELD_SEPARATOR, -1)
    body = body.withColumn("_f", fields)
    reason = (
        F.when(F.trim(F.regexp_replace("line", BOM_PATTERN, "")) == "", "blank")
        .when(F.trim(F.regexp_replace("line", BOM_PATTERN, "")) == F.trim("_header"), "header")
        .when(F.size("_f") != F.size("_names"), "field_count")
    )
    body = body.withColumn("reason", reason)

    def value(c: str) -> Column:
        pos = F.array_position("_names", c)
        return F.when(pos > 0, _field(F.element_at("_f", pos.cast("int"))))

    cols = []
    for c in DOUBLE_COLUMNS:
        v = F.trim(value(c))
        cols.append(F.when(v.rlike(DECIMAL), v.try_cast("double")).alias(c))
    for c in LONG_COLUMNS:
        v = F.trim(value(c))
        cols.append(F.when(v.rlike(INTEGER), v.try_cast("bigint")).alias(c))
    for c in TEXT_COLUMNS:
        cols.append(value(c).alias(c))
    return body.select(
        F.col("dataset_id").cast("bigint"), F.col("line_no").cast("bigint"), *cols, "reason", F.col("line").alias("text")
    )


def ingest_uploads(lines: DataFrame) -> DataFrame:
    """Accepted lines as typed listing rows."""
    return parse_uploads(lines).where(F.col("reason").isNull()).select(*OUTPUT)


def quarantine(lines: DataFrame) -> DataFrame:
    return parse_uploads(lines).where(F.col("reason").isNotNull()).select("dataset_id", "line_no", "text", "reason")


def ingest(lines: DataFrame, store: str | None = None) -> DataFrame:
    """Append accepted rows to ``<store>/listings`` and rejected lines to ``<store>/quarantine``.

    Returns the listing store. Files (one per dataset_id) that a table already holds are not
    written to it again, so a restart after a failure completes the work. A header-only file
    writes nothing and raises nothing. Without ``store`` a new one is started.
    """
    store = store or new_work_path(lines.sparkSession, "ingest")
    append_new(quarantine(lines), f"{store}/quarantine", "dataset_id")
    return append_new(ingest_uploads(lines), f"{store}/listings", "dataset_id")
