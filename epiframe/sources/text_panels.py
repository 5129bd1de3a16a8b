"""Loading panels delivered as delimited text files.

Outside systems often deliver the panels as CSV with every field as text.
The loader reads them with an explicit all-text schema and an explicit
NULL marker (so NULL, an empty field and a space stay apart), then
converts to the typed panel schema:

* counts: NULL stays NULL, blank becomes 0, digits with an optional
  '.0' suffix convert, and any other text fails the load (strict) or
  sends the line to quarantine (``strict=False``);
* the day: ISO text, M/d/yyyy, or ``date_format`` when given; text that
  cannot be read becomes NULL;
* text is copied unchanged, line breaks and quotes included; only a field
  that is exactly the NULL marker is NULL, an empty one is empty text;
* ``blank_continent`` fills a missing continent with '' for sources that
  leave aggregate rows empty.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from epiframe.functions.dates import parse_report_date
from epiframe.functions.numeric import parse_count
from epiframe.operators.staging import publish_table
from epiframe.sources import schemas

NULL_MARKER = "\\N"
#: A file whose fields may hold line breaks is read whole by one task.
RECORDS_PER_FILE = 500_000

PANELS = {"outcomes": schemas.OUTCOMES, "vaccinations": schemas.VACCINATIONS}


def text_schema(typed: T.StructType) -> T.StructType:
    """The typed schema with every field as text."""
    return T.StructType([T.StructField(f.name, T.StringType()) for f in typed.fields])


def read_text(spark: SparkSession, path: str, panel: str, null_marker: str = NULL_MARKER,
              delimiter: str = ",") -> DataFrame:
    """Read a delimited text panel, all fields as text.  The header must name
    the panel's columns in their order; quotes inside text are doubled."""
    rows = (spark.read.schema(text_schema(PANELS[panel]))
            .option("header", "true").option("enforceSchema", "false")
            .option("sep", delimiter).option("escape", '"').option("multiLine", "true")
            .option("ignoreLeadingWhiteSpace", "false")
            .option("ignoreTrailingWhiteSpace", "false")
            .option("mode", "FAILFAST")
            # The reader takes an empty field for NULL, whatever marks NULL.
            .option("nullValue", "\0")
            .csv(path))
    return rows.select(*[F.nullif(F.coalesce(c, F.lit("")), F.lit(null_marker)).alias(c)
                         for c in rows.columns])


def convert_text_panel(text: DataFrame, panel: str, date_format: str | None = None,
                       strict: bool = True, blank_continent: bool = False):
    """Typed rows from a text panel.  With ``strict`` returns the typed
    DataFrame and fails on invalid counts when evaluated; otherwise returns
    (typed rows, quarantined lines with the first invalid column)."""
    typed_schema = PANELS[panel]
    counts = [f.name for f in typed_schema.fields if f.dataType == T.LongType()]
    parsed = {c: parse_count(c) for c in counts}
    if date_format:
        day = F.try_to_date(F.trim(F.col("date")), date_format)
    else:
        day = parse_report_date("date")
    cols = []
    for f in typed_schema.fields:
        if f.name in parsed:
            value, ok = parsed[f.name]
            if strict:
                message = F.concat(F.lit(f"invalid {f.name}: '"), F.col(f.name), F.lit("'"))
                value = F.when(ok, value).otherwise(F.raise_error(message).cast("bigint"))
            cols.append(value.alias(f.name))
        elif f.name == "date":
            cols.append(day.alias("date"))
        elif f.name == "continent" and blank_continent:
            cols.append(F.coalesce(F.col("continent"), F.lit("")).alias("continent"))
        else:
            cols.append(F.col(f.name))
    if strict:
        return text.select(*cols)
    bad_col = F.coalesce(*[F.when(~parsed[c][1], F.lit(c)) for c in counts])
    bad_val = F.coalesce(*[F.when(~parsed[c][1], F.col(c)) for c in counts])
    tagged = text.select(*cols, bad_col.alias("__bad_column"), bad_val.alias("__bad_value"),
                         *[F.col(c).alias(f"__raw_{c}") for c in ["location", "date"]])
    valid = tagged.filter(F.col("__bad_column").isNull()).select(*typed_schema.fieldNames())
    rejected = tagged.filter(F.col("__bad_column").isNotNull()).select(
        F.col("__raw_location").alias("location"), F.col("__raw_date").alias("date"),
        F.col("__bad_column").alias("column"), F.col("__bad_value").alias("value"))
    return valid, rejected


def write_text(df: DataFrame, path: str, null_marker: str = NULL_MARKER) -> None:
    """Write a panel as CSV text with a header and the NULL marker to a new
    folder, quoting text where needed.  Files stay small, however large the
    panel's own ones are."""
    (df.write.option("maxRecordsPerFile", RECORDS_PER_FILE)
     .option("header", "true").option("nullValue", null_marker).option("emptyValue", "")
     .option("escape", '"').option("ignoreLeadingWhiteSpace", "false")
     .option("ignoreTrailingWhiteSpace", "false").csv(path))


def load_text_panel(spark: SparkSession, path: str, panel: str, table: str, location: str,
                    date_format: str | None = "yyyy-MM-dd", delimiter: str = ",") -> DataFrame:
    """Load text files into the typed catalog table ``table``, replacing its
    rows, and read them.

    ``location`` must be a fresh folder.  A count that is none fails the load;
    then nothing is stored and the table keeps the rows it had."""
    text = read_text(spark, path, panel, delimiter=delimiter)
    return publish_table(convert_text_panel(text, panel, date_format), table, location)
