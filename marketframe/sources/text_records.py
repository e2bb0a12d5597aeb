"""Typed rows from text lines that hold one CSV or JSON record each.

Spark's own readers drop the place of a bad line and read half a record as one with
nulls. Here every line keeps its own columns, and a line that is no full record of the declared
schema is marked, so that it can be set aside with its file and line number.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DoubleType, LongType, StringType, StructField, StructType, TimestampNTZType

CSV_FIELD = r'(?:"[^"]*+"|[^",]*+)'
JSON_STRING = r'"(?:[^"\\]|\\.)*+"'
JSON_PAIR = rf'{JSON_STRING}\s*+:\s*+(?:{JSON_STRING}|[^\s",{{}}\[\]]++)'
#: One object without objects or lists inside, and nothing after it.
JSON_RECORD = rf"^\s*+\{{\s*+{JSON_PAIR}(?:\s*+,\s*+{JSON_PAIR})*+\s*+\}}\s*+$"
#: Column for a record that the JSON reader could not finish.
BROKEN = "_broken"
#: Texts that stand for a missing number (a bare NaN comes back in quotes), and the form that each type's other values have.
MISSING = {DoubleType: ("", "null", "NaN", '"NaN"'), LongType: ("", "null")}
FORMS = {
    DoubleType: r"^[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?$",
    LongType: r"^[+-]?[0-9]+$",
    DateType: r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$",
    TimestampNTZType: r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}$",
}


def _csv_records(line: Column, schema: StructType) -> Column:
    """The line's fields as a list of one record, or null if their number is not the schema's."""
    marked = F.concat(F.lit(","), line)
    whole = marked.rlike(f"^(?:,{CSV_FIELD}){{{len(schema)}}}$")
    parts = F.regexp_extract_all(marked, F.lit(f",{CSV_FIELD}"), F.lit(0))
    bare = F.transform(parts, lambda p: F.regexp_replace(p, '^,"?|"$', ""))
    named = [(lambda f, i=i, n=n: F.get(f, F.lit(i)).alias(n)) for i, n in enumerate(schema.names)]
    broken = F.lit(None).cast("string").alias(BROKEN)
    return F.when(whole, F.transform(F.array(bare), lambda f: F.struct(*(field(f) for field in named), broken)))


def _json_records(line: Column, schema: StructType) -> Column:
    """The object's values as text, as a list of one record, or null if the line is no flat object."""
    texts = StructType([StructField(n, StringType()) for n in (*schema.names, BROKEN)])
    options = {"allowSingleQuotes": "false", "columnNameOfCorruptRecord": BROKEN}
    return F.when(line.rlike(JSON_RECORD), F.array(F.from_json(line, texts, options)))


def _typed(text: Column, field: StructField) -> tuple[Column, Column]:
    """A field's value, and whether its text fits the type."""
    kind = type(field.dataType)
    text = F.when(~text.isin(*MISSING.get(kind, ("", "null"))), text)
    if kind is StringType:
        return text, F.lit(True)
    value = F.when(text.rlike(FORMS[kind]), text.try_cast(field.dataType))
    return value, text.isNull() | value.isNotNull()


def parse_lines(lines: DataFrame, schema: StructType, required: list[str], line: str = "line", fmt: str = "format") -> DataFrame:
    """Add the fields of ``schema`` and ``is_malformed`` to text lines.

    ``fmt`` names the column with each line's form, ``csv`` or ``json``. Empty lines and CSV lines with the
    column names are left out. CSV fields come in the schema's order, plain or in double
    quotes; JSON keys in any order. Empty, ``null``, ``NaN`` and absent numbers are null. A line is malformed if it is
    no such record, lacks a ``required`` field or holds a value that does not fit its
    type; all its fields are then null. ``schema`` may have text, whole and decimal numbers, dates and times.
    """
    text, form = F.col(line), F.lower(F.col(fmt))
    records = F.when(form == "csv", _csv_records(text, schema)).when(form == "json", _json_records(text, schema))
    # Taking the record out of a list makes its fields plain columns, so that a line is read only once.
    names = [f"_{n}" for n in schema.names]
    rows = lines.where(text != "").select(*lines.columns, records.isNotNull().alias("_is_record"), F.inline_outer(records).alias(*names, BROKEN))
    is_header = reduce(lambda a, b: a & b, (F.col(f"_{n}").eqNullSafe(n) for n in schema.names))
    rows = rows.where(~((form == "csv") & is_header))
    typed = {f.name: _typed(F.col(f"_{f.name}"), f) for f in schema}
    good = F.col("_is_record") & F.col(BROKEN).isNull()
    for name, (value, fits) in typed.items():
        good = good & fits & (value.isNotNull() if name in required else F.lit(True))
    rows = rows.withColumn("_good", F.coalesce(good, F.lit(False)))
    values = (F.when(F.col("_good"), value).alias(name) for name, (value, _) in typed.items())
    return rows.select(*lines.columns, *values, (~F.col("_good")).alias("is_malformed"))
