"""Strict CSV parsing: map fields to a schema by position, or reject the line with a reason.

Spark's CSV parser tolerates bad input such as stray quotes or ``NaN`` in a numeric field. Loads
must reject it, so each line is validated against a regex built from the schema before parsing.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, from_csv, isnull, when

from groundstop.functions.values import (
    DECIMAL_PATTERN,
    INTEGER_PATTERN,
    any_of,
    matches,
)
from groundstop.operators.tuning import with_column_no_pushdown
from groundstop.schemas import DOUBLE, INT, TEXT, Columns, to_struct_type

# A field is either fully quoted, with inner quotes doubled, or contains no quotes. Possessive
# quantifiers let lines of any length match without backtracking.
_ANY_FIELD = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^",]*+)'
_FIELD_PATTERNS = {
    TEXT: _ANY_FIELD,
    INT: f'(?:{INTEGER_PATTERN}|"{INTEGER_PATTERN}")?+',
    DOUBLE: f'(?:{DECIMAL_PATTERN}|"{DECIMAL_PATTERN}")?+',
}

# Use a nullValue that cannot occur in a line, so an empty field is null and a quoted empty one is ''.
_PARSER_OPTIONS = {"escape": '"', "nullValue": "\n"}


def parse_csv(lines: DataFrame, fields: Columns) -> DataFrame:
    """Parse ``line_text`` into the typed ``fields`` and flag malformed lines in ``problem``.

    ``problem`` is ``bad_quoting``, ``field_count`` or ``bad_number``, or null for a valid line.
    """
    text = col("line_text")
    is_well_formed = matches(
        text, ",".join(_FIELD_PATTERNS[dtype] for dtype in fields.values())
    )
    # Parse integers as doubles first, because the parser accepts surrounding spaces for doubles.
    schema = to_struct_type(
        {name: DOUBLE if dtype == INT else dtype for name, dtype in fields.items()}
    )
    record = when(
        is_well_formed, from_csv(text, schema.simpleString(), _PARSER_OPTIONS)
    )

    int_cols = [name for name, dtype in fields.items() if dtype == INT]
    double_cols = [name for name, dtype in fields.items() if dtype == DOUBLE]
    is_malformed = any_of(
        [
            isnull("_record"),
            *[~col(name).between(-(2**31), 2**31 - 1) for name in int_cols],
            *[F.abs(name) == float("inf") for name in double_cols],
        ]
    )
    return (
        with_column_no_pushdown(lines, "_record", record)
        .select("*", "_record.*")
        .withColumn(
            "problem", when(is_malformed, _classify_parse_error(text, len(fields)))
        )
        .withColumns({name: col(name).try_cast("int") for name in int_cols})
        .drop("_record")
    )


def _classify_parse_error(text: Column, field_count: int) -> Column:
    return (
        when(~matches(text, f"{_ANY_FIELD}(?:,{_ANY_FIELD})*+"), "bad_quoting")
        .when(
            ~matches(text, f"{_ANY_FIELD}(?:,{_ANY_FIELD}){{{field_count - 1}}}"),
            "field_count",
        )
        .otherwise("bad_number")
    )
