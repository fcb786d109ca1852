"""Regular expressions for validating the shop's CSV export format in Spark.

* Fields are comma-separated. A field containing a comma or a double quote is wrapped in double
  quotes, with embedded quotes doubled. Padding and backslashes are literal. An empty field is null.
* A line is *well-formed* if it follows these rules and has exactly one field per table column.
* A field is *valid* if it is null, or is a plain literal that fits its declared type.

Spark's CSV reader tolerates stray quotes, rounds extra decimal places and accepts many date
formats, so it cannot identify the lines to reject. These patterns validate a line in one match.
"""

from __future__ import annotations

import re

from tillroll.schema import Table

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
ANY_FIELD_PATTERN = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^,"]*+)'

_INTEGER_BITS = {"tinyint": 8, "int": 32, "bigint": 64}

_DAY_OF_ANY_YEAR = (
    r"(?:0[1-9]|1[0-2])-(?:0[1-9]|1\d|2[0-8])|(?:0[13-9]|1[0-2])-(?:29|30)"
)
_DAY_OF_LONG_MONTH = r"(?:0[13578]|1[02])-31"
_MULTIPLE_OF_FOUR = r"(?:0[48]|[2468][048]|[13579][26])"
_LEAP_DAY = rf"(?:\d\d{_MULTIPLE_OF_FOUR}|{_MULTIPLE_OF_FOUR}00)-02-29"
_DATE = rf"(?!0)(?:\d{{4}}-(?:{_DAY_OF_ANY_YEAR}|{_DAY_OF_LONG_MONTH})|{_LEAP_DAY})"
_TIME = r"(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d"


def well_formed_line(table: Table) -> str:
    """Return a regex for a line with the expected number of fields, regardless of their values."""
    return (
        rf"\A{ANY_FIELD_PATTERN}(?:,{ANY_FIELD_PATTERN}){{{len(table.columns) - 1}}}+\z"
    )


def valid_line(table: Table) -> str:
    """Return a regex for a well-formed line whose fields are all valid."""
    field_patterns = (
        valid_field_pattern(data_type, index)
        for index, data_type in enumerate(table.columns.values())
    )
    return rf"\A{','.join(field_patterns)}\z"


def valid_field_pattern(data_type: str, field_index: int = 0) -> str:
    """Return a regex for a valid raw field. ``field_index`` keeps capture group names unique."""
    base_type, *type_params = re.findall(r"\w+", data_type)
    if base_type == "string":
        return ANY_FIELD_PATTERN
    if base_type == "varchar":
        return rf'(?:"(?:[^"]|""){{0,{type_params[0]}}}+"|[^,"]{{0,{type_params[0]}}}+)'
    if base_type == "decimal":
        precision, scale = map(int, type_params)
        value_pattern = rf"-?0*\d{{1,{precision - scale}}}+(?:\.\d{{1,{scale}}})?"
    elif base_type in _INTEGER_BITS:
        limit = 2 ** (_INTEGER_BITS[base_type] - 1)
        fewer_digits_pattern = rf"\d{{1,{len(str(limit)) - 1}}}+(?!\d)"
        value_pattern = rf"-?0*(?:{fewer_digits_pattern}|{_less_than_pattern(str(limit))})(?!\d)|-0*{limit}"
    else:
        value_pattern = {"date": _DATE, "timestamp_ntz": f"{_DATE} {_TIME}"}[base_type]
    # The atomic group prevents backtracking into this field when a later one fails to match.
    return rf'(?>(?<quote{field_index}>"?+)(?:{value_pattern})?\k<quote{field_index}>)'


def _less_than_pattern(limit: str) -> str:
    """Return a regex for numbers below ``limit`` that have the same number of digits."""
    return "|".join(
        rf"{limit[:index]}[0-{int(digit) - 1}]\d{{{len(limit) - index - 1}}}"
        for index, digit in enumerate(limit)
        if digit != "0"
    )
