"""Type inference and casting for CSV fields. Each function takes and returns SQL expressions."""

from __future__ import annotations

from scoreloom.errors import InputError
from scoreloom.functions.numbers import (
    DECIMAL,
    matches_pattern,
    parse_decimal,
    parse_integer,
)

# Field types are bit flags, so ``bit_or`` produces a mask of all the types in a column.
BIGINT, DOUBLE, BOOLEAN, STRING = 1, 2, 4, 8
_BOOLEAN_TEXT = "(?i:true|false)"


def classify_field_type(text: str) -> str:
    return f"""CASE WHEN {text} IS NULL THEN 0
                    WHEN {parse_integer(text)} IS NOT NULL THEN {BIGINT}
                    WHEN {matches_pattern(text, DECIMAL)} THEN {DOUBLE}
                    WHEN {matches_pattern(text, _BOOLEAN_TEXT)} THEN {BOOLEAN}
                    ELSE {STRING} END"""


def narrowest_type(type_mask: str) -> str:
    """Return the name of the narrowest type compatible with every type in ``type_mask``."""
    return f"""CASE WHEN {type_mask} = 0 THEN 'empty'
                    WHEN {type_mask} = {BIGINT} THEN 'bigint'
                    WHEN {type_mask} <= {BIGINT | DOUBLE} THEN 'double'
                    WHEN {type_mask} = {BOOLEAN} THEN 'boolean'
                    ELSE 'string' END"""


def cast_field(text: str, sql_type: str) -> str:
    """Cast a field to ``sql_type``. Empty and invalid values become null."""
    if sql_type == "string":
        return f"nullif({text}, '')"
    if sql_type in ("int", "bigint"):
        return parse_integer(text, sql_type)
    if sql_type == "double":
        return parse_decimal(text)
    if sql_type == "boolean":
        return f"if({matches_pattern(text, _BOOLEAN_TEXT)}, try_cast({text} AS boolean), NULL)"
    raise InputError(
        f"A CSV column can be string, int, bigint, double or boolean, not {sql_type!r}."
    )
