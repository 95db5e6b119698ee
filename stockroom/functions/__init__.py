"""Column expressions: lenient numbers, sale dates and text conventions."""

from stockroom.functions.dates import sale_day
from stockroom.functions.numeric import (
    fill_count,
    fill_number,
    amount,
    line_value,
    money,
    money_sum,
    numeric_text,
    parse_count,
    parse_number,
)
from stockroom.functions.text import NULL_TOKENS, is_null_token, null_tokens_to_null

__all__ = [
    "NULL_TOKENS",
    "fill_count",
    "fill_number",
    "is_null_token",
    "amount",
    "line_value",
    "money",
    "money_sum",
    "null_tokens_to_null",
    "numeric_text",
    "parse_count",
    "parse_number",
    "sale_day",
]
