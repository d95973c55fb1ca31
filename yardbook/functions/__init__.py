"""Column expressions shared by every operator."""

from yardbook.functions.columns import (
    LOT_TYPES,
    canon,
    is_sold,
    lot_price,
    lot_type_species,
    paddle_from_text,
    round_whole,
    sale_code,
    time_of_day,
    trailing_year_dates,
    year_bounds,
)

__all__ = [
    "LOT_TYPES",
    "canon",
    "is_sold",
    "lot_price",
    "lot_type_species",
    "paddle_from_text",
    "round_whole",
    "sale_code",
    "time_of_day",
    "trailing_year_dates",
    "year_bounds",
]
