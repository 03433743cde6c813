"""Column expressions shared by the operators."""

from .keys import has_digit, id_to_key
from .dates import (calendar_parts, date_key, parse_customer_date, parse_order_date,
                    utc_date)
from .money import mean_half_up

__all__ = ["has_digit", "id_to_key", "calendar_parts", "date_key", "parse_customer_date",
           "parse_order_date", "utc_date", "mean_half_up"]
