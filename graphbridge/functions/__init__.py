"""Column expressions and row-selection helpers shared by the operators."""

from graphbridge.functions.rows import greatest_per_key, number_rows, numbered_top
from graphbridge.functions.text import has_padding, name_normal_form

__all__ = ["greatest_per_key", "has_padding", "name_normal_form", "number_rows", "numbered_top"]
