"""Column expressions for range checks, code lookups, scaling and binning."""

from collections import defaultdict
from collections.abc import Callable, Collection, Mapping

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, pmod, try_divide, when


def in_range(
    value: Column, lower: int | Column | None, upper: int | Column | None
) -> Column:
    """Test whether a value lies in an inclusive range. A bound of None leaves that side unbounded."""
    if lower is None:
        return lit(True) if upper is None else value <= upper
    return value >= lower if upper is None else value.between(lower, upper)


def categorize_code(
    code: Column, code_lists: Mapping[str, Collection[int | str]]
) -> Column:
    """Return the name of the first code list that contains the code, or null if none does."""
    return coalesce(
        *[when(code.isin(*codes), name) for name, codes in code_lists.items()]
    )


def lookup_value(
    key: Column, mapping: Mapping, default=None, as_column: Callable[..., Column] = lit
) -> Column:
    """Look up a key in a small mapping. Keys with the same value share one `isin` check to keep long mappings cheap."""
    keys_by_value = defaultdict(list)
    for mapping_key, value in mapping.items():
        keys_by_value[value].append(mapping_key)
    case_expr = when(lit(False), None)
    for value, keys in keys_by_value.items():
        case_expr = case_expr.when(key.isin(keys), as_column(value))
    return case_expr.otherwise(default)


def min_max_scale(value: Column, window: WindowSpec) -> Column:
    """Min-max scale a value to [0, 1] over a window. Returns null if all values in the window are equal."""
    min_value = F.min(value).over(window)
    return try_divide(value - min_value, F.max(value).over(window) - min_value)


def floor_to_multiple(value: Column, width: int) -> Column:
    """Round a value down to the nearest multiple of `width`."""
    return (value - pmod(value, lit(width))).cast("int")
