"""Column-level helpers: text, dates, numbers and bounded lookups.

All helpers build Catalyst expressions from built-in functions, so they run
inside whole-stage code generation with no Python evaluation.
"""

from rollcall.functions.text import (base_name, first_int, title_case,
                                     year_in_name)
from rollcall.functions.dates import local_time, local_date, epoch_seconds
from rollcall.functions.numeric import half_even, mean_half_even
from rollcall.functions.lookups import bounded_broadcast, map_lookup

__all__ = [
    "base_name", "first_int", "title_case", "year_in_name", "local_time",
    "local_date", "epoch_seconds", "half_even", "mean_half_even",
    "bounded_broadcast", "map_lookup",
]
