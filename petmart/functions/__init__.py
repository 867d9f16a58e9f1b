"""Column expressions shared by the jobs; all stay inside the JVM (no Python UDFs)."""

from petmart.functions.dates import parse_sale_date
from petmart.functions.keys import null_safe_hash
from petmart.functions.numeric import mean_half_up, safe_ratio, unscaled

__all__ = ["parse_sale_date", "null_safe_hash", "mean_half_up", "safe_ratio", "unscaled"]
