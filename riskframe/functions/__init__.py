"""Column expressions shared by the operators; all run inside the JVM."""

from riskframe.functions.expressions import (
    bin_by_edges, finite_or_null, is_missing_code, safe_corr, safe_div, seeded_hash,
)

__all__ = [
    "safe_div", "finite_or_null", "bin_by_edges", "seeded_hash", "safe_corr",
    "is_missing_code",
]
