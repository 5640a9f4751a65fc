"""Labels for the phone's sleep stage codes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

AWAKE, LIGHT, DEEP, REM = 1, 4, 5, 6
# Labels for the known stage_type codes.
STAGE_LABELS = {AWAKE: "awake", LIGHT: "light", DEEP: "deep", REM: "REM"}
OTHER_STAGE = "other"


def sleep_stage_label(code_col: str = "stage_type") -> Column:
    """Map a sleep stage code to its label. Unknown and null codes map to ``other``."""
    label_exprs = [
        F.when(F.col(code_col) == code, label) for code, label in STAGE_LABELS.items()
    ]
    return F.coalesce(*label_exprs, F.lit(OTHER_STAGE))
