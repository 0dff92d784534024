"""Key builders."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def join_key(*parts, sep: str = "_") -> Column:
    """Parts joined by ``sep``. A null part gives a null key, so distinct
    rows can never collapse onto one key the way ``concat_ws`` would."""
    cols = []
    for i, p in enumerate(parts):
        if i:
            cols.append(F.lit(sep))
        cols.append(F.col(p) if isinstance(p, str) else p)
    return F.concat(*cols)
