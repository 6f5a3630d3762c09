"""Deterministic per-key random numbers.

Seeded ``sample`` and ``randomSplit`` depend on how rows are partitioned, so
rerunning a job on a different cluster can change which users are kept.  A
hash of the key gives every user the same uniform number wherever it is
computed, which makes sampling and splitting reproducible and keeps all rows
of a user together.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO_POW_32 = 4294967296.0


def unit_hash(key: str | Column, salt: str, seed: int) -> Column:
    """A number in [0, 1) from the first 32 bits of md5(salt:seed:key).

    Use a different ``salt`` for each independent decision (for example
    down-sampling and the train/test split), or the decisions correlate.
    """
    key_col = F.col(key) if isinstance(key, str) else key
    digest = F.md5(F.concat(F.lit(f"{salt}:{seed}:"), key_col.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") / F.lit(_TWO_POW_32)
