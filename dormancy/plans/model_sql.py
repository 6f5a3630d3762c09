"""Check SQL (DuckDB dialect) for the model-input jobs in ``model_jobs``.

The per-user random numbers are the same md5-based values the library uses
(first 32 bits of ``md5('salt:seed:tdid')`` over 2^32), so the sampled and
split rows can be stated exactly.
"""

from __future__ import annotations

from dormancy.operators.sampling import DOWNSAMPLE_SALT, SPLIT_SALT
from dormancy.operators.vectors import MODEL_FEATURES
from dormancy.plans.feature_sql import FEATURE_OUTPUT, labeled_features_sql, single_segment
from dormancy.plans.study import DEFAULT_STUDY

_LABELED = labeled_features_sql(single_segment())


def unit_hash(salt: str, seed: int, key: str = "tdid") -> str:
    """SQL expression for the per-user number in [0, 1) the library samples and splits with."""
    return (
        f"(CAST('0x' || substr(md5('{salt}:{seed}:' || {key}), 1, 8) AS BIGINT) / 4294967296.0)"
    )


SEED = DEFAULT_STUDY.seed
RATIO = DEFAULT_STUDY.retained_ratio
TRAIN_SHARE = DEFAULT_STUDY.train_share

DOWNSAMPLE_RETAINED_SQL = _LABELED + f"""
SELECT {FEATURE_OUTPUT}, label FROM lf
WHERE label = 1.0 OR {unit_hash(DOWNSAMPLE_SALT, SEED)} < {RATIO}
"""

TRAIN_TEST_SPLIT_SQL = _LABELED + f"""
SELECT {FEATURE_OUTPUT}, label,
       CASE WHEN {unit_hash(SPLIT_SALT, SEED)} < {TRAIN_SHARE} THEN 'train' ELSE 'test' END AS split
FROM lf
"""

FEATURE_VECTORS_SQL = _LABELED + f"""
SELECT tdid, [{', '.join(f'CAST({c} AS DOUBLE)' for c in MODEL_FEATURES)}] AS features, label FROM lf
"""

TRAINING_SET_SQL = _LABELED + f"""
SELECT tdid, [{', '.join(f'CAST({c} AS DOUBLE)' for c in MODEL_FEATURES)}] AS features, label FROM lf
WHERE label = 1.0 OR {unit_hash(DOWNSAMPLE_SALT, SEED)} < {RATIO}
"""

LABEL_INDEX_SQL = _LABELED + """
SELECT label, rows, CAST(row_number() OVER (ORDER BY rows DESC, label) - 1 AS DOUBLE) AS label_index
FROM (SELECT label, CAST(count(*) AS BIGINT) AS rows FROM lf GROUP BY label) c
"""

_UNPIVOT = " UNION ALL ".join(
    f"SELECT '{c}' AS feature, CAST({c} AS DOUBLE) AS value FROM lf" for c in MODEL_FEATURES
)

CATEGORICAL_FEATURE_MAPS_SQL = _LABELED + f"""
, v AS ({_UNPIVOT}),
d AS (SELECT DISTINCT feature, value FROM v),
c AS (SELECT feature FROM d GROUP BY feature HAVING count(*) <= {DEFAULT_STUDY.max_categories})
SELECT feature, value,
       CAST(row_number() OVER (PARTITION BY feature ORDER BY value <> 0.0, value) - 1 AS INTEGER)
         AS category
FROM d WHERE feature IN (SELECT feature FROM c)
"""


def _scaled(c: str) -> str:
    return (
        f"CASE WHEN max({c}) OVER () = min({c}) OVER () THEN 0.5 "
        f"ELSE (CAST({c} AS DOUBLE) - min({c}) OVER ()) / (max({c}) OVER () - min({c}) OVER ()) END"
    )


MINMAX_SCALED_FEATURES_SQL = _LABELED + f"""
SELECT tdid, [{', '.join(_scaled(c) for c in MODEL_FEATURES)}] AS features, label FROM lf
"""
