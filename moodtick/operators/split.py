"""Deterministic train / hold-out assignment."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# The split's seed and the share of rows that train.
SEED = 11
TRAIN_PERCENT = 60


def hash_bucket(*cols: Column, seed: int = SEED) -> Column:
    """A bucket 0-99 from the first 8 hex digits of ``md5(seed|col|...)``."""
    key = F.concat_ws("|", F.lit(str(seed)), *[c.cast("string") for c in cols])
    h = F.conv(F.substring(F.md5(key), 1, 8), 16, 10).cast("bigint")
    return (h % 100).cast("int")


def is_train(company_id: Column, day: Column, seed: int = SEED,
             percent: int = TRAIN_PERCENT) -> Column:
    """True for about ``percent``% of rows. Depends only on (seed, company_id, day),
    so reruns, repartitioning and added rows never move a row. It mixes past and
    future days: it is not a backtest."""
    return hash_bucket(company_id, day, seed=seed) < percent
