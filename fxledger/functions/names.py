"""Investor name tidying for near-miss matching.

Spark has no Unicode normalisation or full case folding built in, so the
tidy form is computed by a vectorised pandas UDF: one Arrow batch at a time,
never row by row through the JVM boundary.
"""

from __future__ import annotations

import sys
import unicodedata

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# Ship this module's code with the UDF, so executors need not have the
# package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def tidy(name: str | None) -> str | None:
    """NFC form, trimmed, white-space runs collapsed to one space, case-folded."""
    if name is None:
        return None
    return " ".join(unicodedata.normalize("NFC", name).split()).casefold()


@F.pandas_udf(StringType())
def _tidy_batch(names: pd.Series) -> pd.Series:
    return names.map(tidy, na_action="ignore")


def tidy_name(name: Column) -> Column:
    """Column form of :func:`tidy`."""
    return _tidy_batch(name)
