"""Name keys for comparing product names.

A name's key is its Unicode NFKC form with surrounding white space removed,
lower-cased; NULL for a NULL name. Spark has no Unicode normalization
function, so names holding non-ASCII characters go through a vectorized
(Arrow) pandas UDF; pure-ASCII names, where NFKC changes nothing, are keyed
with JVM expressions only.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

ASCII_ONLY = r"^[\x00-\x7F]*\z"


def nfkc_key_text(name: str | None) -> str | None:
    """The name key of one name: NFKC form, surrounding white space removed, lower-cased."""
    if name is None:
        return None
    return unicodedata.normalize("NFKC", name).strip().lower()


def _nfkc_keys(names: pd.Series) -> pd.Series:
    return names.map(nfkc_key_text, na_action="ignore")


# Declared nondeterministic only so that the optimizer evaluates it once per
# row instead of copying it into filters that are pushed below it.
_nfkc_key = F.pandas_udf(_nfkc_keys, StringType()).asNondeterministic()


def ascii_key(name: Column) -> Column:
    """The name key of a pure-ASCII name, where NFKC changes nothing."""
    # Python's str.strip() removes these ASCII white-space characters.
    return F.lower(F.regexp_replace(name, r"^[\s\x1c-\x1f]+|[\s\x1c-\x1f]+\z", ""))


def with_name_key(df: DataFrame, name: str = "name", key: str = "name_key") -> DataFrame:
    """Add the name key; only rows with non-ASCII names pay for Python."""
    col = F.col(name)
    plain = df.where(col.isNull() | col.rlike(ASCII_ONLY)).withColumn(key, ascii_key(col))
    other = df.where(col.isNotNull() & ~col.rlike(ASCII_ONLY)).withColumn(key, _nfkc_key(col))
    return plain.unionByName(other)
