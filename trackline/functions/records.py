"""Row rendering for loading, and failure classification of weather fetches."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trackline.schemas import RATE_LIMIT_MARKERS


def null_nans(df: DataFrame) -> DataFrame:
    """Replace NaN by null in every floating column."""
    floats = (T.DoubleType, T.FloatType)
    return df.select(
        *[
            (F.when(~F.isnan(F.col(f.name)), F.col(f.name)).alias(f.name))
            if isinstance(f.dataType, floats)
            else F.col(f.name)
            for f in df.schema.fields
        ]
    )


def json_record(df: DataFrame) -> Column:
    """A JSON object per row with every column present: nulls are written, NaN as null."""
    return F.to_json(F.struct(*[F.col(c) for c in df.columns]), {"ignoreNullFields": "false"})


def is_rate_limited(error_text: Column) -> Column:
    """True when the lower-cased error mentions a rate limit; null text gives false."""
    lowered = F.lower(F.coalesce(error_text, F.lit("")))
    hit = F.lit(False)
    for marker in RATE_LIMIT_MARKERS:
        hit = hit | lowered.contains(marker)
    return hit
