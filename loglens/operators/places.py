"""Users per country, region and city, however the places are spelt."""

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame, functions as F, types as T

from loglens.functions.columns import is_signup

_PLACE = ["country", "region", "city"]


def fold_place(name: str | None) -> str | None:
    """``name`` without accents, capitals and outer spaces, so that all its spellings are equal."""
    if name is None:
        return None
    plain = (c for c in unicodedata.normalize("NFD", name) if not unicodedata.category(c).startswith("M"))
    return "".join(plain).lower().strip(" ")


def _fold_all(names: pd.Series) -> pd.Series:
    known = {name: fold_place(name) for name in names.unique()}
    return names.map(known).where(names.notna(), None)


def users_by_place(logs: DataFrame) -> DataFrame:
    """``level, country, region, city, users, new_users``: distinct users per place, with totals.

    Levels are ``city``, ``region``, ``country`` and ``all``; columns finer than the level are
    null.  A null name is a place of its own.  New users have a sign-up row there.
    Rows are reduced to one per place and user before names are folded.
    """
    signed = F.bool_or(F.coalesce(is_signup("event_name"), F.lit(False))).alias("signed")
    seen = logs.groupBy(*_PLACE, "user_id").agg(signed)
    fold = F.pandas_udf(_fold_all, T.StringType())
    seen = seen.select(*[fold(name).alias(name) for name in _PLACE], "user_id", "signed")
    levels = [
        F.struct(F.lit(level).alias("level"), *[(F.col(n) if i < depth else F.lit(None).cast("string")).alias(n) for i, n in enumerate(_PLACE)])
        for depth, level in enumerate(["all", "country", "region", "city"])
    ]
    places = seen.select(F.explode(F.array(*levels)).alias("place"), "user_id", "signed").select("place.*", "user_id", "signed")
    users = places.groupBy("level", *_PLACE, "user_id").agg(F.bool_or("signed").alias("signed"))
    return users.groupBy("level", *_PLACE).agg(
        F.count("user_id").alias("users"), F.count(F.when(F.col("signed"), F.col("user_id"))).alias("new_users")
    )
