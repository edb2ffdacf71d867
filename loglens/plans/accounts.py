"""User ids that belong together because they share sessions."""

from pyspark.sql import DataFrame, functions as F

from loglens.plans.components import connected_components
from loglens.plans.workspace import small_side, stored


def linked_accounts(logs: DataFrame) -> DataFrame:
    """``user_id, account_id``: the least user id that each user id is linked with.

    Two ids are linked if rows of both have the same session id, and links carry on.
    In each session every id is tied to the least one only, so a session that many
    ids share has no more links than ids.
    """
    seen = stored(logs.where(F.col("user_id").isNotNull()).select("user_id", "session_id").distinct(), "users-of-sessions")
    least = seen.where(F.col("session_id").isNotNull()).groupBy("session_id").agg(F.min("user_id").alias("least"), F.count("*").alias("ids"))
    links = seen.join(least.where("ids > 1"), "session_id").select(F.col("user_id").alias("a"), F.col("least").alias("b"))
    accounts = stored(connected_components(links), "accounts")
    users = seen.select(F.col("user_id")).distinct()
    return users.join(small_side(accounts), users["user_id"] == accounts["node"], "left").select(
        "user_id", F.coalesce("component", "user_id").alias("account_id")
    )
