"""The order of steps in sessions: what leads to purchases, and what many sessions have in common.

A session is the ``event`` rows of a UTC day, user and session id, where null is a value
of its own; rows without time or event name don't count.  Repeated steps of one time
are reduced to one first, so a session has no more steps than its day has moments.
"""

import numpy as np
from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import DataFrame, Window, functions as F

from loglens.sources.tables import with_event_date

_SESSION = ["date", "user_id", "session_id"]
PURCHASE = "purchase"


def _steps(logs: DataFrame) -> DataFrame:
    events = with_event_date(logs).where((F.col("type") == "event") & F.col("date").isNotNull() & F.col("event_name").isNotNull())
    return events.select(*_SESSION, "event_time", "event_name").distinct()


def moves_to_purchase(logs: DataFrame) -> DataFrame:
    """``step, following, moves``: how often one step follows another, up to a session's first purchase.

    A null step is the start of the session, a null following one its end without a purchase.
    """
    order = Window.partitionBy(*_SESSION).orderBy("event_time", "event_name")
    bought = F.count_if(F.col("event_name") == PURCHASE).over(order.rowsBetween(Window.unboundedPreceding, -1))
    steps = _steps(logs).select(
        "event_name", F.lag("event_name").over(order).alias("before"), F.lead("event_name").over(order).alias("after"), bought.alias("bought")
    )
    last = F.col("after").isNull() & (F.col("event_name") != PURCHASE)
    into = F.struct(F.col("before").alias("step"), F.col("event_name").alias("following"))
    out = F.struct(F.col("event_name").alias("step"), F.lit(None).cast("string").alias("following"))
    moves = F.when(last, F.array(into, out)).otherwise(F.array(into))
    return steps.where("bought = 0").select(F.inline(moves)).groupBy("step", "following").agg(F.count("*").alias("moves"))


def step_importance(logs: DataFrame) -> DataFrame:
    """``event_name, importance``: the share of purchases that would be lost without a kind of event.

    Sessions are taken for a Markov chain over the kinds of events, with purchase
    and leaving as its ends.  A step's importance is the share of the chance of a
    purchase that goes through the step.  Without purchases there are no rows.

    Only the table of moves comes to the driver: a row for each pair of event names.
    """
    moves = moves_to_purchase(logs).collect()
    names = sorted({m["following"] for m in moves} - {None, PURCHASE})
    place = {None: 0} | {name: i for i, name in enumerate(names, 1)}
    counts, buys = np.zeros((len(place), len(place))), np.zeros(len(place))
    leaves = np.zeros(len(place))
    for step, following, n in moves:
        if following is None:
            leaves[place[step]] += n
        elif following == PURCHASE:
            buys[place[step]] += n
        else:
            counts[place[step], place[following]] += n
    rows = []
    if buys.any():
        total = counts.sum(axis=1) + buys + leaves
        # How often each state is visited, by the state where the chain begins.
        visits = np.linalg.inv(np.eye(len(place)) - counts / total[:, None])
        chance = visits @ (buys / total)
        # The chance to come by a state at all, and to buy from there.
        through = visits[0] / np.diag(visits) * chance
        rows = [(name, float(min(1.0, max(0.0, through[place[name]] / chance[0])))) for name in names]
    return logs.sparkSession.createDataFrame(rows, "event_name string, importance double")


def frequent_paths(logs: DataFrame, percent: int = 1) -> DataFrame:
    """``path, sessions``: sequences of two or more events that ``percent`` hundredths of the sessions contain.

    A session contains a path if it has these events in this order at increasing
    times, whatever lies between.
    """
    moments = _steps(logs).groupBy(*_SESSION, "event_time").agg(F.collect_set("event_name").alias("names"))
    sessions = moments.groupBy(*_SESSION).agg(F.sort_array(F.collect_list(F.struct("event_time", "names"))).alias("moments"))
    sequences = sessions.select(F.col("moments.names").alias("sequence"))
    n_sessions = sequences.count()
    if not n_sessions:
        return sequences.select(F.flatten("sequence").alias("path"), F.lit(0).cast("long").alias("sessions"))
    # Half a session less, so that rounding can't ask for one more than enough.
    share = (-(-n_sessions * percent // 100) - 0.5) / n_sessions
    found = PrefixSpan(minSupport=share, maxPatternLength=2**31 - 1).findFrequentSequentialPatterns(sequences)
    one_by_one = F.forall("sequence", lambda names: F.size(names) == 1) & (F.size("sequence") > 1)
    return found.where(one_by_one).select(F.flatten("sequence").alias("path"), F.col("freq").alias("sessions"))
