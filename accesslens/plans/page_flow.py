"""Which page visitors go to next, where visits begin and where they end."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from accesslens.functions import labels as L
from accesslens.operators import parse
from accesslens.plans.common import LOG_LINES, Tables, parsed_lines
from accesslens.plans.visits import PAUSE_SECONDS, client_of_request
from accesslens.session import stored

OUTSIDE = ""


def page_moves(requests: DataFrame, pause: int = PAUSE_SECONDS) -> DataFrame:
    """(from_page, to_page, moves): steps between the requests of a visit, with '' before its first and after its last.

    Requests of a client in the same slot of `pause` seconds always share a
    visit, so they are put in order slot by slot, and only the first and last
    request of each slot are compared with those of other slots.  A crawler
    that sends a third of the traffic is thus spread over many tasks.  The log is
    parsed once; what is stored are counts and the ends of slots.
    """
    page = L.empty_as_unknown(L.path_without_query(F.col("path")))
    at = F.unix_seconds("timestamp")
    timed = requests.where(F.col("timestamp").isNotNull()).select(
        client_of_request().alias("client"), F.floor(at / pause).alias("slot"), at.alias("at"), "timestamp", "source", "line_no", page.alias("page")
    )
    in_slot = Window.partitionBy("client", "slot").orderBy("timestamp", "source", "line_no")
    steps = timed.select("client", "slot", "at", "page", F.lag("page").over(in_slot).alias("before"), F.lead("at").over(in_slot).isNull().alias("last"))

    def at_edge(column: str) -> Column:
        """The column where a request opens or closes its slot; null elsewhere, so that those requests add up."""
        return F.when(F.col("before").isNull() | F.col("last"), F.col(column)).alias(column)

    steps = steps.groupBy("before", "page", "last", at_edge("client"), at_edge("slot"), at_edge("at")).agg(F.count("*").alias("moves"))
    steps = stored(steps, "page-steps")
    within = steps.where("before IS NOT NULL").select(F.col("before").alias("from_page"), F.col("page").alias("to_page"), "moves")

    opens, closes = F.col("before").isNull(), F.col("last")
    slots = steps.where(opens | closes).groupBy("client", "slot").agg(
        F.max(F.when(opens, F.col("page"))).alias("first_page"),
        F.max(F.when(closes, F.col("page"))).alias("last_page"),
        F.min("at").alias("first"),
        F.max("at").alias("last"),
    )
    in_time = Window.partitionBy("client").orderBy("slot")
    goes_on = F.coalesce(F.col("first") - F.lag("last").over(in_time) <= pause, F.lit(False))
    left_off = F.coalesce(F.lead("first").over(in_time) - F.col("last") <= pause, F.lit(False))
    came_from = F.when(goes_on, F.lag("last_page").over(in_time)).otherwise(OUTSIDE)
    entry = F.struct(came_from.alias("from_page"), F.col("first_page").alias("to_page"))
    leave = F.when(~left_off, F.struct(F.col("last_page").alias("from_page"), F.lit(OUTSIDE).alias("to_page")))
    edges = slots.select(F.array_compact(F.array(entry, leave)).alias("edges"))
    between = edges.select(F.inline("edges"), F.lit(1).cast("bigint").alias("moves"))
    return within.unionByName(between).groupBy("from_page", "to_page").agg(F.sum("moves").alias("moves"))


def page_flow(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Moves between pages and each move's share of all moves from its page."""
    moves = stored(page_moves(parse.requests_of(parsed_lines(Tables(spark, tables_dir).table(LOG_LINES)))), "page-moves")
    leaving = moves.groupBy("from_page").agg(F.sum("moves").alias("all_moves"))
    return moves.join(leaving, "from_page").select("from_page", "to_page", "moves", (F.col("moves") / F.col("all_moves")).alias("share"))
