"""One summary table from which a dashboard answers any mix of breakdowns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from accesslens.functions import labels as L
from accesslens.operators import parse
from accesslens.operators.dimensions import BUILTIN, Enrichment
from accesslens.plans.common import LOG_LINES, Tables, parsed_lines
from accesslens.session import new_work_dir

KEYS = ["hour", "server", "country", "os", "browser", "method", "status_class"]


def write_cube(requests: DataFrame, enrich: Enrichment, path: str) -> DataFrame:
    """Requests and bytes per combination of KEYS that occurs; a table already at `path` is replaced.

    Requests are summed up per address and User-Agent before these are looked up.
    """
    hour = F.concat(L.day_label(F.col("timestamp")), F.lit(" "), L.hour_label(F.col("timestamp")))
    own = requests.select(
        F.when(F.col("timestamp").isNotNull(), hour).otherwise(F.lit(L.UNKNOWN)).alias("hour"),
        L.server_of_source(F.col("source")).alias("server"),
        "ip",
        "user_agent",
        BUILTIN["method"].label().alias("method"),
        BUILTIN["status"].label().alias("status_class"),
        F.coalesce(F.col("size"), F.lit(0)).cast("decimal(20,0)").alias("size"),
    )
    summed = own.groupBy("hour", "server", "ip", "user_agent", "method", "status_class").agg(F.count("*").alias("requests"), F.sum("size").alias("bytes"))
    labelled = enrich.add_families(enrich.add_country(summed))
    labelled = labelled.withColumns({key: BUILTIN[key].label() for key in ("country", "os", "browser")})
    cube = labelled.groupBy(*KEYS).agg(F.sum("requests").alias("requests"), F.sum("bytes").cast("decimal(38,0)").alias("bytes"))
    cube.write.mode("overwrite").parquet(path)
    return requests.sparkSession.read.parquet(path)


def traffic_cube(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The summary table of the access logs."""
    t = Tables(spark, tables_dir)
    enrich = t.enrichment([BUILTIN[key] for key in ("country", "os", "browser")])
    return write_cube(parse.requests_of(parsed_lines(t.table(LOG_LINES))), enrich, new_work_dir(spark, "traffic_cube"))
