"""Countries from the user's own list of clients, in place of geo networks."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class ClientCountries:
    """An exact list of clients (addresses or host names as logged, each once) with their country."""

    table: DataFrame
    client: str = "client"
    country: str = "country"

    def lookup(self, df: DataFrame, ip_col: str = "ip", out_col: str = "country") -> DataFrame:
        """`df` plus the country of the listed client that equals `ip_col` as text; null when none does."""
        listed = self.table.select(F.col(self.client).alias("_listed"), F.col(self.country).alias(out_col))
        return df.join(listed, F.col(ip_col) == F.col("_listed"), "left").drop("_listed")
