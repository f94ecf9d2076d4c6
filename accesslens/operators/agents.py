"""User-Agent families: from an ordered rule table or an exact lookup table.

Rules (kind, priority, pattern, family): for each kind ('os', 'browser') the
first rule by (priority, rule_id) whose regular expression occurs anywhere in
the User-Agent gives the family; no match gives null.  In a family, `$1` stands
for the text of the pattern's first group (nothing if the group took no part in
the match), and a rule without a family gives that text alone.  The rule table is a
small configuration table, so it is read once and compiled into one
CASE WHEN chain per kind, evaluated in the JVM next to the data.

Reports classify each *distinct* agent once, after counting requests per
agent; per-request outputs evaluate the chain on each row, which needs no
shuffle and is immune to agent skew.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KINDS = ("os", "browser")

# Longer rule lists are put into a lambda, which Spark interprets: the JVM code
# generated for hundreds of patterns would exceed the size limit of a method.
GENERATED_RULES = 100


def family_of_match(user_agent: Column, pattern: str, family: str | None) -> Column:
    """The family that a matching rule gives, with its first group filled in."""
    template = "$1" if family is None else family
    if "$1" not in template:
        return F.lit(template)
    group = F.regexp_extract(user_agent, pattern, 1) if re.compile(pattern).groups else F.lit("")
    before, *after = template.split("$1")
    parts = [F.lit(before)]
    for text in after:
        parts += [group, F.lit(text)]
    return F.trim(F.concat(*parts))


@dataclass(frozen=True)
class AgentRules:
    """Ordered rules per kind, as (pattern, family) pairs."""

    rules: dict[str, list[tuple[str, str | None]]]

    @classmethod
    def from_table(cls, table: DataFrame) -> "AgentRules":
        cols = table.columns
        order = ["kind", "priority"] + (["rule_id"] if "rule_id" in cols else [])
        rows = table.select("kind", "priority", *(["rule_id"] if "rule_id" in cols else []), "pattern", "family").orderBy(*order).collect()
        rules: dict[str, list[tuple[str, str]]] = {k: [] for k in KINDS}
        for r in rows:
            if r["kind"] in rules:
                rules[r["kind"]].append((r["pattern"], r["family"]))
        return cls(rules)

    def family(self, user_agent: Column, kind: str) -> Column:
        """The family of the first matching rule of `kind`, else null."""
        if len(self.rules.get(kind, [])) > GENERATED_RULES:
            return F.transform(F.array(user_agent), lambda ua: self._first_match(ua, kind)).getItem(0)
        return self._first_match(user_agent, kind)

    def _first_match(self, user_agent: Column, kind: str) -> Column:
        expr = None
        for pattern, family in self.rules.get(kind, []):
            cond, answer = user_agent.rlike(pattern), family_of_match(user_agent, pattern, family)
            expr = F.when(cond, answer) if expr is None else expr.when(cond, answer)
        if expr is None:
            return F.lit(None).cast("string")
        return expr.otherwise(F.lit(None).cast("string"))

    def classify(self, df: DataFrame, ua_col: str = "user_agent") -> DataFrame:
        """`df` plus os_family and browser_family."""
        ua = F.col(ua_col)
        return df.withColumns({"os_family": self.family(ua, "os"), "browser_family": self.family(ua, "browser")})


@dataclass(frozen=True)
class AgentLookup:
    """Exact labels per full User-Agent string, from the user's own table."""

    table: DataFrame

    def classify(self, df: DataFrame, ua_col: str = "user_agent") -> DataFrame:
        """`df` plus os_family and browser_family of the row whose user_agent
        equals `ua_col` exactly; null when none.  Lookup keys are unique, so
        the row count is unchanged."""
        side = self.table.select(
            F.col("user_agent").alias("_lookup_ua"), "os_family", "browser_family"
        )
        return df.join(side, F.col(ua_col) == F.col("_lookup_ua"), "left").drop("_lookup_ua")
