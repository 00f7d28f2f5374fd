"""Data-quality rules with warn, drop and fail actions.

A rule is a named SQL predicate checked on a stage's output. A NULL result
counts as a violation (the predicate is wrapped in ``coalesce(.., false)``),
and every rule counts every row the stage emits, including rows another rule
drops. Actions:

* ``warn`` keeps the row and counts it;
* ``drop`` removes the row;
* ``fail`` aborts the stage before anything is written.

Counting is one aggregate of ``count_if`` columns (partial aggregation on every
partition, so it scales with the data).
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ACTIONS = ("warn", "drop", "fail")


class RuleViolation(RuntimeError):
    """Raised when a ``fail`` rule is violated; nothing has been written."""


@dataclass(frozen=True)
class Rule:
    name: str
    predicate: str
    action: str = "warn"

    def __post_init__(self):
        if self.action not in ACTIONS:
            raise ValueError(f"unknown action {self.action!r}")

    def holds(self) -> Column:
        """True when the row satisfies the rule; NULL counts as a violation."""
        return F.coalesce(F.expr(self.predicate), F.lit(False))


@dataclass
class Expectations:
    """The rules of one stage."""

    stage: str
    rules: list[Rule] = field(default_factory=list)

    def of(self, action: str) -> list[Rule]:
        return [r for r in self.rules if r.action == action]

    def passes(self, action: str) -> Column:
        """True when the row breaks no rule with ``action``."""
        conds = [r.holds() for r in self.of(action)]
        out = F.lit(True)
        for c in conds:
            out = out & c
        return out

    def _count_columns(self) -> list[Column]:
        return [F.count_if(~r.holds()).alias(r.name) for r in self.rules]

    def violation_counts(self, df: DataFrame) -> DataFrame:
        """One row per rule: stage, rule, action and violations over ``df``."""
        if not self.rules:
            raise ValueError("no rules")
        wide = df.agg(*self._count_columns())
        pairs = ", ".join(f"'{r.name}', '{r.action}', `{r.name}`" for r in self.rules)
        return wide.selectExpr(
            f"'{self.stage}' AS stage",
            f"stack({len(self.rules)}, {pairs}) AS (rule, action, violations)",
        ).select("stage", "rule", "action", F.col("violations").cast("bigint"))

    def check_fail(self, df: DataFrame) -> None:
        """Raise :class:`RuleViolation` if any ``fail`` rule is violated in ``df``."""
        fail = self.of("fail")
        if not fail:
            return
        row = df.agg(*[F.count_if(~r.holds()).alias(r.name) for r in fail]).first()
        broken = {r.name: row[r.name] for r in fail if row[r.name]}
        if broken:
            raise RuleViolation(f"{self.stage}: fail rule(s) violated: {broken}")

    def kept(self, df: DataFrame) -> DataFrame:
        """Rows that pass every drop rule."""
        if not self.of("drop"):
            return df
        return df.where(self.passes("drop"))

    def enforce(self, df: DataFrame) -> DataFrame:
        """Check fail rules (raising before anything runs downstream), then drop."""
        self.check_fail(df)
        return self.kept(df)

    def broken_rules(self, action: str) -> Column:
        """Sorted names of the rules with ``action`` the row breaks."""
        names = [F.when(~r.holds(), F.lit(r.name)) for r in sorted(self.of(action), key=lambda r: r.name)]
        if not names:
            return F.array().cast("array<string>")
        return F.filter(F.array(*names), lambda x: x.isNotNull())

    def dropped(self, df: DataFrame) -> DataFrame:
        """Rows a drop rule removes, with ``failed_rules``: the drop rules broken."""
        return (df.where(~self.passes("drop"))
                .withColumn("failed_rules", self.broken_rules("drop")))

    def warned(self, df: DataFrame) -> DataFrame:
        """Kept rows breaking a warn rule, with ``warned_rules``."""
        return (self.kept(df).where(~self.passes("warn"))
                .withColumn("warned_rules", self.broken_rules("warn")))


def union_all(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
