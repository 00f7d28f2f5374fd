"""A metric view: one source, named dimensions and aggregate measures.

The view is a specification, not stored data. A query picks any subset of
the dimensions as the grain, optional filters on the source rows, and the
measures to evaluate; it becomes ``source.where(..).groupBy(dims).agg(..)``,
so Catalyst pushes filters to the scan, prunes unused columns and runs the
aggregation partially on every partition before one shuffle on the grain.

Measures are always computed from the source rows at the requested grain;
means and ratios are never re-aggregated from a finer result.
"""

from __future__ import annotations

import json
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from innsight.sources.tables import literal_frame


@dataclass(frozen=True)
class Dimension:
    name: str
    expr: str


@dataclass(frozen=True)
class Measure:
    name: str
    expr: str

    def column(self) -> Column:
        return F.expr(self.expr).alias(self.name)


@dataclass
class MetricView:
    name: str
    source: str
    dimensions: list[Dimension] = field(default_factory=list)
    measures: list[Measure] = field(default_factory=list)
    comment: str = ""

    # -- definition -------------------------------------------------------
    @classmethod
    def from_spec(cls, spec: dict, name: str | None = None) -> "MetricView":
        """Build from ``{source, dimensions: [{name, expr}], measures: [{name, expr}]}``."""
        return cls(
            name=name or spec.get("name", "metric_view"),
            source=spec["source"],
            dimensions=[Dimension(d["name"], d.get("expr", d["name"])) for d in spec.get("dimensions", [])],
            measures=[Measure(m["name"], m["expr"]) for m in spec.get("measures", [])],
            comment=spec.get("comment", ""),
        )

    @classmethod
    def from_yaml(cls, text: str, name: str | None = None) -> "MetricView":
        import yaml
        return cls.from_spec(yaml.safe_load(text), name)

    def to_spec(self) -> dict:
        return {
            "name": self.name, "source": self.source, "comment": self.comment,
            "dimensions": [{"name": d.name, "expr": d.expr} for d in self.dimensions],
            "measures": [{"name": m.name, "expr": m.expr} for m in self.measures],
        }

    def dimension_names(self) -> list[str]:
        return [d.name for d in self.dimensions]

    def measure_names(self) -> list[str]:
        return [m.name for m in self.measures]

    def measure(self, name: str) -> Measure:
        for m in self.measures:
            if m.name == name:
                return m
        raise KeyError(f"unknown measure {name!r} in view {self.name}")

    def dimension(self, name: str) -> Dimension:
        for d in self.dimensions:
            if d.name == name:
                return d
        raise KeyError(f"unknown dimension {name!r} in view {self.name}")

    # -- querying ---------------------------------------------------------
    def query(self, source: DataFrame, dims: list[str] | None = None,
              measures: list[str] | None = None,
              where: str | Column | list[str | Column] | None = None) -> DataFrame:
        """Evaluate ``measures`` (default: all) grouped by ``dims`` (default: none).

        ``where`` filters source rows before aggregating. With no dims the
        result is one row over all (filtered) rows.
        """
        dims = dims or []
        chosen = [self.measure(m) for m in (measures or self.measure_names())]
        df = source
        for cond in _as_list(where):
            df = df.where(F.expr(cond) if isinstance(cond, str) else cond)
        aggs = [m.column() for m in chosen]
        if not dims:
            return df.agg(*aggs)
        keys = [F.expr(self.dimension(d).expr).alias(d) for d in dims]
        return df.groupBy(*keys).agg(*aggs)


def _as_list(where) -> list:
    if where is None:
        return []
    if isinstance(where, (list, tuple)):
        return list(where)
    return [where]


class MetricViewStore:
    """Named view definitions stored as JSON documents below a root folder.

    Saving a name again replaces its definition.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}.json"

    def save(self, view: MetricView) -> str:
        text = json.dumps(view.to_spec(), sort_keys=True)
        (literal_frame(self.spark, [(text,)], "value string").coalesce(1)
         .write.mode("overwrite").text(self.path(view.name)))
        return self.path(view.name)

    def load(self, name: str) -> MetricView:
        rows = self.spark.read.text(self.path(name)).collect()
        return MetricView.from_spec(json.loads(rows[0][0]), name)
