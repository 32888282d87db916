"""Model scores: latest score per participant and model, protected flags, the scored cohort.

The scored cohort ``(eid, model, label, score, pa_*)`` is the single table that
every audit, curve and post-processor reads.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .cells import baseline_numbers
from .metrics import exact_quantile


def latest_scores(risk_scores: DataFrame) -> DataFrame:
    """Per ``(eid, model)`` the row with the latest ``scored_at`` (ties: greater score, NULL lowest).

    Pairs whose kept score is NULL are dropped.  ``label`` is the observed
    outcome; ``rescored`` tells whether the pair was scored at more than one time.
    """
    winner = F.max(F.struct(F.col("scored_at").alias("t"), F.col("score").isNotNull().alias("has"),
                            F.col("score").alias("s"), F.col("outcome").alias("o")))
    return (risk_scores.groupBy("eid", "model")
            .agg(winner.alias("w"), (F.min("scored_at") != F.max("scored_at")).alias("rescored"))
            .where(F.col("w.s").isNotNull())
            .select("eid", "model", F.col("w.s").alias("score"), F.col("w.o").cast("int").alias("label"),
                    F.col("w.t").alias("scored_at"), "rescored"))


@dataclass(frozen=True)
class ProtectedAttribute:
    """A binary protected attribute derived from one numeric baseline field.

    ``kind`` is ``equals`` (privileged when the value equals ``cut``), ``in``
    (``cut`` lists the values), ``below`` (value < ``cut``), ``below_quantile``
    (value < the ``cut``-quantile of all participants' values) or ``age_below``
    (``reference_year - value < cut``, the value being a birth year).  A missing or unparsable value is
    unprivileged (flag 0).  ``value_name``, when set, exposes the value (or the
    derived age) as a column of that name.
    """

    name: str
    field_id: int
    kind: str
    cut: float | tuple[float, ...] | None
    reference_year: int = 2006
    value_name: str | None = None

    @property
    def flag_col(self) -> str:
        return f"pa_{self.name}"

    def derived(self, x: Column) -> Column:
        if self.kind == "age_below":
            return F.lit(float(self.reference_year)) - x
        return x

    def flag(self, x: Column) -> Column:
        d = self.derived(x)
        if self.kind == "equals":
            cond = d == F.lit(float(self.cut))
        elif self.kind == "in":
            cond = d.isin([float(c) for c in self.cut])
        elif self.kind in ("below", "age_below"):
            cond = d < F.lit(self.cut).cast("double")
        elif self.kind == "below_quantile":
            raise ValueError("fit the quantile first (see fitted_attributes)")
        else:
            raise ValueError(f"unknown attribute kind {self.kind!r}")
        return F.when(cond, F.lit(1)).otherwise(F.lit(0)).cast("int")

    def exposed(self, x: Column) -> Column:
        d = self.derived(x)
        return d.try_cast("int") if self.kind == "age_below" else d


def fitted_attributes(field_values: DataFrame, attributes: Sequence[ProtectedAttribute]) -> list[ProtectedAttribute]:
    """The attributes with each quantile replaced by the value found (one number per attribute)."""
    found = []
    for a in attributes:
        if a.kind == "below_quantile":
            row = exact_quantile(baseline_numbers(field_values, [a.field_id]), ["field_id"], "value", a.cut).first()
            a = replace(a, kind="below", cut=row["quantile"] if row else None)
        found.append(a)
    return found


def participant_flags(field_values: DataFrame, attributes: Sequence[ProtectedAttribute]) -> DataFrame:
    """``eid`` and one 0/1 flag per attribute for every participant with a delivered line."""
    fitted = fitted_attributes(field_values, attributes)
    flags = protected_flags(attribute_values(field_values, fitted), fitted)
    people = field_values.where(F.col("eid").isNotNull()).select("eid").distinct()
    return people.join(flags, "eid", "left").select(
        F.col("eid").cast("long"), *[F.coalesce(a.flag_col, F.lit(0)).cast("int").alias(a.flag_col) for a in fitted])


def attribute_values(field_values: DataFrame, attributes: Sequence[ProtectedAttribute]) -> DataFrame:
    """Per participant with a baseline cell in any attribute field, the parsed value of each."""
    ids = sorted({a.field_id for a in attributes})
    cells = baseline_numbers(field_values, ids)
    return cells.groupBy("eid").agg(
        *[F.max(F.when(F.col("field_id") == a.field_id, F.col("value"))).alias(f"x_{a.name}") for a in attributes])


def protected_flags(values: DataFrame, attributes: Sequence[ProtectedAttribute]) -> DataFrame:
    """``eid`` + one ``pa_<name>`` flag per attribute + any exposed value columns."""
    cols = [F.col("eid")]
    for a in attributes:
        cols.append(a.flag(F.col(f"x_{a.name}")).alias(a.flag_col))
    for a in attributes:
        if a.value_name:
            cols.append(a.exposed(F.col(f"x_{a.name}")).alias(a.value_name))
    return values.select(*cols)


def scored_cohort(scores: DataFrame, field_values: DataFrame,
                  attributes: Sequence[ProtectedAttribute]) -> DataFrame:
    """Latest scores joined to the protected flags; participants without baseline cells get flag 0."""
    attributes = fitted_attributes(field_values, attributes)
    flags = protected_flags(attribute_values(field_values, attributes), attributes)
    joined = scores.join(flags, "eid", "left")
    out = [F.col("eid"), F.col("model"), F.col("label"), F.col("score")]
    out += [F.coalesce(F.col(a.flag_col), F.lit(0)).cast("int").alias(a.flag_col) for a in attributes]
    out += [F.col(a.value_name) for a in attributes if a.value_name]
    return joined.select(*out)
