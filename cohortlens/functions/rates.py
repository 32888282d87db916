"""Metric expressions over confusion-count columns.

Counts are cast to double before any product, so MCC does not overflow a
long on large inputs.  Conventions: a rate with a zero denominator is NULL;
F-scores and MCC with a zero denominator are 0.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .text import col_of


def ratio(num: Column | str, den: Column | str) -> Column:
    """``num / den`` in double, NULL when ``den`` is 0 or NULL."""
    d = col_of(den).cast("double")
    return F.when(d != 0, col_of(num).cast("double") / d)


def tpr(tp, fn) -> Column:
    return ratio(tp, col_of(tp) + col_of(fn))


def tnr(tn, fp) -> Column:
    return ratio(tn, col_of(tn) + col_of(fp))


def fpr(fp, tn) -> Column:
    return ratio(fp, col_of(fp) + col_of(tn))


def precision(tp, fp) -> Column:
    return ratio(tp, col_of(tp) + col_of(fp))


def f_beta(tp, fp, fn, beta: float = 1.0) -> Column:
    """``(1+b^2)TP / ((1+b^2)TP + b^2 FN + FP)``; 0 when undefined."""
    b2 = float(beta) ** 2
    tpd, fpd, fnd = (col_of(x).cast("double") for x in (tp, fp, fn))
    den = (1 + b2) * tpd + b2 * fnd + fpd
    return F.when(den != 0, (1 + b2) * tpd / den).otherwise(F.lit(0.0))


def f1(tp, fp, fn) -> Column:
    return f_beta(tp, fp, fn, 1.0)


def balanced_accuracy(tp, fp, fn, tn) -> Column:
    """``(TPR + TNR) / 2``; NULL when a class is absent."""
    return (tpr(tp, fn) + tnr(tn, fp)) / 2


def mcc(tp, fp, fn, tn) -> Column:
    """Matthews correlation in floating point; 0 when the root is 0."""
    tpd, fpd, fnd, tnd = (col_of(x).cast("double") for x in (tp, fp, fn, tn))
    root = F.sqrt((tpd + fpd) * (tpd + fnd) * (tnd + fpd) * (tnd + fnd))
    return F.when(root != 0, (tpd * tnd - fpd * fnd) / root).otherwise(F.lit(0.0))


def accuracy(tp, fp, fn, tn) -> Column:
    tpd, fpd, fnd, tnd = (col_of(x).cast("double") for x in (tp, fp, fn, tn))
    return ratio(tpd + tnd, tpd + fpd + fnd + tnd)


def objective(name: str, tp, fp, fn, tn) -> Column:
    """A named threshold-tuning objective over confusion counts."""
    name = name.lower()
    if name == "f1":
        return f1(tp, fp, fn)
    if name == "f2":
        return f_beta(tp, fp, fn, 2.0)
    if name == "balanced_accuracy":
        return balanced_accuracy(tp, fp, fn, tn)
    if name == "mcc":
        return mcc(tp, fp, fn, tn)
    if name == "accuracy":
        return accuracy(tp, fp, fn, tn)
    if name in ("sensitivity", "recall", "tpr"):
        return tpr(tp, fn)
    if name in ("specificity", "tnr"):
        return tnr(tn, fp)
    if name == "precision":
        return precision(tp, fp)
    raise ValueError(f"unknown objective {name!r}")
