"""Default study settings: protected attributes and diagnosis targets.

These are arguments of the jobs, collected here so a study can override them
in one place.
"""

from __future__ import annotations

from ..operators.scores import ProtectedAttribute

# Protected attributes derived from baseline fields: sex (field 9001, coded 1 = Male,
# privileged), age at the 2006 reference year below 65 from year of birth (field 9034),
# and body mass index below 30 (field 9210).
ATTRIBUTES = (
    ProtectedAttribute("sex", 9001, "equals", 1.0),
    ProtectedAttribute("age", 9034, "age_below", 65.0, reference_year=2006, value_name="age"),
    ProtectedAttribute("bmi", 9210, "below", 30.0, value_name="bmi"),
)

# All seven attributes.  Besides the three above: ethnic background (field 9200, codes of the
# White groups), skin colour (9171, very fair to light olive), country of birth (9164, United
# Kingdom and Ireland) and a deprivation index (9189) below its 0.8-quantile.
ALL_ATTRIBUTES = (
    ATTRIBUTES[0],
    ProtectedAttribute("ethnic", 9200, "in", (1001.0, 1002.0, 1003.0)),
    ProtectedAttribute("skin", 9171, "in", (1.0, 2.0, 3.0)),
    ProtectedAttribute("country", 9164, "in", (1.0, 2.0, 3.0, 4.0, 5.0)),
    ProtectedAttribute("deprivation", 9189, "below_quantile", 0.8),
    ATTRIBUTES[1],
    ATTRIBUTES[2],
)

ATTRIBUTE_NAMES = tuple(a.name for a in ATTRIBUTES)

# Diagnosis code prefixes that define the prediction targets.
TARGETS = ("I10", "G20")

# Survey-token repairs: field 9438 (bread intake) and field 9400 (time to complete round).
TOKEN_REPAIRS = {
    9438: {"Less than one": "0", "Do not know": "-1", "Prefer not to answer": "-1"},
    9400: {"T": "-1"},
}
