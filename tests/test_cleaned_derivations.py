"""Jobs defined on the cleaned table, checked against pandas computations over that table."""

from __future__ import annotations

import os

import pandas as pd
import pytest

from cohortlens.plans import cohort, features
from tests.helpers import assert_same_rows


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_impute_sentinel_matches_pandas(spark, data_root, folder):
    base = os.path.join(data_root, folder)
    t = (cohort.clean_field_table(spark, base).where("is_sentinel_field")
         .select("eid", "field_id", "num_value").toPandas())
    # pandas' median skips missing values and averages the two middle values.
    med = t[t.num_value != -1].groupby("field_id").num_value.median()
    fill = t.field_id.map(med)
    value = t.num_value.where(~((t.num_value == -1) & fill.notna()), fill)
    expected = pd.DataFrame({"eid": t.eid.astype("int64"), "field_id": t.field_id.astype("int32"), "value": value})
    actual = features.impute_sentinel(spark, base)
    assert_same_rows(actual, expected, ["eid", "field_id"], columns=["eid", "field_id", "value"], tol=1e-9)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_align_cohort_matches_pandas(spark, data_root, folder):
    base = os.path.join(data_root, folder)
    t = cohort.clean_field_table(spark, base).select("eid", "field_id").toPandas()
    labels = cohort.incident_disease_labels(spark, base, ["I10"]).select("eid", "label").toPandas()
    people = pd.DataFrame({"eid": t.eid.drop_duplicates().astype("int64")})
    expected = people.merge(labels.astype({"eid": "int64"}), on="eid", how="inner")
    expected["label"] = expected.label.astype("int32")
    expected["n_features"] = t.field_id.nunique()
    actual = cohort.align_cohort(spark, base)
    assert_same_rows(actual, expected, ["eid"], columns=["eid", "label", "n_features"])
