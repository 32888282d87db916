"""Raw export readers on small made-up files: exact round trips into the long tables."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from cohortlens.sources import exports


def _write(folder, name, text, encoding="latin-1"):
    path = os.path.join(folder, name)
    with open(path, "w", encoding=encoding) as fh:
        fh.write(text)
    return path


def test_field_files_unpivot_per_header(spark):
    # Made-up field exports: two files with different headers, a junk column, NA cells.
    folder = tempfile.mkdtemp(prefix="exports-")
    _write(folder, "f.31.tab", "Unnamed: 0\tf.eid\tf.31.0.0\n0\t1\t1\n1\t2\t0\n2\t3\tNA\n")
    _write(folder, "f.20003.tab", "f.eid\tf.20003.0.0\tf.20003.0.1\tf.20003.1.0\n1\t11\t12\t\n2\tcafé\tNA\t5\n")
    paths = exports.field_files(spark, folder)
    assert len(paths) == 2
    long = exports.read_field_files(spark, paths)
    got = sorted((r.eid, r.field_id, r.instance, r.array_index, r.value) for r in long.collect())
    assert got == [(1, 31, 0, 0, "1"), (1, 20003, 0, 0, "11"), (1, 20003, 0, 1, "12"), (2, 31, 0, 0, "0"),
                   (2, 20003, 0, 0, "café"), (2, 20003, 1, 0, "5")]
    only = exports.field_files(spark, folder, ["f.31.tab", ""])
    assert len(only) == 1 and only[0].endswith("f.31.tab")


def test_diagnosis_and_baseline_exports(spark):
    # Made-up diagnosis and visit exports.
    folder = tempfile.mkdtemp(prefix="exports-")
    codes = _write(folder, "f.41270.tab", "rowid\tf.eid\tf.41270.0.0\tf.41270.0.1\n0\t1\tI10\tE11\n1\t2\tG20X\tNA\n")
    dates = _write(folder, "f.41280.tab", "rowid\tf.eid\tf.41280.0.0\tf.41280.0.1\n0\t1\t2009-01-02\t+\n1\t2\t2001-05-06\tNA\n")
    base = _write(folder, "f.53.tab", "f.eid\tf.53.0.0\tf.53.1.0\n1\t2008-06-01\t2012-01-01\n2\tNA\tNA\n")
    c = sorted(map(tuple, exports.read_diagnosis_codes(spark, codes).collect()))
    assert c == [(1, 0, "I10"), (1, 1, "E11"), (2, 0, "G20X")]
    d = sorted(map(tuple, exports.read_diagnosis_dates(spark, dates).collect()))
    assert d == [(1, 0, "2009-01-02"), (1, 1, "+"), (2, 0, "2001-05-06")]
    b = sorted(map(tuple, exports.read_baseline_dates(spark, base).collect()))
    assert b == [(1, dt.date(2008, 6, 1)), (2, None)]


def test_lookup_csvs_and_csv_stage(spark):
    # Made-up coding and dictionary files.
    folder = tempfile.mkdtemp(prefix="exports-")
    cod = _write(folder, "Codings.csv", 'Coding,Value,Meaning\n9,0,Female\n9,1,Male\n100,-1,"Do not know, or unsure"\n')
    dic = _write(folder, "Dictionary.csv", "Path,FieldID,Field,ValueType,Coding,Units\np,31,Sex,Categorical single,9,\np,34,Year of birth,Integer,,years\n")
    codings = sorted(map(tuple, exports.read_codings(spark, cod).collect()))
    assert codings == [(9, "0", "Female"), (9, "1", "Male"), (100, "-1", "Do not know, or unsure")]
    d = sorted(map(tuple, exports.read_data_dictionary(spark, dic).collect()))
    assert d == [(31, "Sex", "Categorical single", 9), (34, "Year of birth", "Integer", None)]
    stage = os.path.join(folder, "stage")
    table = exports.read_codings(spark, cod)
    exports.write_csv_stage(table, stage)
    back = exports.read_csv_stage(spark, stage, "coding int, value string, meaning string")
    assert sorted(map(tuple, back.collect())) == codings
    assert exports.read_csv_stage(spark, stage, "coding int, value string, meaning string", limit=2).count() == 2
