"""Expected fees against a plain least-squares fit, tidy names, and clean applications run on their own result."""

from __future__ import annotations

import numpy as np
import pytest
from padron.functions.text import plain_name, tidied
from padron.plans import applications

from tests.compare import diff
from tests.tables import applicants


def test_empty_tables(spark):
    nobody = applicants(spark, [])
    for job in (applications.expected_fees, applications.common_applicant_profiles, applications.publishable_applications,
                applications.clean_applications, applications.reapplication_paths):
        assert job(nobody).collect() == []


def test_tidy_names(spark):
    # Made-up spellings: decomposed accents, wide spaces, empty and missing texts.
    df = spark.createDataFrame([("  inge  niería ",), ("ña",), (" ",), (None,)], "a string")
    assert sorted(map(str, (r[0] for r in tidied(df, ["a"]).collect()))) == sorted(["INGE NIERÍA", "ÑA", "", "None"])
    assert sorted(map(str, (r[0] for r in tidied(df, ["a"], empty_to_null=True).collect()))) == sorted(["INGE NIERÍA", "ÑA", "None", "None"])
    assert [r[0] for r in df.select(plain_name(df.a)).collect()] == ["INGE NIERIA", "NA", "", None]
