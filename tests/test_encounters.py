"""Contacts between vessels against a comparison of all pairs."""

from __future__ import annotations

import datetime as dt
import math
import random

import pytest
from fairway.plans import encounter_jobs
from tests.conftest import assert_same_as_sql, data_dir

START = dt.datetime(2026, 3, 1, 23, 50)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_encounters_match_sql(spark, scale):
    folder = data_dir(scale)
    assert_same_as_sql(spark, encounter_jobs.vessel_encounters(spark, folder), folder, encounter_jobs.VESSEL_ENCOUNTERS_SQL)
