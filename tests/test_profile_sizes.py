"""Tests that profiling scales its shuffle partition count with table size."""

import re

import pytest

from earnmark.audits.profile import count_values, profile_text
from earnmark.operators.sizing import TASK_SETTING
from earnmark.scratch import materialize
from tests.support import get_physical_plan, rows_of, create_session


@pytest.mark.parametrize("profile", [count_values, profile_text])
def test_partition_count_scales_with_value_count(spark, monkeypatch, profile):
    session = create_session(spark, {TASK_SETTING: "16000"})
    partition_counts = []
    original_conf = session.conf.getAll
    df_class = type(session.range(0))
    original_to_arrow = df_class.toArrow

    def spy_to_arrow(df):
        partition_counts.extend(
            map(
                int,
                re.findall(
                    r"hashpartitioning\(column_no#\d+, \S+, (\d+)\)",
                    get_physical_plan(df),
                ),
            )
        )
        return original_to_arrow(df)

    monkeypatch.setattr(df_class, "toArrow", spy_to_arrow)
    for row_count in (3000, 12_000):
        codes_df = materialize(
            session.range(0, row_count, 1, 1).selectExpr("md5(string(id)) AS code")
        )
        assert rows_of(profile({"codes": codes_df}), "distinct_count") == [(row_count,)]
    assert len(partition_counts) == 2 and partition_counts[1] > 3 * partition_counts[0]
    assert session.conf.getAll == original_conf
