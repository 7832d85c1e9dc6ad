"""Helpers for inspecting physical query plans."""

from __future__ import annotations

import contextlib
import io
import re

from pyspark.sql import DataFrame


def get_query_plan(df: DataFrame) -> str:
    with contextlib.redirect_stdout(io.StringIO()) as stdout:
        df.explain()
    plan = stdout.getvalue()
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|Python|InArrow|InPandas", plan
    )
    return plan


def get_shuffle_keys(df: DataFrame) -> list[list[str]]:
    return [
        re.findall(r"(\w+)#", keys)
        for keys in re.findall(
            r"Exchange hashpartitioning\((.*?), \d+\)", get_query_plan(df)
        )
    ]
