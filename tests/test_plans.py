"""Physical-plan checks: pruned scans, no Python evaluation, size-checked broadcasts."""

import re

from geosieve import jobs
from geosieve.plans.flagging import FlagPlan


def _plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_flagging_stays_in_the_jvm(spark, data_root):
    d = f"{data_root}/sf0.001"
    text = _plan_text(FlagPlan(jobs._pings(spark, d), jobs._cells(spark, d)).flagged())
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text
    assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text


def test_reports_are_read_and_flagged_once(spark, data_root):
    d = f"{data_root}/sf0.001"
    flagged = FlagPlan(jobs._pings(spark, d), jobs._cells(spark, d)).flagged()
    flagged.collect()
    text = _plan_text(flagged)
    text = text[: text.index("Initial Plan")] if "Initial Plan" in text else text
    assert len(re.findall(r"\bWindow \[", text)) == 5
    assert len([line for line in text.split("\n") if "FileScan parquet" in line and "pings.parquet" in line]) == 1


def test_gate_scan_reads_only_tested_columns(spark, data_root):
    d = f"{data_root}/sf0.001"
    text = _plan_text(jobs.gate_rejections(spark, d))
    schema = text[text.index("ReadSchema"):].split("\n")[0]
    assert "geohash" not in schema and "created_at" not in schema


def test_device_list_is_pushed_to_the_scan(spark, data_root):
    d = f"{data_root}/sf0.001"
    from geosieve.operators.gate import select_devices

    df = select_devices(jobs._pings(spark, d), ["49E4F4E1-06D2-4C1D-8D8A-7B5BE7310DFD"])
    text = _plan_text(df)
    assert "StringStartsWith(idfa,49e)" in text or "StringStartsWith(idfa,49E)" in text
