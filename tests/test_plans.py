"""Physical-plan properties the design relies on."""

from __future__ import annotations

import os
import re
from datetime import date
from telemetra.queries import webhooks


def _plan(frame) -> str:
    return frame._jdf.queryExecution().executedPlan().toString()


def test_canonical_events_parse_each_payload_once_without_python(spark, data_dir):
    plan = _plan(webhooks.webhook_canonical_events(spark, os.path.join(data_dir, "sf0.001")))
    assert plan.count("from_json") == 1
    assert not re.search(r"ArrowEvalPython|BatchEvalPython|MapInPandas", plan)


def test_bronze_counts_read_only_the_columns_they_use(spark, data_dir):
    frame = webhooks.webhook_type_action_counts(spark, os.path.join(data_dir, "sf0.001"))
    schemas = re.findall(r"ReadSchema: (struct<[^\n]*>)", frame._jdf.queryExecution().explainString(
        spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")))
    assert schemas == ["struct<event_type:string,action:string>"]
