"""Settings of a written table last for that write alone."""

from __future__ import annotations

from ironledger.llm.stages import FILTER_JOINS, Stages


def test_settings_return_to_what_they_were(spark):
    before = {key: spark.conf.get(key) for key in FILTER_JOINS}
    stages = Stages(spark, "settings-test")
    assert stages.put(spark.range(3), "numbers", FILTER_JOINS).count() == 3
    assert {key: spark.conf.get(key) for key in FILTER_JOINS} == before
    stages.drop_all_but()
