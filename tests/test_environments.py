"""A build in one environment leaves what readers of the others see."""

from seisflow import jobs


def test_only_dev_sees_what_dev_ingests(spark, tiny_dir):
    counts = {}
    for r in jobs.build_environments(spark, tiny_dir).collect():
        counts.setdefault(r["environment"], {})[(r["layer"], r["object_name"])] = r["row_count"]
    assert {len(c) for c in counts.values()} == {14}
    assert counts["test"] == counts["prod"]
    fact = ("presentation", "fact_seismic_event_view")
    assert counts["dev"][fact] > counts["test"][fact] == jobs.fact_seismic_event_view(spark, tiny_dir).count()
