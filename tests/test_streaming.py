"""The feature log of a stream: what it holds, what a batch costs, and repeated batches."""

from lakeml.plans import click
from lakeml.streaming import jobs


def test_merged_parts_cover_lower_ones():
    parts = [(0, b) for b in range(20)] + [(1, 7), (1, 15)]
    assert jobs.live_parts(parts) == [(0, 16), (0, 17), (0, 18), (0, 19), (1, 7), (1, 15)]
    assert jobs.live_parts([*parts, (2, 15)]) == [(0, 16), (0, 17), (0, 18), (0, 19), (2, 15)]


def test_log_holds_the_first_lines_of_all_batches(spark, data_root, scratch, monkeypatch):
    monkeypatch.setattr(jobs, "FAN_IN", 2)
    typed = click.typed_log(spark, f"{data_root}/sf0.001", click.TRAIN)
    batches = [typed.where(f"pmod(hash(src_file), 5) = {i}") for i in range(5)]
    for i in (0, 1, 2, 3, 3, 4):  # one batch comes again, as after a failure
        jobs.append_first_lines(batches[i], i, scratch)
    assert jobs.live_parts(jobs._parts(spark, scratch)) == [(0, 4), (2, 3)]
    want = sorted(map(repr, click.click_features(typed).collect()))
    assert sorted(map(repr, jobs.read_refreshed_features(spark, scratch).collect())) == want


def test_a_batch_writes_its_own_lines_only(spark, data_root, scratch):
    typed = click.typed_log(spark, f"{data_root}/sf0.001", click.TRAIN)
    jobs.append_first_lines(typed, 0, scratch)
    jobs.append_first_lines(typed.where("_c17 IS NOT NULL").limit(1), 1, scratch)
    assert spark.read.parquet(f"{scratch}/level=0/last=1").count() == 1
