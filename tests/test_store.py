"""Written tables follow their input, survive a stop and stay apart."""

from pathlib import Path

from labledger.plans import jobs
from labledger.sources.store import output_root, source_fingerprint, write_once
from tests.conftest import data_dir


def test_a_table_left_unfinished_is_written_anew(spark, scratch):
    path = f"{scratch}/table/batch=1"
    spark.range(5).write.parquet(path)
    Path(path, "_SUCCESS").unlink()
    assert write_once(spark.range(5), path).count() == 5
    assert write_once(spark.range(9), path).count() == 5  # complete now, so it is reused
    assert spark.read.parquet(f"{scratch}/table").count() == 5


def test_similar_paths_get_folders_of_their_own(spark):
    long = "/x" * 60
    paths = ["/data/a/b", "/data/a_b", f"/one{long}", f"/two{long}"]
    assert len({output_root(spark, "job", p) for p in paths}) == 4


def test_changed_files_change_the_fingerprint(spark, scratch):
    spark.range(3).write.parquet(f"{scratch}/in/part=1")
    before = source_fingerprint(spark, [f"{scratch}/in"])
    assert source_fingerprint(spark, [f"{scratch}/in"]) == before
    spark.range(3).write.parquet(f"{scratch}/in/part=2")
    assert source_fingerprint(spark, [f"{scratch}/in"]) != before


def test_bonus_stream_over_single_files_equals_the_batch_job(spark, scratch):
    path = data_dir("sf0.01")
    streamed = jobs.bonus_request_stream(spark, path, output=scratch).select("id", "outcome", "stored_bonus")
    judged = jobs.bonus_award(spark, path).select("id", "outcome", "stored_bonus")
    assert streamed.exceptAll(judged).count() == 0 and judged.exceptAll(streamed).count() == 0
