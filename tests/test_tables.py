"""Tests for job output tables and directories."""

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame
from pyspark.sql.functions import assert_true, col, expr, lit, rand

from gaugeflow import schemas
from gaugeflow.files import Location, safe_folder_name, safe_folder_name_expr
from gaugeflow.jobs import live_tables
from gaugeflow.scratch import materialize
from gaugeflow.sinks.append_table import AppendTable
from gaugeflow.sinks.merge_table import MergeTable
from gaugeflow.sinks.outputs import Outputs
from gaugeflow.sources.measurements import Measurements
from gaugeflow.sources.scan import Selection
from gaugeflow.sources.tables import Source, read_table
from gaugeflow.streaming.run import StreamRun
from tests.support import (
    StreamInputDir,
    at,
    make_df,
    get_executed_plan,
    reading,
    collect_seqs,
    write_table,
)

EDGE_CASE_NAMES = [
    "plain_1",
    "Plain_1",
    "",
    " ",
    "..",
    "a/b",
    "a%2Fb",
    "_hidden",
    "ends\n",
    "é" * 300,
    "x" * 65,
]


def make_seq_df(spark, *seqs):
    return make_df(spark, [{"seq": seq} for seq in seqs], "seq bigint")


def failing(df):
    return df.repartition(2).filter(assert_true(col("seq") + rand() < 99).isNull())


def test_folder_names_are_safe_unique_and_match_spark_expression(spark):
    names_df = make_df(
        spark, [{"name": name} for name in EDGE_CASE_NAMES], "name string"
    )
    folders = dict(
        names_df.select("name", safe_folder_name_expr(col("name"))).collect()
    )
    assert folders == {name: safe_folder_name(name) for name in EDGE_CASE_NAMES}
    assert len({folder.lower() for folder in folders.values()}) == len(EDGE_CASE_NAMES)
    assert all(
        folder.isascii() and len(folder) <= 64 and folder[0] not in "._"
        for folder in folders.values()
    )


def test_append_is_atomic_and_idempotent(spark, tmp_path):
    table = AppendTable(Location(spark, tmp_path))
    table.append("writer", "first", make_seq_df(spark, 1))
    with pytest.raises(PySparkException):
        table.append("writer", "second", failing(make_seq_df(spark, 2, 99)))
    assert collect_seqs(table.read()) == [1]
    for writer in ("writer", "writer", "other"):
        table.append(writer, "second", make_seq_df(spark, 2))
    assert collect_seqs(table.read()) == [1, 2, 2]
    with pytest.raises(ValueError, match="run it under a new name"):
        table.append(
            "writer", "third", make_seq_df(spark, 3).withColumn("more", lit(1))
        )


def test_merge_is_atomic_and_rewrites_only_affected_partitions(spark, tmp_path):
    table = MergeTable(Location(spark, tmp_path), expr("seq div 10"))
    table.replace(make_seq_df(spark, 1, 11))
    unaffected_files = {path for path in table.read().inputFiles() if "part=0" in path}
    with pytest.raises(PySparkException):
        table.merge(
            make_seq_df(spark, 12, 99),
            lambda existing_df, updates_df: failing(existing_df.union(updates_df)),
        )
    assert collect_seqs(table.read()) == [1, 11]
    table.merge(make_seq_df(spark, 12, 21), DataFrame.union)
    assert collect_seqs(table.read()) == [1, 11, 12, 21]
    assert unaffected_files < set(table.read().inputFiles())


def test_run_vacuums_only_its_own_old_versions(spark, tmp_path):
    MergeTable(Location(spark, tmp_path)).replace(make_seq_df(spark, 100))
    table = MergeTable(Location(spark, tmp_path), kept_versions=1)
    for seq in range(4):
        table.replace(make_seq_df(spark, seq))
    assert collect_seqs(table.read()) == [3]
    assert collect_seqs(
        spark.read.parquet(str(tmp_path / "data"), recursiveFileLookup=True)
    ) == [2, 3, 100]


def test_measurement_read_uses_partition_pruning(spark, tmp_path, awkward_dir):
    store = Outputs(spark, tmp_path).store
    points_df = read_table(spark, awkward_dir, "point_writes")
    store.table.append("writer", "all", store.arrange(points_df))
    for db, measurement in [("datain", "Point_Data"), ("datain", ""), ("bus", None)]:
        selection = Selection(db, measurement=measurement)
        assert (
            collect_seqs(store.read(selection))
            == collect_seqs(selection.scan(points_df))
            != []
        )
        assert "PartitionFilters: [isnotnull(db_folder" in get_executed_plan(
            store.read(selection)
        )


def test_late_write_rewrites_one_bucket_of_one_time_partition(spark, tmp_path):
    history = [
        reading(seq, 1.0, seconds=60 * seq, topic=f"sensor {seq % 10}")
        for seq in range(120)
    ]
    input_dir = StreamInputDir(tmp_path / "inbox")
    run_files = []
    for batch in (history, history[:1]):
        with StreamRun(spark, tmp_path / "output", tmp_path / "state") as run:
            live_tables.start_point_upsert(run, input_dir.deliver(batch))
        run_files.append(set(run.outputs.merged("points").read().inputFiles()))
    assert (
        len(run_files[0]) > 12
        and len(run_files[0] - run_files[1]) == len(run_files[1] - run_files[0]) == 1
    )


def test_stored_appended_and_merged_measurements_are_queried_by_exact_name(
    spark, tmp_path
):
    def make_point(seq, measurement, **map_columns):
        return {
            "seq": seq,
            "point_time": at(0),
            "db": "datain",
            "measurement": measurement,
        } | map_columns

    outputs = Outputs(spark, tmp_path)
    colliding_maps = {
        "tags": {"T": "x"},
        "fields_int": {"t": 1, "seq": 2},
        "fields_double": {"t": 0.5},
    }
    points = [make_point(1, "a/b `c`", **colliding_maps), make_point(2, "hot")]
    outputs.store.table.append(
        "writer",
        "all",
        outputs.store.arrange(make_df(spark, points, schemas.MIXED_POINTS)),
    )
    outputs.table("Hot").append("writer", "all", make_seq_df(spark, 3, 4))
    outputs.merged("Hot").replace(
        make_seq_df(spark, 4, 5).withColumn("again", lit(True))
    )

    measurements = Measurements(spark, tmp_path)
    assert [name.measurement for name in measurements.names] == [
        "Hot",
        "a/b `c`",
        "hot",
    ]
    assert collect_seqs(measurements.sql("SELECT * FROM hot")) == [2]
    assert measurements.sql("SELECT * FROM Hot ORDER BY seq").collect() == [
        (3, None),
        (4, True),
        (5, True),
    ]
    [row] = measurements.sql("SELECT * EXCEPT (point_time) FROM `a/b ``c```").collect()
    assert row.asDict() == {
        "seq": 1,
        "T": "x",
        "seq::int": 2,
        "t::double": 0.5,
        "t::int": 1,
    }


def test_single_file_stream_ignores_sibling_files(spark, tmp_path):
    input_dir = tmp_path / "night shift"
    for seq, name in enumerate(["points.parquet", "other.parquet"]):
        write_table(input_dir / name, [reading(seq, 1.0)], schemas.READINGS_SCHEMA)
    with StreamRun(spark, tmp_path / "out put", tmp_path / "state") as run:
        points_df = run.read(
            Source(str(input_dir / "points.parquet"), schemas.READINGS_SCHEMA)
        )
        run.append("copy", points_df, run.outputs.table("copy"))
    assert collect_seqs(run.outputs.table("copy").read()) == [0]


def test_intermediate_tables_are_written_to_checkpoint_dir(spark):
    assert all(
        spark.conf.get("spark.checkpoint.dir") in path
        for path in materialize(make_seq_df(spark, 1)).inputFiles()
    )


def test_partition_listing_tasks_are_capped_at_default_parallelism(spark, tmp_path):
    sc = spark.sparkContext
    table = MergeTable(Location(spark, tmp_path), col("seq"))
    seqs = list(range(40 + sc.defaultParallelism))
    tracker = sc.statusTracker()
    table.replace(make_seq_df(spark, *seqs))
    sc.setLocalProperty("spark.jobGroup.id", "listing")
    try:
        df = table.read()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert collect_seqs(df) == seqs
    [job_id] = tracker.getJobIdsForGroup("listing")
    [stage_id] = tracker.getJobInfo(job_id).stageIds
    assert tracker.getStageInfo(stage_id).numTasks == sc.defaultParallelism
