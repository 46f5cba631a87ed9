"""Tests that tables, models and files are written atomically and round-trip correctly."""

from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pytest
from pyspark.sql.functions import col, raise_error, when
from ludorank.functions.text import shortest_float_text
from ludorank.operators.model import FactorModel
from ludorank.operators.ordering import last_per_key
from ludorank.operators.parallel import run_concurrently
from ludorank.sources.folders import (
    CHECKPOINT_SETTING,
    RollingScratch,
    materialize,
    temporary_scratch,
)
from ludorank.sources.models import (
    InvalidModelError,
    load_model,
    read_model,
    save_model,
)
from ludorank.sources.store import Table, UpsertTable, VersionedFolder
from ludorank.sources.tables import create_small_dataframe
from tests.compare import collect_rows


@pytest.fixture
def failing(spark):
    """A DataFrame that raises an error when its last row is evaluated."""
    return spark.range(100).select(
        when(col("id") < 99, col("id")).otherwise(raise_error("stopped")).alias("id")
    )


def ids(df):
    return sorted(row.id for row in df.collect())


def make_model(spark, user_vector, item_vector):
    return FactorModel.from_tables(
        create_small_dataframe(
            spark, [(1, user_vector)], "user_id bigint, features array<float>"
        ),
        create_small_dataframe(
            spark, [(1, item_vector)], "item_id bigint, features array<float>"
        ),
    )


def test_appends_accumulate_until_next_replace(spark, out):
    table = Table(out).replace(spark.range(2)).append(spark.range(5, 6))
    snapshot_df = table.read()
    table.replace(snapshot_df.filter("id > 0")).append(spark.range(9, 10))
    assert (ids(snapshot_df), ids(Table(out).read())) == ([0, 1, 5], [1, 5, 9])
    assert len(table.superseded_paths()) == 2


def test_failed_writes_leave_table_unchanged(spark, out, failing):
    table = Table(out).replace(spark.range(2))
    for write in (
        lambda: table.append(failing),
        lambda: table.replace(failing),
        lambda: table.replace(spark.range(7), companion=failing),
    ):
        with pytest.raises(Exception, match="stopped"):
            write()
        assert ids(table.read()) == [0, 1]


def test_labelled_append_is_idempotent(spark, out):
    table = (
        Table(out).append(spark.range(1), "batch-1").append(spark.range(1), "batch-1")
    )
    assert ids(table.append(spark.range(1), "batch-10").read()) == [0, 0]


def test_reading_missing_table_raises(out):
    with pytest.raises(FileNotFoundError):
        Table(out).read()


def test_compaction_preserves_rows_and_batch_labels(spark, out):
    table = UpsertTable(
        out, lambda df: last_per_key(df, ["key"], ["id"]), compact_every=2
    )
    for i, (key, id_) in enumerate([("a", 5), ("a", 3), ("b", 1)]):
        table.upsert(
            create_small_dataframe(spark, [(key, id_)], "key string, id int"),
            f"batch{i}",
        )
    table.upsert(
        create_small_dataframe(spark, [("a", 9)], "key string, id int"), "batch1"
    )
    assert len(table.stored.paths()) == 1
    assert ids(table.stored.read()) == ids(table.read()) == [1, 5]


def test_scratch_tables_use_session_checkpoint_dir(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    session.conf.set(CHECKPOINT_SETTING, str(tmp_path))
    for file in materialize(session.range(3)).inputFiles():
        assert Path(urlparse(file).path).is_relative_to(tmp_path)


def test_scratch_scopes_clean_up_only_their_own_tables(spark):
    def write_scratch_file(_=None):
        return Path(urlparse(materialize(spark.range(1)).inputFiles()[0]).path)

    outer_file, rolling_scratch, step_files = write_scratch_file(), RollingScratch(), []
    with temporary_scratch():
        for _ in range(2):
            with rolling_scratch.step():
                step_files += run_concurrently(spark, write_scratch_file, [1])
        assert [file.exists() for file in step_files] == [False, True]
    assert outer_file.exists() and not step_files[1].exists()


def test_saved_model_replaces_previous_version_and_is_readable_by_other_jobs(
    spark, out
):
    save_model(make_model(spark, [1.0], [2.0]), out / "model")
    save_model(make_model(spark, [1.0, 0.5], [2.0, 0.0]), out / "model", reg=0.1)
    loaded = load_model(out / "model")
    assert (loaded.rank, loaded.training) == (2, {"reg": 0.1})
    assert collect_rows(read_model(spark, out.path).users) == [
        {"user_id": 1, "features": [1.0, 0.5]}
    ]


def test_load_model_rejects_mismatched_vector_lengths(spark, out):
    save_model(make_model(spark, [1.0], [2.0, 3.0]), out)
    with pytest.raises(InvalidModelError, match="1 to 2 entries"):
        load_model(out)


def test_load_model_rejects_missing_factor_table(spark, out):
    with VersionedFolder(out).publish() as version:
        make_model(spark, [1.0], [1.0]).users.write.parquet(
            f"{version.path}/user_factors"
        )
    with pytest.raises(InvalidModelError, match="lacks item_factors"):
        load_model(out)


def test_floats_use_shortest_round_trip_representation(spark):
    rng = np.random.default_rng(6)
    values = np.float32(
        [0, 10, 7.3, 0.001, 0.0009999, 9999999, 1e7, -2.5e-5, 3.355445e7]
    )
    values = np.concatenate([values, np.float32(10 ** rng.uniform(-12, 20, 5000))])
    df = create_small_dataframe(
        spark, [(value,) for value in values.tolist()], "value float"
    )
    for value, text in df.withColumn(
        "text", shortest_float_text(col("value"))
    ).collect():
        value = np.float32(value)
        if value == 0 or np.float32(0.001) <= abs(value) < 1e7:
            assert text == np.format_float_positional(value, trim="0")
        else:
            mantissa, exponent = np.format_float_scientific(value, trim="0").split("e")
            assert text == f"{mantissa}E{int(exponent)}"
