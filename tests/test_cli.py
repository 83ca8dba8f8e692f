"""End-to-end CLI tests, from raw ticks to generated features."""

import shutil

import pytest

from tickloom.cli import main
from tickloom.learning.models import Model


def run(command):
    main(command.split())


def test_jobs_are_listed_with_descriptions(capsys):
    run("jobs")
    assert "All 149 features of every session minute" in capsys.readouterr().out


def test_backfill_train_encode_and_generate(spark, market, tmp_path, capsys):
    dataset_args = f"--store {tmp_path}/store --dataset week --session 1h"
    run(f"backfill --data {market} {dataset_args} --span 1wk --symbols AAA C/WT")
    assert "{'orders': 10, 'trades': 10}" in capsys.readouterr().out
    run(f"refresh --data {market} --store {tmp_path}/store --session 1h")
    assert "{'orders': 2, 'trades': 0}" in capsys.readouterr().out
    run(f"train {dataset_args} --model {tmp_path}/model --variational --epochs 1")
    run(
        f"encode {dataset_args} --model {tmp_path}/model --output {tmp_path}/states --symbols AAA"
    )
    run(f"generate --model {tmp_path}/model --output {tmp_path}/new --count 7")
    assert (
        spark.read.parquet(f"{tmp_path}/states").where("size(z) = 64").count() == 5 * 61
    )
    assert (
        spark.read.parquet(f"{tmp_path}/new").where("size(features) = 149").count() == 7
    )


def test_widen_fit_and_compact(spark, market, tmp_path, capsys):
    store_args = f"--store {tmp_path}/store --session 1h"
    run(
        f"backfill --data {market} {store_args} --dataset day --dates 2019-02-04 --symbols AAA"
    )
    run(f"widen book:mean:spread orders:number:new:all:25 --data {market} {store_args}")
    schedule_args = "--rate 0.002 --batches 2 --epochs 1"
    run(
        f"fit {store_args} --dataset day --with-added --model {tmp_path}/model {schedule_args}"
    )
    model = Model.load(spark, f"{tmp_path}/model")
    assert (model.network.shape.inputs, model.trainer.step, model.trainer.rate) == (
        151,
        2,
        0.002,
    )
    assert "epoch 1: loss" in capsys.readouterr().out
    run(f"compact {store_args}")
    _, obsolete_path = capsys.readouterr().out.splitlines()
    assert "/orders/run=1/" in obsolete_path


def test_training_schedule_is_passed_to_builtin_job(spark, market, tmp_path, capsys):
    run(
        f"run ae_fit --data {market} --output {tmp_path} --rate 0.002 --waves 1 --min-gain 1"
    )
    model = Model.load(spark, f"{tmp_path}/stored")
    assert (
        model.trainer.rate == model.training["rate"] == 0.002
        and model.training["waves"] == 1
    )
    with pytest.raises(SystemExit):
        run(f"run scan_trades --data {market} --output {tmp_path}/other --waves 1")
    assert "takes no training schedule" in capsys.readouterr().err


def test_features_from_catalog_tables_with_custom_hours(spark, ticks, tmp_path):
    for view, df in zip("qot", ticks.tables().values()):
        df.createOrReplaceTempView(view)
    filter_args = "--symbols AAA --dates 2019-02-04 --hours 10:15 12:15 --unit HOUR"
    run(f"features --tables q o t --output {tmp_path}/out {filter_args}")
    output_df = spark.read.parquet(f"{tmp_path}/out")
    assert (output_df.count(), len(output_df.columns)) == (3, 3 + 149)


def test_builtin_job_writes_result_and_side_outputs(spark, market, tmp_path):
    run(f"run dataset_manifest --data {market} --output {tmp_path}")
    assert spark.read.parquet(f"{tmp_path}/result").count() == 7 * 5 + 3 * 22
    assert spark.read.parquet(f"{tmp_path}/stored/rejected_requests").count() == 4


def test_stream_processes_available_files(spark, market, tmp_path):
    (tmp_path / "quotes").mkdir()
    shutil.copy(f"{market}/quotes.parquet", tmp_path / "quotes")
    run(f"stream latest_quote --data {tmp_path} --output {tmp_path}/job")
    assert spark.read.parquet(f"{tmp_path}/job/latest").count() == 5


def test_invalid_option_exits_with_error_message(spark, market, tmp_path, capsys):
    with pytest.raises(SystemExit):
        run(f"features --data {market} --output {tmp_path}/out --hours 12:00 10:00")
    assert "before it starts" in capsys.readouterr().err
