"""End-to-end CLI tests that run jobs in sequence against one warehouse, as an operator would."""

import pytest

from quaymart.cli import main
from quaymart.sources.csv_files import read_csv
from tests.samples import build_csv_extract, order


@pytest.fixture
def run(spark, tmp_path, request):
    def run_job(command: str) -> int:
        return main(
            [
                "--schema-prefix",
                f"{request.node.name}_",
                *command.replace("~", str(tmp_path)).split(),
            ]
        )

    return run_job


def test_warehouse_jobs(run, tmp_path, capsys):
    (tmp_path / "good.csv").write_bytes(
        build_csv_extract(order(1), order(2, market="USCA"))
    )
    (tmp_path / "bad.csv").write_bytes(build_csv_extract(order(1), order(1)))
    assert run("daily ~/good.csv --warehouse ~/wh --target ~/published") == 0
    for job in (
        "test",
        "reconcile",
        "verify-bronze",
        "validate --min-rows 1",
        "publish --target ~/published",
    ):
        assert run(f"{job} --warehouse ~/wh") == 0
    for job in (
        "profile",
        "export-bi",
        "export-dataset",
        "export-samples",
        "dashboard --market USCA",
    ):
        assert run(f"{job} --warehouse ~/wh --output ~/out") == 0
    assert run("verify-layers --warehouse ~/published") == 0
    assert run("show gold.dim_location --warehouse ~/wh") == 0
    assert "Åsbyn" in capsys.readouterr().out

    assert run("ingest ~/bad.csv --warehouse ~/wh") == 1
    assert run("restore ~/bad.csv --warehouse ~/wh") == 0
    assert run("normalize-columns --warehouse ~/wh") == 0
    assert run("validate --warehouse ~/wh --min-rows 1") == 1
    assert run("test --warehouse ~/wh") == 1
    assert run("recover ~/good.csv --warehouse ~/wh") == 0
    assert run("superseded --warehouse ~/wh") == 0
    assert "bronze/orders_raw/v000000002" in capsys.readouterr().out


def test_model_and_stream_jobs(spark, run, small_dir, tmp_path):
    assert run(f"build --warehouse ~/wh --bronze {small_dir}/orders_raw.parquet") == 0
    assert (
        run(
            f"selections {small_dir}/dashboard_filters.parquet --warehouse ~/wh --output ~/out"
        )
        == 0
    )
    assert run(f"evaluate {small_dir}/risk_scores.parquet --output ~/evaluation") == 0
    assert run("export-dataset --warehouse ~/wh --output ~/out") == 0
    assert (
        run(
            "experiment ~/out/mart_ml_delivery_risk_features --experiment baseline --output ~/baseline"
        )
        == 0
    )
    assert run("train ~/wh --output ~/trained") == 0

    new_orders_path = f"{small_dir}/new_orders.parquet"
    models_arg = "--models ~/trained/model"
    assert run(f"score {new_orders_path} {models_arg} --output ~/out") == 0
    assert (
        run(f"explain {new_orders_path} {models_arg} --warehouse ~/wh --output ~/out")
        == 0
    )
    assert (
        run(
            f"scenarios {small_dir}/order_scenarios.parquet {models_arg} --warehouse ~/wh --output ~/out"
        )
        == 0
    )
    assert run(f"stream-alerts {new_orders_path}* {models_arg} --warehouse ~/wh") == 0
    predicted_late_count = (
        read_csv(spark, f"{tmp_path}/out/predictions")
        .filter("predicted_late = 1")
        .count()
    )
    assert (
        spark.table("test_model_and_stream_jobs_gold.late_risk_alerts").count()
        == predicted_late_count
        > 0
    )

    assert run(f"stream-load {small_dir}/order_updates.parquet* --warehouse ~/wh") == 0
    assert run(f"stream-kpis {small_dir}/orders_raw.parquet* --warehouse ~/wh") == 0
    assert run(f"merge {small_dir}/order_updates.parquet --warehouse ~/wh") == 0
