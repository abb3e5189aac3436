"""Tests for listing and running jobs from the CLI."""

import csv
from pathlib import Path

import pytest

from feira.__main__ import main
from feira.jobs import JOBS


def test_lists_every_job_with_description_and_options(capsys):
    main(["list"])
    listing = capsys.readouterr().out
    assert all(f"  {name} " in listing for name in JOBS)
    assert "--option top_percentages=[10,20,50]" in listing


def test_readme_documents_every_job():
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    assert [name for name in JOBS if f"| `{name}` |" not in readme] == []


@pytest.mark.usefixtures("spark")
def test_runs_job_with_option_and_writes_csv(shops, tmp_path):
    output = tmp_path / "result"
    args = ["run", "revenue_concentration", "--option", "top_percentages=[100]"]
    main(
        [
            *args,
            "--data",
            str(shops["usual"]),
            "--output",
            str(output),
            "--format",
            "csv",
        ]
    )
    (file,) = output.glob("*.csv")
    (row,) = csv.DictReader(file.read_text().splitlines())
    assert (row["grupo"], row["percentual_receita"]) == ("Top 100%", "100.00")


def test_job_reads_from_catalog_and_prints_result(spark, shops, capsys):
    items_df = spark.read.parquet(str(shops["usual"] / "order_items.parquet"))
    items_df.createOrReplaceGlobalTempView("order_items")
    main(["run", "basket_size_summary", "--namespace", "global_temp"])
    assert (
        f" {items_df.select('order_id').distinct().count()}|" in capsys.readouterr().out
    )


@pytest.mark.parametrize(
    "words", [["no_such_job"], ["delay_impact", "--option", "k=3"]]
)
def test_rejects_invalid_arguments_before_using_spark(words, capsys):
    with pytest.raises(SystemExit):
        main(["run", *words, "--data", "anywhere"])
    assert " no " in capsys.readouterr().err
