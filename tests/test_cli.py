"""Command-line entry points on the small tables."""

from __future__ import annotations

from starhouse import cli


def test_report_and_rental_star_commands(spark, sf001, tmp_path, capsys):
    cli.main(["--master", "local[2]", "report", "--tables", sf001, "--name", "top_films",
              "--out", str(tmp_path / "top_films")])
    assert spark.read.parquet(str(tmp_path / "top_films")).count() == 10
    cli.main(["--master", "local[2]", "rental-star", "--tables", sf001, "--namespace", "rental_cli",
              "--location", str(tmp_path / "ns"), "--as-of", "2018-01-01"])
    assert spark.table("rental_cli.factsales").count() > 0
    cli.main(["--master", "local[2]", "reset", "--namespace", "music_cli", "--location", str(tmp_path / "music")])
    out = capsys.readouterr().out
    assert "top_films: 10 rows" in out and "songplays" in out
