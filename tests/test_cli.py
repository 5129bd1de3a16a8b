"""The command-line entry point."""

import os

from epiframe.__main__ import analyses, main


def test_every_registered_analysis_is_listed(capsys):
    main(["--list"])
    listed = {line.split(":")[0] for line in capsys.readouterr().out.splitlines()}
    assert {"vaccination_progress", "global_totals", "stream_global_totals"} <= listed
    assert listed == set(analyses())


def test_runs_an_analysis_to_parquet(spark, data_dir, scratch):
    out = f"{scratch}/out"
    main(["extract_region_deaths", os.path.join(data_dir, "sf0.001"), "--output", out])
    assert spark.read.parquet(out).columns == ["location", "total_deaths"]
