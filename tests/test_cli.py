import re
from pathlib import Path

import pandas as pd
import pytest

from tablelab.cli import main
from tablelab.plans.catalog import JOBS

README = (Path(__file__).parents[1] / "README.md").read_text()


def test_jobs_lists_every_job_with_description(capsys):
    main(["jobs"])
    lines = [line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()]
    assert [name for name, _ in lines] == list(JOBS)


def test_run_accepts_parameters_and_saves_result(spark, awkward, tmp_path):
    main(
        [
            "run",
            "cars_scatter_sample",
            awkward,
            "size=7",
            "--save",
            str(tmp_path / "drawn"),
        ]
    )
    assert len(pd.read_parquet(tmp_path / "drawn")) == 7


def test_stream_scoring_uses_saved_model(spark, awkward, tmp_path):
    model_dir, input_dir, save_dir = (
        tmp_path / name for name in ("model", "inbox", "saved")
    )
    main(["run", "car_designs_scoring", awkward, f"output={model_dir}"])
    input_dir.mkdir()
    (input_dir / "cars.csv").write_text(
        "header\n20,4,1,1,1,1,1,1,1,1,1\n21,99,1,1,1,1,1,1,1,1,1\n"
    )
    options = ["--model", str(model_dir), "--once", "--save", str(save_dir)]
    main(["watch", "scored-cars", str(input_dir), str(tmp_path / "out"), *options])
    assert pd.read_parquet(save_dir).set_index("mpg").prediction.isna().to_dict() == {
        20: 0,
        21: 1,
    }


def test_stream_scoring_requires_model():
    with pytest.raises(SystemExit):
        main(["watch", "scored-cars", "inbox", "output"])


def test_readme_lists_every_job():
    assert [name for name in JOBS if f"`{name}`" not in README] == []


def test_readme_example_runs(spark, awkward):
    [example] = re.findall(
        r"## Using it from Python\s+```python\n(.*?)```", README, re.DOTALL
    )
    exec(example, {"spark": spark, "tables": awkward})
