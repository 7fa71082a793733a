"""Test that the library example in the README runs as written."""

import re
from pathlib import Path


def test_readme_library_example_runs(spark, database, tmp_path, capsys):
    readme = (Path(__file__).parents[1] / "README.md").read_text()
    example = re.search(r"```python\n(.*?)```", readme, re.DOTALL).group(1)
    clicks_df = spark.range(600).selectExpr(
        "id", "id % 24 AS hour", "STRING(id % 7) AS site", "INT(id % 7 < 2) AS clicked"
    )
    namespace = {
        "sites": spark.range(7).selectExpr(
            "STRING(id) AS site", "id * 10 AS site_size"
        ),
        "train": clicks_df.filter("id < 500"),
        "test": clicks_df.filter("id >= 500"),
        "folder": str(tmp_path / "model"),
    }
    exec(example.replace("ads.", f"{database}."), namespace)
    assert "weighted_f1" in capsys.readouterr().out
    assert namespace["scored"].filter("prediction = clicked").count() == 100
