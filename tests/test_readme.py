"""Test that the README's Python example runs as written."""

import re
from pathlib import Path


def test_python_example(spark, market, tmp_path):
    readme = (Path(__file__).resolve().parents[1] / "README.md").read_text(
        encoding="utf-8"
    )
    (example,) = re.findall(r"```python\n(.*?)```", readme, re.DOTALL)
    namespace = {}
    exec(
        example.replace('"/data/ticks"', repr(market)).replace(
            '"/data/', f'"{tmp_path}/'
        ),
        namespace,
    )
    assert namespace["table"].count() == 5 * 121
    assert (
        spark.read.parquet(f"{tmp_path}/states").count()
        == namespace["scores"].rows
        == 7 * 5 * 121
    )
    assert (namespace["wider"].count(), len(namespace["wider"].columns)) == (
        7 * 5 * 121,
        3 + 151,
    )
    assert namespace["generated"].count() == 1000
