"""Tests that the Python example in the subpackage's README runs as written."""

import re
from pathlib import Path

from tests.llm.corpora import frame, generate_text
from tickloom import llm


def test_python_example(spark, tmp_path):
    readme = Path(llm.__file__).with_name("README.md").read_text(encoding="utf-8")
    (example,) = re.findall(r"```python\n(.*?)```", readme, re.DOTALL)
    rows = [
        (1, generate_text(1, 50), "books"),
        (2, generate_text(1, 50), "web"),
        (3, generate_text(3, 50), "web"),
    ]
    docs_df = frame(spark, rows, "doc_id long, text string, source string")
    docs_df.selectExpr("*", "'en' AS lang").write.parquet(
        f"{tmp_path}/corpus/documents.parquet"
    )
    # The secret is a dummy value used only in this test.
    exec(
        example.replace('"/data/', f'"{tmp_path}/'),
        {"spark": spark, "secret": "made up"},
    )
    (sequence,) = spark.read.parquet(f"{tmp_path}/sequences").collect()
    assert sorted(sequence.doc_ids) == [1, 1, 3]
