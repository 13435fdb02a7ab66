import re
from pathlib import Path

README = Path(__file__).parents[1] / "README.md"


def test_readme_examples_run(spark, medium_dir, tmp_path):
    namespace = {"spark": spark, "tables": medium_dir, "out": str(tmp_path)}
    for example in re.findall(
        r"```python\n(.*?)```", README.read_text("utf-8"), re.DOTALL
    ):
        exec(example, namespace)
    assert len(namespace["fit"].epochs) == 5 and len(namespace["trials"]) == 6
