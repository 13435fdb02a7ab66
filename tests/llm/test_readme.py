import re
from pathlib import Path

import trainfeed.llm
from trainfeed.llm.queries import get_tokenizer_path

README = Path(trainfeed.llm.__file__).with_name("README.md")


def test_readme_examples_run(spark, small_dir, tmp_path):
    tokenizer_path = get_tokenizer_path("byte_bpe_50k.json")
    namespace = {
        "spark": spark,
        "tables": small_dir,
        "out": str(tmp_path),
        "vocabulary": tokenizer_path,
    }
    for example in re.findall(
        r"```python\n(.*?)```", README.read_text("utf-8"), re.DOTALL
    ):
        exec(example, namespace)
    assert (
        0
        < namespace["clean"].count()
        < namespace["good"].count()
        < namespace["docs"].count()
    )
