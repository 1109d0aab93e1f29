"""Functions that run in tasks arrive whole on workers that lack this package."""

import os
import subprocess
import sys

import pytest
from pyspark import cloudpickle

from tidemark.llm import conversation_repair, decontamination, encoding, ranking


@pytest.mark.parametrize("function", [conversation_repair.summaries, decontamination.search, encoding.encoded_texts, ranking.indexed, ranking.best_documents])
def test_loads_without_the_package(function, tmp_path):
    file = tmp_path / "function"
    file.write_bytes(cloudpickle.dumps(function))
    bare = {name: value for name, value in os.environ.items() if name != "PYTHONPATH"}
    load = f"from pyspark import cloudpickle; cloudpickle.loads(open({str(file)!r}, 'rb').read())"
    subprocess.run([sys.executable, "-c", load], check=True, cwd=tmp_path, env=bare)
