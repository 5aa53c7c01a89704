"""Test that operators run on executors when leadmart is only on the driver's import path."""

import os
import subprocess
import sys
from pathlib import Path

import leadmart

SCRIPT = """
import sys
sys.path.insert(0, sys.argv[1])
from leadmart.llm.mixing import count_words
from leadmart.session import build_session
texts = build_session("local[1]").sql("SELECT 'three made-up words' AS text")
print(texts.select(count_words()).first()[0])
"""


def test_session_ships_package_to_executors(tmp_path):
    env = {name: value for name, value in os.environ.items() if name != "PYTHONPATH"}
    command = [sys.executable, "-c", SCRIPT, Path(leadmart.__file__).parents[1]]
    assert subprocess.check_output(command, cwd=tmp_path, env=env).split()[-1] == b"3"
