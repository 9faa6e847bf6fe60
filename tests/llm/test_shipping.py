"""Tests that pickled task code runs in a Python process that cannot import flagfall."""

import subprocess
import sys

from pyspark import cloudpickle

from flagfall.llm.outline import Outline


def test_task_code_is_pickled_by_value(tmp_path):
    script = """import pickle, sys
sys.modules["flagfall"] = None
print(pickle.load(sys.stdin.buffer)("<p>text").blocks)"""
    command = [sys.executable, "-c", script]
    output = subprocess.check_output(
        command, input=cloudpickle.dumps(Outline), cwd=tmp_path
    )
    assert output.strip() == b"['text']"
