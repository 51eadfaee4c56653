"""Autouse serialization check for all tests of the training-data operators."""

from __future__ import annotations

import pickle
import subprocess
import sys

import pytest
from pyspark import Broadcast
from pyspark.serializers import CloudPickleSerializer

UNPICKLE_WITHOUT_LIBRARY_SCRIPT = """
import pickle, sys

sys.modules["patentloom"] = None
for command in pickle.load(sys.stdin.buffer):
    pickle.loads(command)
"""


@pytest.fixture(scope="module", autouse=True)
def tasks_carry_their_own_code():
    """Check that every function a test module sends to Spark can be unpickled on an executor without patentloom."""
    pickled_commands = set()
    original_dumps = CloudPickleSerializer.dumps

    def capture_dumps(serializer, command):
        pickled = original_dumps(serializer, command)
        if not isinstance(command, Broadcast):
            pickled_commands.add(pickled)
        return pickled

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(CloudPickleSerializer, "dumps", capture_dumps)
        yield
    subprocess.run(
        [sys.executable, "-c", UNPICKLE_WITHOUT_LIBRARY_SCRIPT],
        input=pickle.dumps(pickled_commands),
        check=True,
    )
