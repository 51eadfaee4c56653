"""Tests that pickled kernels run on executors without the library installed."""

from __future__ import annotations

import subprocess
import sys

import numpy as np
from pyspark import cloudpickle

from patentloom.llm import queries
from patentloom.llm.language_id import ByteConvNet
from patentloom.llm.near_dedup import SimilarityConfig
from patentloom.llm.tokenizing import Pieces
from patentloom.llm.toxicity import SubwordClassifier

RUN_WITHOUT_LIBRARY_SCRIPT = """
import pickle, sys
import pyarrow as pa

sys.modules["patentloom"] = None
for kernel in pickle.load(sys.stdin.buffer):
    assert len(kernel(pa.array(["some text", None]))) == 2
"""


def test_pickled_models_run_without_library_installed():
    tokenizer_a, tokenizer_b = queries.default_tokenizers()
    kernels = [
        lambda texts: tokenizer_a.encode(Pieces.of(texts)),
        lambda texts: tokenizer_b.encode(Pieces.of(texts)),
        queries.default_vocabulary().encode,
        SimilarityConfig().sketch,
        SubwordClassifier.fit([], np.array([], bool)).scores,
        ByteConvNet(["en"], filters=2, random=np.random.default_rng(0)).predict,
    ]
    subprocess.run(
        [sys.executable, "-c", RUN_WITHOUT_LIBRARY_SCRIPT],
        input=cloudpickle.dumps(kernels),
        check=True,
    )
