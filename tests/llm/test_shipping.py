"""What tasks are given must load on an executor that lacks this package."""

import subprocess
import sys

from pyspark import cloudpickle

from forgepulse.llm import (
    decontamination,
    fill_in_middle,
    html_extraction,
    language_id,
    maxent,
    secret_scan,
    token_files,
    tokenizing,
    toxicity,
    whitening,
)

EXECUTOR_CALLABLES = (
    decontamination.PieceIndex,
    fill_in_middle.cut_offsets,
    html_extraction.main_text,
    html_extraction.labelled_blocks,
    language_id.LanguageModel,
    maxent.MaxEntModel,
    secret_scan.SecretScanner(),
    token_files.TokenShard,
    tokenizing.TextEncoder,
    toxicity.ToxicityModel(),
    whitening.Whitener,
)


def test_models_and_kernels_carry_their_code():
    load = "import pickle, sys; sys.modules['forgepulse'] = None; pickle.load(sys.stdin.buffer)"
    subprocess.run(
        [sys.executable, "-c", load],
        input=cloudpickle.dumps(EXECUTOR_CALLABLES),
        check=True,
    )
