"""Load the vocabulary files of published tokenizers."""

import os
from pathlib import Path


def read_vocabulary(filename: str, directory: str | None = None) -> bytes:
    """Read a vocabulary file from ``directory``, which defaults to the ``TOKENIZER_DIR`` environment variable.

    Only the process that builds the query reads the file. Its contents are shipped to executors with the tasks.
    """
    return Path(directory or os.environ["TOKENIZER_DIR"], filename).read_bytes()
