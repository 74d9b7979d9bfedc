"""Where tokenizer vocabularies are found."""

from __future__ import annotations

import os


def vocabulary_file(name: str) -> str:
    """Path of vocabulary ``name`` in the folder that ``TOKENIZER_DIR`` names, the same on every machine."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
