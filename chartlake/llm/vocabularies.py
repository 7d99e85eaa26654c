"""Path resolution for tokenizer vocabulary files."""

import os
from pathlib import Path

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"


def resolve_vocabulary_path(path: str | None, default_name: str) -> Path:
    """Return `path` if given, otherwise the path to `default_name` in the `TOKENIZER_DIR` directory."""
    if path:
        return Path(path)
    if TOKENIZER_DIR_ENV_VAR not in os.environ:
        raise ValueError(
            f"Name a vocabulary file, or set {TOKENIZER_DIR_ENV_VAR} to the folder that holds {default_name}."
        )
    return Path(os.environ[TOKENIZER_DIR_ENV_VAR], default_name)
