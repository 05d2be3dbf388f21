"""Load published tokenizer files. They are read on the driver and serialized with the tasks."""

from __future__ import annotations

import os
from pathlib import Path

from scoreloom.errors import InputError


def read_tokenizer_file(name: str, folder: str | None = None) -> bytes:
    """Read a file by absolute path, or by name from ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    path = Path(folder or os.environ.get("TOKENIZER_DIR", ""), name)
    if not path.is_file():
        raise InputError(
            f"There is no tokenizer file {path}; give its folder or set TOKENIZER_DIR."
        )
    return path.read_bytes()
