"""Resolve paths to public tokenizer files."""

import os

PIECE_MODEL = "piece_bpe_32k.model"
BYTE_LEVEL_BPE = "byte_bpe_50k.json"


def resolve_tokenizer_file(name: str, folder: str | None = None) -> str:
    """Return the path of `name` in `folder`, which defaults to the TOKENIZER_DIR env variable.

    The file is read on the driver and sent to the executors, so they need no local copy.
    """
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(f"give the path of {name}, or set TOKENIZER_DIR to its folder")
    return os.path.join(folder, name)
