"""Helpers for loading tokenizer files, which are read on the driver and shipped to executors in task closures."""

import os
from pathlib import Path

import numpy as np

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
# Bytes that byte-level vocabularies represent as the character with the same code point.
_PRINTABLE_BYTES = [
    *range(ord("!"), ord("~") + 1),
    *range(ord("¡"), ord("¬") + 1),
    *range(ord("®"), ord("ÿ") + 1),
]


def tokenizer_path(name: str, directory: str | None = None) -> Path:
    """Return the path of a file in ``directory``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    if not (directory := directory or os.environ.get(TOKENIZER_DIR_ENV_VAR)):
        raise ValueError(
            f"Give the folder that holds {name}, or set {TOKENIZER_DIR_ENV_VAR}."
        )
    return Path(directory, name)


def byte_alphabet() -> list[str]:
    """Return the character that represents each byte. Non-printable bytes map to code points starting at 256."""
    non_printable = [byte for byte in range(256) if byte not in _PRINTABLE_BYTES]
    return [
        chr(256 + non_printable.index(byte) if byte in non_printable else byte)
        for byte in range(256)
    ]


def token_id_dtype(max_id: int) -> np.dtype:
    """Return the narrowest little-endian dtype that holds ids up to ``max_id`` and leaves its maximum value unused."""
    return np.dtype("<u2" if max_id < np.iinfo(np.uint16).max else "<u4")
