"""Read the vocabulary files of public tokenizers."""

import base64
import os
from pathlib import Path

import numpy as np
import sentencepiece

# The character SentencePiece uses to represent a space.
SPACE_MARKER = "\u2581"

# Pre-tokenization regex that byte-level BPE tokenizers apply before merging.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(f"pass the folder that holds {name}, or set TOKENIZER_DIR")
    return str(Path(folder, name))


def read_byte_ranks(path: str) -> dict[bytes, int]:
    """Read a ``.tiktoken`` file into a mapping from token to rank. The rank is also the token id."""
    entries = (line.split() for line in Path(path).read_bytes().splitlines() if line)
    return {base64.b64decode(token): int(rank) for token, rank in entries}


def load_sentencepiece_model(path: str) -> sentencepiece.SentencePieceProcessor:
    """Load a SentencePiece model from a file."""
    return sentencepiece.SentencePieceProcessor(model_file=str(path))


def piece_ranks(model: sentencepiece.SentencePieceProcessor) -> dict[str, float]:
    """Map each non-reserved piece to its rank, replacing space markers with spaces. Lower ranks merge first."""
    reserved_checks = (
        model.is_control,
        model.is_unknown,
        model.is_byte,
        model.is_unused,
    )
    normal_ids = (
        i
        for i in range(len(model))
        if not any(is_reserved(i) for is_reserved in reserved_checks)
    )
    return {
        model.id_to_piece(i).replace(SPACE_MARKER, " "): -model.get_score(i)
        for i in normal_ids
    }


def split_pattern_boundaries() -> np.ndarray:
    """Return a ``[left byte, right byte]`` lookup table of boundaries where a ``SPLIT_PATTERN`` match always ends.

    Splitting a text at such a boundary does not change the pattern's matches.
    """
    letters = [byte for byte in range(128) if bytes([byte]).isalpha()]
    non_letters = [byte for byte in range(128) if byte not in letters]
    whitespace = [byte for byte in range(128) if bytes([byte]).isspace()]
    whitespace_last_bytes = [
        chr(codepoint).encode()[-1]
        for codepoint in range(0x3001)
        if chr(codepoint).isspace()
    ]
    boundaries = np.zeros((256, 256), bool)
    boundaries[:, whitespace] = True
    boundaries[whitespace_last_bytes, :] = False
    boundaries[np.ix_(letters, non_letters)] = True
    return boundaries
