"""Cut texts where a piece model never joins characters, so that parts can be encoded alone.

The pieces of a SentencePiece model stand for text in which spaces are written as U+2581 and one
is put in front.  If no piece holds that sign after another character, nor a line feed, then a
text's encoding is the encodings of its parts in a row: words with the spaces before them, and
what follows each line feed.
"""

from __future__ import annotations

import os
import re
from functools import lru_cache

import sentencepiece

SPACE = "▁"
_PARTS = re.compile(f"{SPACE}+[^{SPACE}\n]*|\n[^{SPACE}\n]*")


def default_model() -> str:
    """Path of the model file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@lru_cache(maxsize=2)
def processor(model: bytes) -> sentencepiece.SentencePieceProcessor:
    """The library's encoder for a model file's content; fails if texts can't be cut as above."""
    loaded = sentencepiece.SentencePieceProcessor(model_proto=model)
    for i in range(loaded.get_piece_size()):
        piece = loaded.id_to_piece(i)
        if "\n" in piece or SPACE in piece.lstrip(SPACE):
            raise ValueError(f"piece {i} ({piece!r}) joins words or lines; this model's texts can't be cut")
    if loaded.encode("ﬁ  x", out_type=str)[-1] != SPACE + "x" or loaded.decode(loaded.encode("ﬁ  ")) != "ﬁ  ":
        raise ValueError("the model changes characters or spaces; its texts can't be cut")
    return loaded


def pre_tokens(text: str) -> list[str]:
    """The parts of a text.  One space in front is left out; a part with a line feed has none."""
    if not text:
        return []
    if "  " in text or SPACE in text or text[0] == " ":
        parts = _PARTS.findall(SPACE + text.replace(" ", SPACE))
        return [p if p[0] == "\n" else p[1:] for p in parts]
    return text.replace("\n", " \n").split(" ")
