"""Pretrained tokenizer files. The driver reads them once and ships their contents to the tasks."""

import os
from typing import NamedTuple

import sentencepiece

PIECE_MODEL = "piece_bpe_32k.model"
BYTE_BPE_MODEL = "byte_bpe_50k.json"

# SentencePiece represents a space with this character.
SPACE_MARK = "▁"


def get_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a tokenizer file in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


class PieceVocabulary(NamedTuple):
    """The vocabulary of a SentencePiece model. Pieces use plain spaces instead of `SPACE_MARK`."""

    pieces: dict[str, int]
    scores: list[float]
    byte_ids: list[int]
    # The decoded bytes of each token id.
    surfaces: list[bytes]
    begin_id: int
    end_id: int


def read_piece_vocabulary(model_file: str) -> PieceVocabulary:
    """Read the vocabulary of a SentencePiece model, which must have byte fallback."""
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    pieces, byte_ids, surfaces = {}, {}, []
    for piece_id in range(model.get_piece_size()):
        piece = model.id_to_piece(piece_id).replace(SPACE_MARK, " ")
        if model.is_byte(piece_id):
            surfaces.append(bytes([int(piece.strip("<>"), 16)]))
            byte_ids[surfaces[-1]] = piece_id
        elif model.is_control(piece_id) or model.is_unknown(piece_id):
            surfaces.append(model.decode([piece_id]).encode())
        else:
            surfaces.append(piece.encode())
            pieces[piece] = piece_id
    if len(byte_ids) != 256:
        raise ValueError(f"{model_file} has no byte fallback")
    scores = [model.get_score(piece_id) for piece_id in range(len(surfaces))]
    ids_by_byte = [piece_id for _, piece_id in sorted(byte_ids.items())]
    return PieceVocabulary(
        pieces, scores, ids_by_byte, surfaces, model.bos_id(), model.eos_id()
    )
