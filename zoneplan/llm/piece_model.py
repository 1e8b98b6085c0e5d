"""Parse a SentencePiece model file into plain Python and NumPy values."""

from dataclasses import dataclass
from pathlib import Path

import numpy as np
from sentencepiece import SentencePieceNormalizer
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

# The character that represents a space in pieces.
SPACE_MARKER = "▁"

_PieceType = ModelProto.SentencePiece


@dataclass(frozen=True, eq=False)
class PieceModel:
    """The vocabulary, scores and normalisation rules of a unigram or BPE model."""

    is_bpe: bool
    # Maps each normal (text) piece to its id.
    ids: dict[str, int]
    scores: np.ndarray
    unknown_id: int
    # The id of every byte, or None if the model has no byte fallback.
    byte_ids: np.ndarray | None
    rewrites: dict[str, str]
    add_dummy_prefix: bool
    squeeze_spaces: bool
    unknown_text: str

    @classmethod
    def load(cls, path: str) -> "PieceModel":
        """Load a model file, rejecting models with user-defined pieces or whitespace suffixes."""
        content = Path(path).read_bytes()
        proto = ModelProto.FromString(content)
        trainer = proto.trainer_spec
        normaliser = proto.normalizer_spec

        def get_piece_ids(piece_type: int) -> dict[str, int]:
            return {
                piece.piece: i
                for i, piece in enumerate(proto.pieces)
                if piece.type == piece_type
            }

        if (
            trainer.model_type not in (TrainerSpec.UNIGRAM, TrainerSpec.BPE)
            or trainer.treat_whitespace_as_suffix
            or not normaliser.escape_whitespaces
            or get_piece_ids(_PieceType.USER_DEFINED)
            or get_piece_ids(_PieceType.UNUSED)
        ):
            raise ValueError(f"{path} is not a plain unigram or BPE model")
        byte_ids = get_piece_ids(_PieceType.BYTE)
        rules = []
        if normaliser.precompiled_charsmap:
            rules = SentencePieceNormalizer(model_proto=content).decompile()
        return cls(
            is_bpe=trainer.model_type == TrainerSpec.BPE,
            ids=get_piece_ids(_PieceType.NORMAL),
            scores=np.array([piece.score for piece in proto.pieces], np.float32),
            unknown_id=min(get_piece_ids(_PieceType.UNKNOWN).values()),
            byte_ids=(
                np.int32([byte_ids[f"<0x{n:02X}>"] for n in range(256)])
                if byte_ids
                else None
            ),
            rewrites=dict(rules),
            add_dummy_prefix=normaliser.add_dummy_prefix,
            squeeze_spaces=normaliser.remove_extra_whitespaces,
            unknown_text=trainer.unk_surface,
        )
