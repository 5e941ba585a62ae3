"""Load a SentencePiece model file into the representation used by the lattice encoder."""

from dataclasses import dataclass
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from groundstop.llm.arrays import Ragged

# Each BPE path step is packed into one integer: (rank * POSITIONS + position) * ID_RANGE + id.
# A merge step stores its rank and the boundary it removes. A piece step stores its start and id,
# and sorts after every merge.
POSITIONS, ID_RANGE = 128, 2**22
PIECE_STEP = ID_RANGE * POSITIONS * ID_RANGE

# Ids at or above this offset encode the code points of out-of-vocabulary characters.
UNKNOWN_CHAR_OFFSET = ID_RANGE // 2

# SentencePiece escapes spaces with this marker, and scores an unknown character as the lowest piece
# score minus this penalty.
_SPACE_MARK = "▁"
_UNKNOWN_PENALTY = 10.0


@dataclass(frozen=True)
class PieceModel:
    """A SentencePiece BPE or unigram model. Pieces are stored with unescaped spaces."""

    is_bpe: bool
    pieces: dict[str, tuple[int, float]]
    surfaces: Ragged
    unknown_id: int
    byte_ids: list[int]
    adds_prefix: bool
    normaliser: bytes | None
    bare_model: bytes
    is_cut: np.ndarray

    @property
    def unknown_cost(self) -> float:
        return _UNKNOWN_PENALTY - min(score for _, score in self.pieces.values())

    def piece_table(self) -> pa.Table:
        """Return each ``piece`` the model can produce, with its ``id`` and path ``cost``.

        The cost is the negated score for unigram, or the list of steps building the piece for BPE.
        """
        if self.is_bpe:
            scores = sorted({score for _, score in self.pieces.values()}, reverse=True)
            ranks = {score: rank for rank, score in enumerate(scores)}
            ranks = {piece: ranks[score] for piece, (_, score) in self.pieces.items()}
            steps = [
                _bpe_merge_steps(piece, piece_id, ranks)
                for piece, (piece_id, _) in self.pieces.items()
            ]
            costs = pa.array(steps, pa.list_(pa.int64()))
        else:
            costs = pa.array(
                [-score for _, score in self.pieces.values()], pa.float32()
            )
        ids = pa.array([piece_id for piece_id, _ in self.pieces.values()], pa.int32())
        return pa.table(
            {"piece": list(self.pieces), "id": ids, "cost": costs}
        ).drop_null()

    def words(self, texts: Ragged) -> tuple[Ragged, np.ndarray]:
        """Normalise texts and split them at boundaries that no piece can span.

        Returns the words and each text's offset into them.
        """
        texts = self._normalised(texts)
        is_boundary = np.ones(len(texts.values) + 1, bool)
        is_boundary[1:-1] = self.is_cut[
            texts.values[:-1].astype(np.uint16) << 8 | texts.values[1:]
        ]
        is_boundary[texts.bounds] = True
        bounds = np.flatnonzero(is_boundary)
        return Ragged(texts.values, bounds), np.searchsorted(bounds, texts.bounds)

    def spelled_out(self, path: list[int]) -> list[int]:
        """Replace each unknown character in a path with its byte fallback ids or the unknown id."""
        ids = []
        for piece_id in path:
            if piece_id < UNKNOWN_CHAR_OFFSET:
                ids.append(piece_id)
            elif self.byte_ids:
                character = chr(piece_id - UNKNOWN_CHAR_OFFSET)
                ids.extend(self.byte_ids[byte] for byte in character.encode())
            else:
                ids.append(self.unknown_id)
        return ids

    def decoded(self, ids: Ragged) -> Ragged:
        """Decode each row of ids to bytes. Out-of-range ids are treated as the unknown piece."""
        is_known = (ids.values >= 0) & (ids.values < len(self.surfaces))
        pieces = self.surfaces[np.where(is_known, ids.values, self.unknown_id)]
        texts = Ragged(pieces.values, pieces.bounds[ids.bounds])
        starts = texts.bounds[:-1][texts.sizes > 0]
        keep_mask = np.ones(len(texts.values), bool)
        keep_mask[starts] = (texts.values[starts] != ord(" ")) | (not self.adds_prefix)
        return texts.where(keep_mask)

    def _normalised(self, texts: Ragged) -> Ragged:
        strings = texts.to_bytes()
        if self.normaliser:
            processor = sentencepiece.SentencePieceProcessor(
                model_proto=self.normaliser
            )
            strings = pa.array(
                map(processor.normalize, strings.to_pylist()), pa.large_binary()
            )
        texts = Ragged.of_bytes(pc.replace_substring(strings, _SPACE_MARK, " "))
        if self.normaliser or not self.adds_prefix:
            return texts
        is_non_empty = texts.sizes > 0
        prefixed = np.insert(texts.values, texts.bounds[:-1][is_non_empty], ord(" "))
        return Ragged.of_sizes(prefixed, texts.sizes + is_non_empty)


def load_piece_model(path: str) -> PieceModel:
    """Load a ``.model`` file. Raises ``ValueError`` for features the lattice does not support."""
    proto = ModelProto.FromString(model_bytes := Path(path).read_bytes())
    trainer_spec = proto.trainer_spec
    norm_spec = proto.normalizer_spec
    piece_types = ModelProto.SentencePiece
    if trainer_spec.model_type not in (TrainerSpec.BPE, TrainerSpec.UNIGRAM):
        raise ValueError("only BPE and unigram models are supported")
    if trainer_spec.treat_whitespace_as_suffix or not norm_spec.escape_whitespaces:
        raise ValueError("only models that mark spaces as prefixes are supported")
    pieces, surfaces, byte_ids = {}, [], {}
    for piece_id, entry in enumerate(proto.pieces):
        surface = entry.piece.replace(_SPACE_MARK, " ").encode()
        if entry.type == piece_types.NORMAL:
            pieces[surface.decode()] = (piece_id, entry.score)
        elif entry.type == piece_types.BYTE:
            byte_ids[surface := bytes.fromhex(entry.piece[3:5])] = piece_id
        elif entry.type == piece_types.UNKNOWN:
            surface = trainer_spec.unk_surface.encode()
            unknown_id = piece_id
        elif entry.type == piece_types.CONTROL:
            surface = b""
        else:
            raise ValueError(
                f"user-defined and unused pieces are not supported: {entry.piece}"
            )
        surfaces.append(surface)
    adds_prefix = norm_spec.add_dummy_prefix
    needs_normaliser = (
        bool(norm_spec.precompiled_charsmap) or norm_spec.remove_extra_whitespaces
    )
    norm_spec.precompiled_charsmap = b""
    norm_spec.add_dummy_prefix = norm_spec.remove_extra_whitespaces = False
    return PieceModel(
        is_bpe=trainer_spec.model_type == TrainerSpec.BPE,
        pieces=pieces,
        surfaces=Ragged.of_bytes(pa.array(surfaces)),
        unknown_id=unknown_id,
        byte_ids=[piece_id for _, piece_id in sorted(byte_ids.items())],
        adds_prefix=adds_prefix,
        normaliser=model_bytes if needs_normaliser else None,
        bare_model=proto.SerializeToString(),
        is_cut=_splittable_byte_pairs(pieces),
    )


def _splittable_byte_pairs(pieces: dict) -> np.ndarray:
    """Build a lookup table of the byte pairs between which text can be split.

    A pair is splittable if its second byte starts a UTF-8 character and no piece contains the pair.
    """
    is_splittable = np.arange(2**16) & 0xC0 != 0x80
    piece_bytes = Ragged.of_bytes(pa.array(list(pieces)))
    pairs = piece_bytes.values[:-1].astype(np.uint16) << 8 | piece_bytes.values[1:]
    is_splittable[pairs[np.diff(piece_bytes.owners) == 0]] = False
    return is_splittable


def _bpe_merge_steps(
    piece: str, piece_id: int, ranks: dict[str, int]
) -> list[int] | None:
    """Return the BPE steps that build a piece from its characters, or None if it is unreachable."""
    bounds, merges = list(range(len(piece) + 1)), []
    while len(bounds) > 2:
        pairs = zip(bounds, bounds[1:], bounds[2:], strict=False)
        candidates = [
            (ranks[piece[start:end]], mid)
            for start, mid, end in pairs
            if piece[start:end] in ranks
        ]
        if not candidates:
            return None
        rank, mid = min(candidates)
        bounds.remove(mid)
        merges.append((rank * POSITIONS + mid) * ID_RANGE)
    # Use a running maximum: regardless of rank, a merge cannot precede those producing its inputs.
    return [*accumulate(merges, max), PIECE_STEP + piece_id]
