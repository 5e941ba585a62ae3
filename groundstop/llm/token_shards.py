"""Write and read token ids in training order as fixed-stride binary shards.

Documents are concatenated into one token stream and split into equal-length sequences. A keyed
permutation assigns each sequence a slot in the training order, and each range of slots is one
file. A trainer reads the files sequentially and can resume at any slot with a single seek.
"""

import json
import math
import zlib
from collections.abc import Iterator
from dataclasses import asdict, dataclass
from functools import partial, reduce
from itertools import groupby
from operator import itemgetter
from urllib.parse import quote
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import from_arrow_schema

from groundstop.llm.arrays import Ragged, sizes_to_offsets, expand_ranges
from groundstop.llm.blocks import Block, TextBlocks
from groundstop.llm.byte_bpe import ByteBpe
from groundstop.llm.frames import map_batches, checkpoint, to_arrow_table
from groundstop.llm.packets import pack, unpack
from groundstop.llm.permutation import FeistelPermutation
from groundstop.storage.location import Location
from groundstop.storage.scratch import scratch_scope

MANIFEST_FILE = "manifest.json"

_BLOCK_BYTES = 8 * 2**20
_TOKENS_SCHEMA = pa.schema(
    {"block": pa.int64(), "tokens": pa.int64(), "payload": pa.binary()}
)
_POSITION_FIELDS = {"shard": pa.int32(), "slot": pa.int64(), "sequence": pa.int64()}
_FRAGMENTS_SCHEMA = pa.schema(
    _POSITION_FIELDS
    | {"start": pa.int64(), "doc_ids": pa.list_(pa.int64()), "ids": pa.binary()}
)
_INDEX_SCHEMA = pa.schema(
    _POSITION_FIELDS
    | {"n_tokens": pa.int64(), "crc32": pa.int64(), "doc_ids": pa.list_(pa.int64())}
)


@dataclass(frozen=True)
class ShardLayout:
    """Metadata a reader needs to locate a slot, stored in the manifest alongside the shards."""

    tokens: int
    sequence_length: int
    shard_sequences: int
    dtype: str
    end_id: int
    key: int

    @property
    def sequences(self) -> int:
        return -(-self.tokens // self.sequence_length)

    @property
    def shards(self) -> int:
        return -(-self.sequences // self.shard_sequences)

    @property
    def stride(self) -> int:
        return self.sequence_length * np.dtype(self.dtype).itemsize

    @property
    def permutation(self) -> FeistelPermutation:
        return FeistelPermutation(self.sequences, self.key)


def write_token_shards(
    docs: DataFrame,
    path: str,
    tokenizer: ByteBpe,
    sequence_length: int = 2048,
    shard_sequences: int = 8192,
    key: int = 0,
    passes: int = 4,
) -> DataFrame:
    """Tokenize ``docs`` into shards under ``path`` and return an index with one row per sequence.

    The index has ``shard``, ``slot``, ``sequence`` (the position in the stream), ``n_tokens``, the
    ``crc32`` of the stored bytes, and the source ``doc_ids``. Documents are ordered by a hash of
    id and text, so the output is independent of input partitioning. Each document is followed by
    the EOS token, which also pads the last sequence.

    A null or empty text produces only the EOS token, and a long text spans sequences. Null ids and
    duplicate rows are kept; other columns are ignored. Empty input produces no shards. Shards are
    written in ``passes`` jobs to limit how many tokens are shuffled at once. The manifest is
    written last; ``FileExistsError`` is raised if the directory already contains one.
    """
    if min(sequence_length, shard_sequences, passes) < 1:
        raise ValueError("lengths and counts must be positive")
    output_dir = Location(docs.sparkSession, path)
    if (output_dir / MANIFEST_FILE).exists():
        raise FileExistsError(path)
    blocks = TextBlocks(docs, _BLOCK_BYTES)
    uri = quote(output_dir.make_folder().uri(), safe=":/@")
    index_dfs = [docs.sparkSession.createDataFrame(_INDEX_SCHEMA.empty_table())]
    with scratch_scope():
        tokenized = checkpoint(
            blocks.map(partial(_tokenize, tokenizer), _TOKENS_SCHEMA)
        )
        # Safe to collect: one count per block, or about one byte per megabyte of text.
        block_ids, token_counts = tokenized.select("block", "tokens").toArrow().columns
        offsets = np.zeros(blocks.count, np.int64)
        offsets[block_ids.to_numpy()] = token_counts.to_numpy()
        offsets = sizes_to_offsets(offsets)
        layout_args = (
            sequence_length,
            shard_sequences,
            tokenizer.dtype.str,
            tokenizer.end_id,
        )
        layout = ShardLayout(int(offsets[-1]), *layout_args, key)
        shards_per_pass = max(1, math.ceil(layout.shards / passes))
        attempt_id = uuid4().hex
        for first_shard in range(0, layout.shards, shards_per_pass):
            shards = range(
                first_shard, min(first_shard + shards_per_pass, layout.shards)
            )
            fragments = map_batches(
                tokenized,
                partial(_split_into_fragments, layout, offsets, shards),
                _FRAGMENTS_SCHEMA,
            )
            partitioned = fragments.repartitionById(
                len(shards), col("shard") - first_shard
            )
            index_df = partitioned.sortWithinPartitions("slot", "start").mapInArrow(
                partial(_write, layout, uri), from_arrow_schema(_INDEX_SCHEMA)
            )
            index_dfs.append(
                checkpoint(
                    index_df,
                    (output_dir / f"index-{attempt_id}/first={first_shard}").path,
                )
            )
    (output_dir / MANIFEST_FILE).create_text(
        json.dumps(asdict(layout) | {"index": f"index-{attempt_id}"})
    )
    return reduce(DataFrame.union, index_dfs)


def read_layout(uri: str) -> ShardLayout:
    """Read the layout of a completed shard directory, given as an absolute path or a URI."""
    fs, directory = pyarrow.fs.FileSystem.from_uri(uri)
    with fs.open_input_stream(f"{directory}/{MANIFEST_FILE}") as file:
        manifest = json.load(file)
    return ShardLayout(
        **{name: value for name, value in manifest.items() if name != "index"}
    )


def read_sequences(uri: str, first_slot: int = 0) -> Iterator[np.ndarray]:
    """Yield a completed directory's sequences in training order from ``first_slot``, without Spark."""
    layout, (fs, directory) = read_layout(uri), pyarrow.fs.FileSystem.from_uri(uri)
    first_shard, slot_offset = divmod(
        min(first_slot, layout.sequences), layout.shard_sequences
    )
    for shard in range(first_shard, layout.shards):
        with fs.open_input_file(_shard_path(directory, shard)) as file:
            file.seek(slot_offset * layout.stride if shard == first_shard else 0)
            while data := file.read(layout.stride):
                yield np.frombuffer(data, layout.dtype)


def _shard_path(directory: str, shard: int) -> str:
    return f"{directory}/shard-{shard:06d}.bin"


def _tokenize(tokenizer: ByteBpe, block: Block) -> pa.Table:
    token_ids = tokenizer.encode(block.texts)
    with_eos = Ragged.of_sizes(
        np.insert(token_ids.values, token_ids.bounds[1:], tokenizer.end_id),
        token_ids.sizes + 1,
    )
    payload = pack(
        [block.ids, block.lacks_id, with_eos.bounds, with_eos.values.view(np.uint8)]
    )
    return to_arrow_table(
        _TOKENS_SCHEMA, [block.number], [len(with_eos.values)], [payload]
    )


def _split_into_fragments(
    layout: ShardLayout, offsets: np.ndarray, shards: range, batch: pa.RecordBatch
) -> Iterator[pa.Table]:
    """Split each block at sequence boundaries and yield the fragments that belong to ``shards``."""
    length = layout.sequence_length
    for block, payload in zip(
        batch["block"].to_pylist(), batch["payload"], strict=True
    ):
        doc_ids, null_id_mask, doc_bounds, token_bytes = unpack(payload.as_py())
        start, end = offsets[block : block + 2]
        sequences = np.arange(start // length, -(-end // length))
        slots = layout.permutation.forward(sequences)
        bounds = np.append(np.maximum(sequences * length, start), end) - start
        first_docs = np.searchsorted(doc_bounds, bounds[:-1], "right") - 1
        doc_counts = np.searchsorted(doc_bounds, bounds[1:]) - first_docs
        fragment_doc_ids = pa.array(doc_ids, mask=null_id_mask).take(
            expand_ranges(first_docs, doc_counts)
        )
        fragment_doc_ids = pa.ListArray.from_arrays(
            sizes_to_offsets(doc_counts), fragment_doc_ids
        )
        shard_ids = slots // layout.shard_sequences
        tokens = Ragged(token_bytes.view(layout.dtype), bounds)
        columns = (
            shard_ids,
            slots,
            sequences,
            start + bounds[:-1],
            fragment_doc_ids,
            tokens.to_bytes(),
        )
        yield to_arrow_table(_FRAGMENTS_SCHEMA, *columns).filter(
            (shard_ids >= shards.start) & (shard_ids < shards.stop)
        )


def _write(
    layout: ShardLayout, uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Stream sorted fragments into shard files and yield their index rows.

    Retries are idempotent: each attempt writes the same bytes to a temporary file, then renames it.
    """
    fs, directory = pyarrow.fs.FileSystem.from_uri(uri)
    padding = np.full(layout.sequence_length, layout.end_id, layout.dtype)
    fragments = (
        fragment.as_py() for batch in batches for fragment in batch.to_struct_array()
    )
    for shard, shard_fragments in groupby(fragments, itemgetter("shard")):
        temp_path = f"{directory}/.{shard}-{uuid4().hex}.draft"
        index_rows = []
        with fs.open_output_stream(temp_path, buffer_size=2**20) as file:
            for _, slot_fragments in groupby(shard_fragments, itemgetter("slot")):
                slot_fragments = list(slot_fragments)
                data = b"".join(fragment["ids"] for fragment in slot_fragments)
                n_tokens = len(data) // padding.itemsize
                file.write(data := data + padding[n_tokens:].tobytes())
                doc_ids = [
                    doc_id
                    for fragment in slot_fragments
                    for doc_id in fragment["doc_ids"]
                ]
                entry = {
                    "n_tokens": n_tokens,
                    "crc32": zlib.crc32(data),
                    "doc_ids": doc_ids,
                }
                index_rows.append(
                    {name: slot_fragments[0][name] for name in _POSITION_FIELDS} | entry
                )
        fs.move(temp_path, _shard_path(directory, shard))
        yield pa.RecordBatch.from_pylist(index_rows, _INDEX_SCHEMA)
