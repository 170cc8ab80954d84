"""Write token ids to binary shards, pre-shuffled into training order.

Documents are concatenated, each followed by the EOS token (``end_id``), and packed into fixed-length sequences. A keyed
permutation assigns each sequence a slot, and each shard stores a range of slots at a fixed stride. A trainer can
therefore read the files sequentially and resume from any slot with a single seek. No lookup table is needed for the
order, and the only shuffle partitions the token ids by shard.
"""

import hashlib
import json
from collections.abc import Iterator
from dataclasses import asdict, dataclass
from functools import partial
from itertools import groupby, pairwise
from math import ceil
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, spark_partition_id, struct, xxhash64
from pyspark.sql.pandas.types import from_arrow_schema

from txrisk.llm import tasks
from txrisk.llm.vocabulary import ENCODING_SLICE_BYTES, ByteVocabulary
from txrisk.llm.words import mix64
from txrisk.session import overridden
from txrisk.storage.scratch import staged

MANIFEST_FILE = "manifest.json"
INDEX_FILE = "index.parquet"
FEISTEL_ROUNDS = 8

_MIN_PARTITIONS_CONF = "spark.sql.files.minPartitionNum"
_PLACEMENT_FIELDS = [
    ("slot", pa.int64()),
    ("sequence", pa.int64()),
    ("doc_ids", pa.list_(pa.int64())),
]
_FRAGMENTS_SCHEMA = pa.schema(
    [*_PLACEMENT_FIELDS, ("position", pa.int64()), ("ids", pa.binary())]
)
_INDEX_SCHEMA = pa.schema(
    [
        *_PLACEMENT_FIELDS,
        ("shard", pa.string()),
        ("byte_offset", pa.int64()),
        ("n_tokens", pa.int64()),
        ("sha256", pa.string()),
    ]
)


@dataclass(frozen=True)
class ShardLayout:
    """Sharding options: tokens per sequence, sequences per shard, and the ``key`` that seeds the permutation."""

    sequence_length: int = 2048
    shard_sequences: int = 8192
    key: str = "epoch-0"


@dataclass(frozen=True, kw_only=True)
class Manifest(ShardLayout):
    """Metadata needed to read the shards. Written last, so it also serves as the completion marker."""

    n_tokens: int
    end_id: int

    @property
    def n_sequences(self) -> int:
        """The number of sequences, one per slot. The last sequence of the corpus is padded with ``end_id``."""
        return -(-self.n_tokens // self.sequence_length)

    @property
    def dtype(self) -> np.dtype:
        """The storage dtype of a token id."""
        return np.dtype("<u2" if self.end_id < 2**16 else "<u4")

    @property
    def stride(self) -> int:
        """The size of a sequence in bytes."""
        return self.sequence_length * self.dtype.itemsize

    def locate(self, slot: int) -> tuple[str, int]:
        """Return the shard file name and byte offset of a slot."""
        shard_id, index_in_shard = divmod(slot, self.shard_sequences)
        return f"shard-{shard_id:08d}.bin", index_in_shard * self.stride


def assign_slots(sequence_ids: np.ndarray, n_sequences: int, key: str) -> np.ndarray:
    """Map ``sequence_ids`` to slots using a permutation of ``range(n_sequences)`` seeded by ``key``.

    A Feistel network permutes integers of an even bit width. Out-of-range results are permuted again, which takes
    fewer than four iterations on average (cycle-walking; Black and Rogaway, 2002).
    """
    half_bits = np.uint64(max(ceil((n_sequences - 1).bit_length() / 2), 1))
    mask = (np.uint64(1) << half_bits) - np.uint64(1)
    round_keys = np.frombuffer(
        hashlib.shake_256(key.encode()).digest(8 * FEISTEL_ROUNDS), "<u8"
    )
    slots = sequence_ids.astype(np.uint64)
    pending = np.arange(len(sequence_ids))
    while len(pending):
        left = slots[pending] >> half_bits
        right = slots[pending] & mask
        for round_key in round_keys:
            left, right = right, left ^ mix64(right ^ round_key) & mask
        slots[pending] = left << half_bits | right
        pending = pending[slots[pending] >= n_sequences]
    return slots.astype(np.int64)


def write_shards(
    documents_df: DataFrame,
    output_path: str,
    vocabulary: ByteVocabulary,
    layout: ShardLayout = ShardLayout(),
) -> DataFrame:
    """Stage any DataFrame of documents, sorted by ``doc_id`` and ``text``, then call :func:`write_stored_shards`."""
    # Duplicate rows are interchangeable, so salting the sort key with the partition id safely reduces skew.
    salted_df = documents_df.select(
        "doc_id", "text", spark_partition_id().alias("salt")
    )
    with staged(salted_df.orderBy(*salted_df.columns).drop("salt")) as staged_df:
        return write_stored_shards(staged_df, output_path, vocabulary, layout)


def write_stored_shards(
    source_df: DataFrame,
    output_path: str,
    vocabulary: ByteVocabulary,
    layout: ShardLayout = ShardLayout(),
) -> DataFrame:
    """Write shards from a plain Parquet scan to the empty folder ``output_path`` and return their index.

    Documents are read file by file in storage order, so the output does not depend on the cluster. The first pass
    counts the tokens in each file split, so the second can compute global token offsets without shuffling any text.

    The index has one row per ``slot``, with its ``sequence`` number in the corpus, ``doc_ids``, ``shard``,
    ``byte_offset``, ``n_tokens`` (excluding padding), and the ``sha256`` of its bytes. Null text is treated as empty
    and produces only the EOS token. Duplicate rows and null ids are written as usual, and other columns are ignored.
    Empty input produces a manifest with no shards.
    """
    spark = source_df.sparkSession
    file_metadata = source_df.metadataColumn("_metadata")
    folder = tasks.require_empty_folder(spark, output_path)
    split_key = [file_metadata["file_path"], file_metadata["file_block_start"]]
    documents_df = source_df.select(
        struct(*split_key).alias("order"),
        xxhash64(*split_key).alias("split"),
        col("doc_id").cast("bigint"),
        tasks.sanitize_text().alias("text"),
    )
    # Both passes must use the same file splits, even if executors are added or removed in between.
    scan_partitions = (
        spark.conf.get(_MIN_PARTITIONS_CONF, None)
        or spark.sparkContext.defaultParallelism
    )
    with overridden(spark, {_MIN_PARTITIONS_CONF: scan_partitions}):
        split_ids, split_offsets = _compute_split_bounds(documents_df, vocabulary)
        manifest = Manifest(
            **asdict(layout), n_tokens=int(split_offsets[-1]), end_id=vocabulary.end_id
        )
        generate_fragments = partial(
            _generate_fragments,
            vocabulary,
            manifest,
            spark.sparkContext.broadcast((split_ids, split_offsets)),
        )
        fragments_df = tasks.map_batches(
            documents_df.drop("order"),
            generate_fragments,
            from_arrow_schema(_FRAGMENTS_SCHEMA),
        )
        n_shards = max(ceil(manifest.n_sequences / layout.shard_sequences), 1)
        n_partitions = min(
            n_shards, int(spark.conf.get("spark.sql.shuffle.partitions"))
        )
        partition_id = expr(
            f"int(slot div {layout.shard_sequences} * {n_partitions} div {n_shards})"
        )
        sorted_df = fragments_df.repartitionById(
            n_partitions, partition_id
        ).sortWithinPartitions("slot", "position")
        index_df = tasks.map_batches(
            sorted_df,
            partial(_write_shard_files, folder.uri(), manifest),
            from_arrow_schema(_INDEX_SCHEMA),
        )
        index_df.write.parquet(folder.uri(INDEX_FILE))
    folder.create_text(MANIFEST_FILE, json.dumps(asdict(manifest)))
    return read_index(spark, output_path)


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read the index stored alongside the shards."""
    return spark.read.schema(from_arrow_schema(_INDEX_SCHEMA)).parquet(
        f"{folder}/{INDEX_FILE}"
    )


def read_sequences(folder: str, first_slot: int = 0) -> Iterator[np.ndarray]:
    """Yield sequences in training order, starting at ``first_slot``. Intended for trainers; does not require Spark."""
    with tasks.open_file(f"{folder}/{MANIFEST_FILE}") as file:
        manifest = Manifest(**json.loads(file.read()))
    for shard_name, locations in groupby(
        map(manifest.locate, range(first_slot, manifest.n_sequences)), itemgetter(0)
    ):
        with tasks.open_file(f"{folder}/{shard_name}") as file:
            for _, offset in locations:
                yield np.frombuffer(
                    file.read_at(manifest.stride, offset), manifest.dtype
                )


def _compute_split_bounds(
    documents_df: DataFrame, vocabulary: ByteVocabulary
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ordered file split ids and their token offsets. Costs 16 bytes per split Spark already lists."""

    def count_tokens(texts: pa.Array) -> pa.Array:
        return pa.array(
            np.diff(vocabulary.encode(tasks.to_utf8_bytes(texts))[1]) + 1, pa.int64()
        )

    token_counts_df = documents_df.select(
        "order",
        "split",
        tasks.text_udf(count_tokens, "bigint", ENCODING_SLICE_BYTES)("text").alias(
            "size"
        ),
    )
    split_totals = sorted(
        token_counts_df.groupBy("order", "split")
        .agg(F.sum("size").alias("size"))
        .collect()
    )
    return np.array(
        [row["split"] for row in split_totals], np.int64
    ), tasks.sizes_to_offsets([row["size"] for row in split_totals])


def _generate_fragments(
    vocabulary: ByteVocabulary,
    manifest: Manifest,
    placement: Broadcast,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Tokenize documents and yield complete sequences, plus fragments of those that span batches or tasks."""
    split_ids, split_offsets = placement.value
    for split_id, split_batches in groupby(
        _slice_batches_by_split(batches), itemgetter(0)
    ):
        [split_index] = np.flatnonzero(split_ids == split_id)
        corpus_offset = int(split_offsets[split_index])
        for _, batch in split_batches:
            token_ids, doc_offsets = vocabulary.encode(
                tasks.to_utf8_bytes(batch["text"])
            )
            token_ids = np.insert(
                token_ids.astype(manifest.dtype), doc_offsets[1:], manifest.end_id
            )
            yield _split_into_sequences(
                token_ids,
                doc_offsets + np.arange(len(doc_offsets)),
                batch["doc_id"].to_pylist(),
                corpus_offset,
                manifest,
            )
            corpus_offset += len(token_ids)
        if corpus_offset != split_offsets[split_index + 1]:
            raise RuntimeError(
                "The documents changed while their shards were being written."
            )


def _slice_batches_by_split(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, pa.RecordBatch]]:
    for batch in batches:
        split_ids = batch["split"].to_numpy()
        for start, stop in pairwise(
            [0, *np.flatnonzero(split_ids[1:] != split_ids[:-1]) + 1, len(split_ids)]
        ):
            for row_slice in tasks.slice_by_bytes(
                batch["text"][start:stop], ENCODING_SLICE_BYTES
            ):
                yield split_ids[start], batch[start:stop][row_slice]


def _split_into_sequences(
    token_ids: np.ndarray,
    doc_offsets: np.ndarray,
    doc_ids: list,
    corpus_offset: int,
    manifest: Manifest,
) -> pa.RecordBatch:
    """Split ``token_ids``, located at ``corpus_offset``, into sequences. ``doc_offsets`` marks the document starts."""
    sequence_length = manifest.sequence_length
    sequence_ids = np.arange(
        corpus_offset // sequence_length,
        (corpus_offset + len(token_ids) - 1) // sequence_length + 1,
    )
    starts = np.maximum(sequence_ids * sequence_length - corpus_offset, 0)
    stops = np.append(starts[1:], len(token_ids))
    doc_starts = np.searchsorted(doc_offsets, starts, "right") - 1
    doc_stops = np.searchsorted(doc_offsets, stops)
    columns = [
        assign_slots(sequence_ids, manifest.n_sequences, manifest.key),
        sequence_ids,
        [
            doc_ids[doc_start:doc_stop]
            for doc_start, doc_stop in zip(doc_starts, doc_stops, strict=True)
        ],
        starts + corpus_offset,
        [
            token_ids[start:stop].tobytes()
            for start, stop in zip(starts, stops, strict=True)
        ],
    ]
    return pa.record_batch(columns, _FRAGMENTS_SCHEMA)


def _write_shard_files(
    folder: str, manifest: Manifest, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    padding = np.full(
        manifest.sequence_length, manifest.end_id, manifest.dtype
    ).tobytes()

    def write_and_index() -> Iterator[dict]:
        for shard_name, shard_fragments in groupby(
            tasks.batches_to_rows(batches, "ids"),
            lambda row: manifest.locate(row["slot"])[0],
        ):
            with tasks.new_file(f"{folder}/{shard_name}") as file:
                for (slot, sequence_id), fragments in groupby(
                    shard_fragments, itemgetter("slot", "sequence")
                ):
                    fragments = list(fragments)
                    token_bytes = b"".join(fragment["ids"] for fragment in fragments)
                    file.write(padded := token_bytes + padding[len(token_bytes) :])
                    yield {
                        "slot": slot,
                        "sequence": sequence_id,
                        "doc_ids": [
                            doc_id
                            for fragment in fragments
                            for doc_id in fragment["doc_ids"]
                        ],
                        "shard": shard_name,
                        "byte_offset": manifest.locate(slot)[1],
                        "n_tokens": len(token_bytes) // manifest.dtype.itemsize,
                        "sha256": hashlib.sha256(padded).hexdigest(),
                    }

    return tasks.rows_to_batches(write_and_index(), _INDEX_SCHEMA, "doc_ids")
