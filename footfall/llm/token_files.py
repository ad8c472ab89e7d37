"""Write and read a corpus as binary files of token ids, sorted by ``doc_id``.

Token ids are remapped to ranks by descending corpus frequency and encoded with Stream VByte, so the
256 most frequent tokens take 1.25 bytes each. The output folder contains:

- ``ranks/``: Parquet with columns ``rank``, ``token_id`` and ``count``.
- ``part-<shard>-<attempt>.svb``: frames of whole documents. A frame is the magic ``SVB1``; the
  document count and data byte count; the document ids, then their lengths in tokens (all
  little-endian 64-bit integers); the control bytes; and the data bytes.
- ``manifest/``: Parquet with columns ``shard``, ``file``, ``n_docs``, ``n_tokens`` and ``start``.
  It is written last and lists only files from successful tasks, so task retries are safe.

Executors access the binary files through PyArrow, which supports shared mounts, HDFS, S3 and GCS.
"""

from __future__ import annotations

import os
import struct
from collections.abc import Iterable, Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, row_number
from tokenizers import Tokenizer

from footfall.llm import stream_vbyte
from footfall.llm.corpus import identified, select_texts
from footfall.llm.ragged import Batches, Ragged, split_batches
from footfall.llm.tokenizing import worker_encoder
from footfall.plans.bounded import collect_bounded
from footfall.plans.lineage import materialize, new_checkpoint_path
from footfall.sources.folders import resolve_uri

Frame = tuple[np.ndarray, Ragged]

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
MAX_VOCABULARY = 1 << 21

_MAGIC = b"SVB1"
_HEADER = struct.Struct("<4sqq")
_FRAME_TEXT_BYTES = 2 << 20
_FILE_SCHEMA = "shard long, file string, n_docs long, n_tokens long"


def write_tokens(
    docs: DataFrame, folder: str, tokenizer_file: str | None = None, eos_id: int = 2
) -> None:
    """Tokenize each document in full, append ``eos_id``, and write the result to a new ``folder``.

    ``tokenizer_file`` is a ``tokenizers`` JSON definition and defaults to the byte-level BPE in
    ``TOKENIZER_DIR``. Null or empty text encodes to just ``eos_id``, and empty input produces an
    empty manifest. Rows with a null id are dropped, the rest are deduplicated by id, and extra
    columns are ignored. Frequency ties are broken by token id.
    """
    spark = docs.sparkSession
    path = Path(tokenizer_file or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER))
    staging_uri = resolve_uri(spark, new_checkpoint_path(spark, "draft"))
    output_uri = resolve_uri(spark, folder)
    staging_files = _write_staging_files(
        identified(select_texts(docs)), staging_uri, path.read_text("utf-8"), eos_id
    )

    counts = staging_files.select("counts").mapInArrow(
        _sum_counts, "token_id long, count long"
    )
    rank = row_number().over(Window.orderBy(desc("count"), "token_id")) - 1
    totals = counts.groupBy("token_id").agg(F.sum("count").alias("count"))
    totals.select(rank.alias("rank"), "token_id", "count").write.parquet(
        f"{folder}/ranks"
    )
    rank_to_token = _read_ranks(spark, folder)

    def remap_to_ranks(batches: Batches) -> Batches:
        token_to_rank = np.zeros(rank_to_token.max(initial=0) + 1, "<u4")
        token_to_rank[rank_to_token] = np.arange(len(rank_to_token))
        for entry in _iter_rows(batches):
            frames = read_frames(f"{staging_uri}/{entry['file']}")
            ranked_frames = (
                (doc_ids, tokens.with_values(token_to_rank[tokens.values]))
                for doc_ids, tokens in frames
            )
            file_info = _write_file(output_uri, entry["shard"], "svb", ranked_frames)
            yield pa.RecordBatch.from_pylist([file_info])

    files = _repartition_by_file(staging_files.select("shard", "file")).mapInArrow(
        remap_to_ranks, _FILE_SCHEMA
    )
    start_offset = F.sum("n_tokens").over(Window.orderBy("shard")) - col("n_tokens")
    files.withColumn("start", start_offset).write.parquet(f"{folder}/manifest")


def read_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Read token files as one row per document: ``doc_id``, ``start``, ``n_tokens`` and ``ids``.

    ``start`` is the document's token offset in the corpus. ``ids`` holds the original token ids
    as little-endian unsigned 32-bit integers.
    """
    uri = resolve_uri(spark, folder)
    rank_to_token = _read_ranks(spark, folder)

    def decode(batches: Batches) -> Batches:
        for entry in _iter_rows(batches):
            offset = entry["start"]
            for doc_ids, ranks in read_frames(f"{uri}/{entry['file']}"):
                token_ids = ranks.with_values(rank_to_token[ranks.values]).to_binary()
                columns = [
                    doc_ids,
                    offset + ranks.offsets[:-1],
                    ranks.lengths,
                    token_ids,
                ]
                yield pa.record_batch(columns, ["doc_id", "start", "n_tokens", "ids"])
                offset += len(ranks.values)
            if offset != entry["start"] + entry["n_tokens"]:
                raise ValueError(
                    f"{entry['file']} does not hold the tokens of the manifest"
                )

    manifest = _repartition_by_file(spark.read.parquet(f"{folder}/manifest"))
    return manifest.mapInArrow(
        decode, "doc_id long, start long, n_tokens long, ids binary"
    )


def read_frames(uri: str) -> Iterator[Frame]:
    """Yield the document ids and token ranks of each frame in a file. Needs no Spark session."""
    file_system, path = _resolve_filesystem(uri)
    with file_system.open_input_stream(path) as stream:

        def read_array(dtype: str, count: int) -> np.ndarray:
            return np.frombuffer(
                stream.read(count * np.dtype(dtype).itemsize), dtype, count
            )

        while header := stream.read(_HEADER.size):
            magic, n_docs, n_bytes = _HEADER.unpack(header)
            if magic != _MAGIC:
                raise ValueError(f"{uri} is not a token file")
            doc_ids, lengths = read_array("<i8", n_docs), read_array("<i8", n_docs)
            n_tokens = int(lengths.sum())
            control, data = read_array(
                "u1", stream_vbyte.control_size(n_tokens)
            ), read_array("u1", n_bytes)
            yield doc_ids, Ragged.of_lengths(
                stream_vbyte.decode(control, data, n_tokens), lengths
            )


def _write_staging_files(
    docs: DataFrame, uri: str, definition: str, eos_id: int
) -> DataFrame:
    """Tokenize once into compressed staging files of raw token ids, with token counts per file."""
    vocab_size = max(eos_id, *Tokenizer.from_str(definition).get_vocab().values()) + 1
    if eos_id < 0 or vocab_size > MAX_VOCABULARY:
        raise ValueError(f"token ids must lie between 0 and {MAX_VOCABULARY - 1}")
    broadcast_definition = docs.sparkSession.sparkContext.broadcast(definition)

    def write_partition(batches: Batches) -> Batches:
        counts = np.zeros(vocab_size, np.int64)

        def encode_frame(chunk: pa.RecordBatch) -> Frame:
            ids = worker_encoder(broadcast_definition.value).encode(chunk["text"])
            ids_with_eos = np.insert(ids.values, ids.offsets[1:], eos_id)
            counts[:] += np.bincount(ids_with_eos, minlength=vocab_size)
            return chunk["doc_id"].to_numpy(), Ragged.of_lengths(
                ids_with_eos, ids.lengths + 1
            )

        frames = map(encode_frame, split_batches(batches, "text", _FRAME_TEXT_BYTES))
        if first_frame := next(frames, None):
            shard = TaskContext.get().partitionId()
            file_info = _write_file(uri, shard, "svb.zst", chain([first_frame], frames))
            yield pa.RecordBatch.from_pylist([file_info | {"counts": counts.tobytes()}])

    sorted_docs = docs.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    return materialize(
        sorted_docs.mapInArrow(write_partition, f"{_FILE_SCHEMA}, counts binary"),
        "drafts",
    )


def _write_file(uri: str, shard: int, suffix: str, frames: Iterable[Frame]) -> dict:
    name = f"part-{shard:06d}-{TaskContext.get().taskAttemptId()}.{suffix}"
    file_system, folder = _resolve_filesystem(uri)
    file_system.create_dir(folder)
    n_docs = n_tokens = 0
    with file_system.open_output_stream(f"{folder}/{name}") as stream:
        for doc_ids, tokens in frames:
            control, data = stream_vbyte.encode(tokens.values)
            stream.write(_HEADER.pack(_MAGIC, len(doc_ids), len(data)))
            for part in (
                doc_ids.astype("<i8"),
                tokens.lengths.astype("<i8"),
                control,
                data,
            ):
                stream.write(part.tobytes())
            n_docs, n_tokens = n_docs + len(doc_ids), n_tokens + len(tokens.values)
    return {"shard": shard, "file": name, "n_docs": n_docs, "n_tokens": n_tokens}


def _sum_counts(batches: Batches) -> Batches:
    vectors = (np.frombuffer(row["counts"], np.int64) for row in _iter_rows(batches))
    totals = sum(vectors, np.zeros(1, np.int64))
    token_ids = np.flatnonzero(totals)
    yield pa.record_batch({"token_id": token_ids, "count": totals[token_ids]})


def _read_ranks(spark: SparkSession, folder: str) -> np.ndarray:
    ranks = spark.read.parquet(f"{folder}/ranks").select("rank", "token_id")
    return np.array(
        [token for _, token in sorted(collect_bounded(ranks, MAX_VOCABULARY))], "<u4"
    )


def _repartition_by_file(files: DataFrame) -> DataFrame:
    return files.repartitionByRange(max(files.count(), 1), "shard")


def _iter_rows(batches: Batches) -> Iterator[dict]:
    return chain.from_iterable(batch.to_pylist() for batch in batches)


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))
