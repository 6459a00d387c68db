"""SHA-256 of texts laid end to end, one for each key, without ever holding them together."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def joined_digests(pieces: DataFrame, separator: str) -> DataFrame:
    """``key, sha256``: the lower-case hex digest of each key's pieces, joined by ``separator``.

    ``pieces`` has ``key`` (bigint or binary) and ``piece`` (string), and the
    rows of a key follow each other in order within one partition.
    """
    kind = pieces.schema["key"].dataType.simpleString()

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, state = None, None
        for batch in batches:
            key_type = batch.schema.field("key").type
            keys, digests = [], []
            for own, piece in zip(batch.column("key").to_pylist(), batch.column("piece").to_pylist(), strict=True):
                if state is not None and own == key:
                    state.update((separator + piece).encode())
                    continue
                if state is not None:
                    keys.append(key)
                    digests.append(state.hexdigest())
                key, state = own, hashlib.sha256(piece.encode())
            yield pa.record_batch({"key": pa.array(keys, key_type), "sha256": pa.array(digests, pa.string())})
        if state is not None:
            yield pa.record_batch({"key": pa.array([key], key_type), "sha256": pa.array([state.hexdigest()], pa.string())})

    return pieces.select("key", F.col("piece").cast("string").alias("piece")).mapInArrow(digest, f"key {kind}, sha256 string")
