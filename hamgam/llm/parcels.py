"""Compressed record batches for shuffling one small record per word of a corpus.

As individual Spark rows, these records would take several times the space of the text. Instead, each task packs its
records for a bucket into a single compressed row, and the task that receives the bucket unpacks them with numpy.
"""

from itertools import pairwise

import numpy as np
import pyarrow as pa

from hamgam.llm.words import is_run_start

PACKED_RECORDS_SCHEMA = "bucket long, kind string, count long, records binary"
RECORDS_PER_BUCKET = 2**20


def bucket_count(n_records: int) -> int:
    """Return a bucket count that fits each bucket in task memory. It is odd, so all hash bits affect the modulo."""
    return (n_records // RECORDS_PER_BUCKET + 1) | 1


def pack_records(
    records: np.ndarray, buckets: np.ndarray, kind: str = ""
) -> pa.RecordBatch:
    """Pack the records of a structured array into one compressed row per bucket."""
    order = np.argsort(
        buckets.astype(np.min_scalar_type(buckets.max(initial=0))), kind="stable"
    )
    buckets = buckets[order]
    record_bytes = (
        records.view(np.uint8).reshape(-1, records.itemsize).take(order, axis=0)
    )
    offsets = np.append(np.flatnonzero(is_run_start(buckets)), len(buckets))
    # Transpose into byte planes so that the high bytes of ids and positions compress to almost nothing.
    payloads = [
        pa.compress(record_bytes[start:end].T.tobytes(), "zstd", asbytes=True)
        for start, end in pairwise(offsets)
    ]
    return pa.record_batch(
        {
            "bucket": buckets[offsets[:-1]].astype(np.int64),
            "kind": pa.repeat(kind, len(payloads)),
            "count": np.diff(offsets),
            "records": pa.array(payloads, pa.binary()),
        }
    )


def unpack_records(packed: pa.Table, dtype: np.dtype, kind: str = "") -> np.ndarray:
    """Decompress all packed rows of the given `kind` into one structured array."""
    planes = [np.empty((dtype.itemsize, 0), np.uint8)]
    for row in packed.to_pylist():
        if row["kind"] == kind:
            decompressed = pa.decompress(
                row["records"], row["count"] * dtype.itemsize, "zstd"
            )
            planes.append(
                np.frombuffer(decompressed, np.uint8).reshape(dtype.itemsize, -1)
            )
    return np.ascontiguousarray(np.hstack(planes).T).ravel().view(dtype)
