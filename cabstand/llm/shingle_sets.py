"""Build each document's word shingle set, ordered by exact corpus-wide document frequency.

Most shingles occur in a single document and cannot produce a match, so a set is stored as its size
and its shared shingles. Finding those requires counting every shingle. One row per shingle would be
several times the size of the corpus, so they are shuffled as packets of serialized arrays:

1. Each block of documents pre-aggregates its shingles and sends each count to the shingle's bucket.
2. Each bucket sums the counts and returns totals to the blocks, for shared shingles only.
3. Each block joins the totals back to its documents.

A bucket aggregates one count per shingle per block, however many documents contain the shingle.
"""

import hashlib
import math
from collections.abc import Iterable, Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length

from cabstand.llm.arrays import Ragged, find_runs, unique_counts
from cabstand.llm.words import (
    Words,
    rebatch_by_bytes,
    pieces,
    position_factors,
    text_bytes,
    window_hashes,
)

# Record layout per packet kind. In a "counts" record, "holder" is the index of the only document in
# the block that contains the shingle, or _MULTIPLE_HOLDERS if there are several, which are then
# listed in "holders" records. "holders" and "documents" records pass through buckets unchanged.
_RECORD_DTYPES = {
    "counts": np.dtype([("shingle", "<u8"), ("holder", "<i4"), ("count", "<u4")]),
    "holders": np.dtype([("shingle", "<u8"), ("holder", "<i4")]),
    "documents": np.dtype([("holder", "<i4"), ("doc_id", "<i8"), ("size", "<i8")]),
}
_MULTIPLE_HOLDERS = -1
_PACKET_COLUMNS = "bucket int, block long, kind string, records binary"
_PACKET_SCHEMA = pa.schema(
    {
        "bucket": pa.int32(),
        "block": pa.int64(),
        "kind": pa.string(),
        "records": pa.binary(),
    }
)
_SET_COLUMNS = (
    "doc_id long, size long, set_key binary, "
    "shared array<long>, counts array<float>, parity array<long>"
)

PARITY_WORDS = 8


def build_shingle_sets(
    docs: DataFrame, shingle_words: int, min_shared: Fraction, block_bytes: int
) -> DataFrame:
    """Return ``doc_id`` and the shingle set ``size`` for each row of ``doc_id`` and ``text``.

    If at least ``min_shared`` of a set also occurs in other documents, ``shared`` lists those
    shingles, rarest first, ``counts`` holds their document frequencies, and ``set_key`` is the same
    for identical sets. Otherwise the arrays are empty and the key is null. Each listed shingle
    flips one bit of ``parity``, so the Hamming distance between two bitmaps is a lower bound on the
    number of shingles in which the lists differ.

    A task needs about 20 times ``block_bytes`` of memory. Packets shrink as the corpus grows, so
    use at least 20 times the square root of its size in bytes: 8 MB up to 170 GB, 200 MB for 100 TB.
    """
    texts = docs.select(col("doc_id").cast("bigint"), text_bytes())
    n_bytes = texts.agg(F.sum(length("text"))).first()[0] or 0
    n_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_buckets = n_partitions * math.ceil(max(n_bytes, 1) / (block_bytes * n_partitions))

    def emit_count_requests(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        first_block_id = TaskContext.get().partitionId() << 32
        for block_id, block in enumerate(
            rebatch_by_bytes(batches, block_bytes), first_block_id
        ):
            yield from _build_count_requests(
                block, block_id, shingle_words, n_buckets
            ).to_batches()

    def build_sets(packets: pa.Table) -> pa.Table:
        return _build_block_sets(packets, min_shared)

    return (
        # Sort so that a retried task produces the same block boundaries.
        texts.sortWithinPartitions("doc_id", "text")
        .mapInArrow(emit_count_requests, _PACKET_COLUMNS)
        .repartitionById(n_partitions, "bucket")
        .groupBy("bucket")
        .applyInArrow(_resolve_global_counts, _PACKET_COLUMNS)
        .groupBy("block")
        .applyInArrow(build_sets, _SET_COLUMNS)
    )


def _distinct_shingles(texts: pa.ChunkedArray, shingle_words: int) -> Ragged:
    """Return the distinct shingle hashes of each text.

    A text shorter than ``shingle_words`` is a single shingle, and a text without words has none.
    """
    factors = position_factors(np.arange(shingle_words))
    shingle_sets = []
    for chunk in pieces(texts):
        words = Words.split(chunk).hashes()
        shingles = window_hashes(words, range(shingle_words))
        for i, n_words in enumerate(words.lengths):
            if 0 < n_words < shingle_words:
                shingle_sets.append(np.sum(words[i] * factors[:n_words], keepdims=True))
            else:
                shingle_sets.append(unique_counts(shingles[i])[0])
    return Ragged.from_lengths(
        np.concatenate(shingle_sets), [len(s) for s in shingle_sets]
    )


def _build_count_requests(
    block: pa.Table, block_id: int, shingle_words: int, n_buckets: int
) -> pa.Table:
    shingle_sets = _distinct_shingles(block["text"], shingle_words)
    order = np.argsort(shingle_sets.values)
    shingles = shingle_sets.values[order]
    doc_indices = shingle_sets.owners().astype(np.int32)[order]
    starts, counts = find_runs(shingles)
    distinct = shingles[starts]
    is_repeated = np.repeat(counts > 1, counts)

    # Counts are range-partitioned by hash. Pass-through records are spread evenly across buckets.
    lower_bounds = np.arange(n_buckets, dtype=np.uint64) * np.uint64(
        (2**64 - 1) // n_buckets
    )
    range_offsets = np.append(np.searchsorted(distinct, lower_bounds), len(distinct))
    fields_by_kind = {
        "counts": [
            distinct,
            np.where(counts > 1, _MULTIPLE_HOLDERS, doc_indices[starts]),
            counts,
        ],
        "holders": [shingles[is_repeated], doc_indices[is_repeated]],
        "documents": [
            np.arange(len(shingle_sets)),
            block["doc_id"].to_numpy(),
            shingle_sets.lengths,
        ],
    }
    packets = []
    for kind, fields in fields_by_kind.items():
        even_offsets = np.arange(n_buckets + 1) * len(fields[0]) // n_buckets
        for bucket, records in _serialize_records(
            kind, fields, range_offsets if kind == "counts" else even_offsets
        ):
            packets.append(
                {"bucket": bucket, "block": block_id, "kind": kind, "records": records}
            )
    return pa.Table.from_pylist(packets, _PACKET_SCHEMA)


def _resolve_global_counts(packets: pa.Table) -> pa.Table:
    """Replace a bucket's per-block counts with corpus-wide counts, keeping only shared shingles."""
    requests = _deserialize_records(packets, "counts")
    shingles = np.ascontiguousarray(requests.values["shingle"])
    order = np.argsort(shingles)
    starts, n_blocks = find_runs(shingles[order])
    totals = np.add.reduceat(requests.values["count"][order], starts, dtype=np.int64)
    requests.values["count"][order] = np.repeat(np.minimum(totals, 2**32 - 1), n_blocks)
    shared = requests.where(requests.values["count"] > 1)

    bucket = packets["bucket"][0].as_py()
    block_ids = packets.filter(pc.equal(packets["kind"], "counts"))["block"].to_pylist()
    fields = [shared.values[name] for name in _RECORD_DTYPES["counts"].names]
    responses = [
        {"bucket": bucket, "block": block_ids[i], "kind": "counts", "records": records}
        for i, records in _serialize_records("counts", fields, shared.offsets)
    ]
    passthrough = packets.filter(pc.not_equal(packets["kind"], "counts")).cast(
        _PACKET_SCHEMA
    )
    return pa.concat_tables(
        [pa.Table.from_pylist(responses, _PACKET_SCHEMA), passthrough]
    )


def _build_block_sets(packets: pa.Table, min_shared: Fraction) -> pa.Table:
    documents = np.sort(
        _deserialize_records(packets, "documents").values, order="holder"
    )
    totals = _deserialize_records(packets, "counts").values
    postings = _deserialize_records(packets, "holders").values
    single_doc = totals[totals["holder"] != _MULTIPLE_HOLDERS]
    multi_doc = totals[totals["holder"] == _MULTIPLE_HOLDERS]
    multi_doc = multi_doc[np.argsort(multi_doc["shingle"])]
    posting_counts = multi_doc["count"][
        np.searchsorted(multi_doc["shingle"], postings["shingle"])
    ]
    shingles = np.concatenate([single_doc["shingle"], postings["shingle"]])
    doc_indices = np.concatenate([single_doc["holder"], postings["holder"]])
    counts = np.concatenate([single_doc["count"], posting_counts])

    sizes = documents["size"]
    n_shared = np.bincount(doc_indices, minlength=len(documents))
    is_candidate = (sizes > 0) & (
        n_shared * min_shared.denominator >= sizes * min_shared.numerator
    )
    selected = np.flatnonzero(is_candidate[doc_indices])
    order = selected[
        np.lexsort((shingles[selected], counts[selected], doc_indices[selected]))
    ]
    shared = Ragged.from_owners(shingles[order], doc_indices[order], len(documents))

    def compute_set_key(doc_idx: int) -> bytes:
        # A set with an unshared shingle cannot equal any other, so salt its key.
        salt = (
            b"" if n_shared[doc_idx] == sizes[doc_idx] else documents[doc_idx].tobytes()
        )
        return hashlib.blake2b(
            shared[doc_idx].tobytes() + salt, digest_size=16
        ).digest()

    keys = [
        compute_set_key(i) if eligible else None
        for i, eligible in enumerate(is_candidate)
    ]
    return pa.table(
        {
            "doc_id": documents["doc_id"].copy(),
            "size": sizes.copy(),
            "set_key": pa.array(keys, pa.binary()),
            "shared": shared.to_arrow(),
            "counts": shared.with_values(counts[order].astype(np.float32)).to_arrow(),
            "parity": _compute_parity_bitmaps(shared).to_arrow(),
        }
    )


def _compute_parity_bitmaps(shingle_sets: Ragged) -> Ragged:
    lengths = np.where(shingle_sets.lengths > 0, PARITY_WORDS, 0)
    bitmaps = Ragged.from_lengths(np.zeros(lengths.sum(), np.int64), lengths)
    words, bits = np.divmod(
        shingle_sets.values.view(np.int64) % (64 * PARITY_WORDS), 64
    )
    np.bitwise_xor.at(
        bitmaps.values, bitmaps.offsets[shingle_sets.owners()] + words, 1 << bits
    )
    return bitmaps


def _serialize_records(
    kind: str, fields: list[np.ndarray], offsets: np.ndarray
) -> Iterator[tuple[int, bytes]]:
    """Yield the index and serialized bytes of each non-empty slice of records.

    Records are split into byte planes: all first bytes, then all second bytes, and so on. Many
    planes are nearly constant, so shuffle compression halves the size.
    """
    records = np.rec.fromarrays(fields, dtype=_RECORD_DTYPES[kind])
    planes = np.asarray(records).view(np.uint8).reshape(-1, records.itemsize).T
    for i in np.flatnonzero(np.diff(offsets)).tolist():
        yield i, planes[:, offsets[i] : offsets[i + 1]].tobytes()


def _deserialize_records(packets: pa.Table, kind: str) -> Ragged:
    """Deserialize the packets of the given kind into one record array per packet."""
    record_size = _RECORD_DTYPES[kind].itemsize
    payloads = packets["records"].filter(pc.equal(packets["kind"], kind))
    lengths = pc.binary_length(payloads).to_numpy() // record_size
    rows = Ragged.from_lengths(
        np.empty((lengths.sum(), record_size), np.uint8), lengths
    )
    for i, payload in enumerate(payloads):
        rows[i][:] = (
            np.frombuffer(payload.as_buffer(), np.uint8).reshape(record_size, -1).T
        )
    return rows.with_values(rows.values.ravel().view(_RECORD_DTYPES[kind]))
