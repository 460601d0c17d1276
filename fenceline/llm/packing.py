"""Split documents into training sequences that need no padding and never cross document boundaries.

Implements dataset decomposition (Pouransari et al., 2024). Each document is split into full-length sequences, and
the remainder is split by the binary decomposition of its length, longest chunk first. Each chunk is one sequence.
Sequences are bucketed by length, and each bucket is grouped into batches with a constant token count. This runs in
a single pass with no shuffle, collect or persist: each task fills its own batches.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import shiftleft, spark_partition_id

from fenceline.functions.columns import column
from fenceline.llm.tasks import Batches, map_batches, sliced, sanitize_text
from fenceline.llm.text import lengths_to_offsets
from fenceline.llm.tokens import Vocabulary

MAX_LENGTH = 4096

# Sequence and batch IDs use this many low bits for a serial number; the higher bits hold the input partition ID.
_SERIAL_BITS = 36

_SEQUENCES_DDL = "doc_id bigint, start bigint, length bigint, doc_tokens bigint, ids binary, sequence_id bigint, batch_id bigint"


def pack_documents(
    df: DataFrame,
    vocabulary: Vocabulary,
    key: str = "doc_id",
    text: str = "text",
    max_length: int = MAX_LENGTH,
) -> DataFrame:
    """Split each document, including its EOS token, into sequences of power-of-two lengths up to ``max_length``.

    Each output row has the document's integer key as ``doc_id``, the sequence's ``start`` and ``length``, the
    document's token count as ``doc_tokens``, the token ``ids`` as little-endian 32-bit integers and a unique
    ``sequence_id``. Sequences that share a ``batch_id`` have the same length and total ``max_length`` tokens, except
    that a bucket's last batch in each input partition may be smaller. To store the buckets separately, write the
    result partitioned by ``length``.

    Null or empty text yields only the EOS token, and long text is never truncated. Duplicate rows and rows with a
    null key are processed like any other. Other columns are ignored, and an empty DataFrame returns no rows.
    """
    if max_length < 1 or max_length.bit_count() != 1:
        raise ValueError("The longest sequence must be a power of two.")
    base_id = shiftleft(spark_partition_id().cast("bigint"), _SERIAL_BITS)
    docs_df = df.select(column(key).cast("bigint"), sanitize_text(text), base_id).toDF(
        "doc_id", "text", "first_id"
    )
    return map_batches(
        docs_df,
        partial(
            _split_into_sequences, vocabulary.broadcast(df.sparkSession), max_length
        ),
        _SEQUENCES_DDL,
    )


def _split_into_sequences(
    vocabulary: Broadcast, max_length: int, batches: Batches
) -> Batches:
    """Tokenize and split documents. Bucket ``b`` holds sequences of ``max_length >> b`` tokens, ``2 ** b`` per batch."""
    num_buckets = max_length.bit_length()
    lengths = max_length >> np.arange(num_buckets)
    bucket_counts = np.zeros(num_buckets, np.int64)
    for batch in sliced(batches):
        token_ids, doc_offsets = vocabulary.value.encode(batch["text"])
        doc_tokens = np.diff(doc_offsets)
        sequence_counts = doc_tokens[:, None] // lengths
        sequence_counts[:, 1:] %= 2
        doc_idx, bucket_idx = np.divmod(
            np.repeat(np.arange(sequence_counts.size), sequence_counts.ravel()),
            num_buckets,
        )
        offsets = lengths_to_offsets(lengths[bucket_idx])

        running_counts = bucket_counts + np.cumsum(
            bucket_idx[:, None] == np.arange(num_buckets), axis=0
        )
        bucket_position = running_counts[np.arange(len(doc_idx)), bucket_idx] - 1
        bucket_counts = running_counts[-1]
        base_id = batch["first_id"].to_numpy()[doc_idx] + bucket_idx
        buffers = [
            None,
            pa.py_buffer((4 * offsets).astype(np.int32)),
            pa.py_buffer(token_ids.astype("<u4")),
        ]
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(doc_idx),
                "start": offsets[:-1] - doc_offsets[doc_idx],
                "length": lengths[bucket_idx],
                "doc_tokens": doc_tokens[doc_idx],
                "ids": pa.Array.from_buffers(pa.binary(), len(doc_idx), buffers),
                "sequence_id": base_id + num_buckets * bucket_position,
                "batch_id": base_id + num_buckets * (bucket_position >> bucket_idx),
            }
        )
