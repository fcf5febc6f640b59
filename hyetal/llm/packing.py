"""Pack documents into training sequences by concatenating token ids and splitting at a fixed length.

The first pass writes each document's token ids and partition-local offset. A prefix sum over the
per-partition token counts converts these to global offsets, so the second pass can split each
document independently. Token ids are not shuffled, and only the last sequence needs padding.
"""

from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    call_function,
    col,
    collect_list,
    concat,
    explode,
    greatest,
    least,
    lit,
    rpad,
    sequence,
    sort_array,
    spark_partition_id,
    struct,
    substring,
    transform,
)

from hyetal.llm.batches import Kernel, apply_batched, lengths_to_offsets
from hyetal.llm.tables import sanitize_text, materialize
from hyetal.llm.token_ids import ID_BYTES, IdEncoder
from hyetal.operators.joins import broadcast_if_small

SEQUENCE_LENGTH = 2048


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    eos_id: int,
    sequence_length: int = SEQUENCE_LENGTH,
) -> DataFrame:
    """Pack documents and return one row per chunk, the part of a document within one sequence.

    ``start`` and ``length`` locate the chunk within the document's ``doc_tokens`` tokens, while
    ``sequence_id`` and ``offset`` locate it in the packed sequences. ``ids`` holds its token ids as
    little-endian uint32 values. ``eos_id`` is appended to every document, so null or empty text
    yields only that token. Rows are packed in read order without deduplication, and a null
    ``doc_id`` is preserved.
    """
    if sequence_length < 1:
        raise ValueError("A sequence must hold at least one id.")
    encoded_df = docs.select(
        "doc_id",
        spark_partition_id().alias("part"),
        _encode_in_order(tokenizer_path, eos_id).alias("encoded"),
    )
    encoded_df = materialize(encoded_df.select("doc_id", "part", "encoded.*"))
    with_offsets_df = encoded_df.join(_partition_offsets(encoded_df), "part")

    doc_start = col("part_offset") + col("local_offset")
    doc_end = doc_start + col("doc_tokens")
    sequence_id_bounds = (
        call_function("div", pos, lit(sequence_length))
        for pos in (doc_start, doc_end - 1)
    )
    sequence_start = col("sequence_id") * sequence_length
    chunk_start = greatest(doc_start, sequence_start)
    start = chunk_start - doc_start
    length = least(doc_end, sequence_start + sequence_length) - chunk_start
    return with_offsets_df.withColumn(
        "sequence_id", explode(sequence(*sequence_id_bounds))
    ).select(
        "doc_id",
        start.alias("start"),
        length.alias("length"),
        substring("ids", start * ID_BYTES + 1, length * ID_BYTES).alias("ids"),
        "doc_tokens",
        "sequence_id",
        (chunk_start - sequence_start).alias("offset"),
    )


def assemble_sequences(
    chunks_df: DataFrame, pad_id: int, sequence_length: int = SEQUENCE_LENGTH
) -> DataFrame:
    """Return one row per sequence with its padded ``ids``, ``n_tokens`` and ``boundaries``.

    ``boundaries`` lists the chunks in order, so a trainer can mask cross-document attention and
    reset position ids for each document.
    """
    chunk = struct("offset", "length", "doc_id", "start", "ids")
    sequences_df = chunks_df.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        sort_array(collect_list(chunk)).alias("pieces"),
    )
    token_ids = aggregate(
        "pieces", lit(b""), lambda acc, chunk: concat(acc, chunk["ids"])
    )
    padding = lit(pad_id.to_bytes(ID_BYTES, "little"))
    return sequences_df.select(
        "sequence_id",
        rpad(token_ids, sequence_length * ID_BYTES, padding).alias("ids"),
        "n_tokens",
        transform("pieces", lambda chunk: chunk.dropFields("ids")).alias("boundaries"),
    )


def _encode_in_order(tokenizer_path: str, eos_id: int) -> Column:
    """Encode each text as a struct of its token ids, token count and task-local token offset."""
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")

    def make_kernel() -> Kernel:
        encoder, next_offset = IdEncoder(tokenizer_json, eos_id), 0

        def kernel(texts: pa.Array) -> pa.Array:
            nonlocal next_offset
            ids = encoder(texts)
            counts = pc.binary_length(ids).to_numpy().astype("int64") // ID_BYTES
            offsets = next_offset + lengths_to_offsets(counts)
            next_offset = offsets[-1]
            return pa.StructArray.from_arrays(
                [ids, counts, offsets[:-1]], ["ids", "doc_tokens", "local_offset"]
            )

        return kernel

    return apply_batched(
        make_kernel,
        "ids BINARY, doc_tokens BIGINT, local_offset BIGINT",
        sanitize_text(),
    )


def _partition_offsets(encoded_df: DataFrame) -> DataFrame:
    """Compute each partition's global offset as a prefix sum of per-partition token counts."""
    totals = dict(sorted(encoded_df.groupBy("part").sum("doc_tokens").collect()))
    offsets = {
        "part": list(totals),
        "part_offset": lengths_to_offsets(list(totals.values()))[:-1],
    }
    offsets_df = encoded_df.sparkSession.createDataFrame(
        pa.table(offsets), "part INT, part_offset BIGINT"
    )
    return broadcast_if_small(offsets_df, len(totals))
