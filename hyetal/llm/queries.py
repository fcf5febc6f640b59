"""Predefined corpus jobs. Each takes ``(spark, data_dir)`` and reads ``<data_dir>/<table>.parquet``."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    element_at,
    sha2,
    size,
    sort_array,
    struct,
    transform,
)

from hyetal.llm import (
    hamming_search,
    jaccard_join,
    licenses,
    packing,
    pieces,
    quality,
    secrets,
)
from hyetal.llm.tables import read_table, tokenizer_path

PIECE_MODEL = "piece_bpe_32k.model"
PACKING_VOCABULARY = "word_bpe_49k.json"
PACKING_END_ID = 1
# Rows whose id is a multiple of this value are used as nearest-neighbour queries.
QUERY_STRIDE = 50


def encode_and_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded text.

    ``span_bytes`` is the number of source bytes covered by the token spans.
    """
    model_path = tokenizer_path(PIECE_MODEL)
    docs = read_table(spark, data_dir, "documents")
    encoded_df = docs.select(
        "doc_id", pieces.round_trip("text", model_path).alias("pieces")
    )
    span_bytes = element_at("pieces.ends", -1) - element_at("pieces.begins", 1)
    return encoded_df.select(
        "doc_id",
        size("pieces.ids").cast("long").alias("n_tokens"),
        _sha256(array_join(col("pieces.ids").cast("array<string>"), " ")).alias(
            "ids_sha256"
        ),
        _sha256(col("pieces.decoded")).alias("decoded_sha256"),
        span_bytes.cast("long").alias("span_bytes"),
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses detected in each document, with their spans and similarity scores."""
    return licenses.scan_licenses(read_table(spark, data_dir, "documents"))


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and the number of documents similar to it."""
    return jaccard_join.jaccard_classes(read_table(spark, data_dir, "documents"))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-kind counts and a digest of each document's strong findings, plus all its spans.

    A span covers the full match, so for an assignment it starts at the variable name.
    """

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("findings", lambda finding: finding["kind"].isin(*kinds))

    def format_spans(findings: Column) -> Column:
        def to_sortable_span(finding: Column, position: Column) -> Column:
            text = concat_ws(
                ":", finding["kind"], finding["match_start"], finding["end"]
            )
            return struct(finding["match_start"], position, text.alias("text"))

        return array_join(
            sort_array(transform(findings, to_sortable_span))["text"], ","
        )

    strong_kinds = [detector.kind for detector in secrets.STRONG_DETECTORS]
    return secrets.scan(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *[
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in strong_kinds
        ],
        _sha256(format_spans(filter_by_kind(*strong_kinds))).alias("base_sha256"),
        format_spans(col("findings")).alias("spans"),
    )


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document chunk after packing into 2,048-token sequences."""
    return packing_manifest(read_table(spark, data_dir, "documents"))


def packing_manifest(docs: DataFrame) -> DataFrame:
    """Pack ``docs`` and replace each chunk's token ids with a CRC32 checksum."""
    packed_df = packing.pack_documents(
        docs, tokenizer_path(PACKING_VOCABULARY), PACKING_END_ID
    )
    return packed_df.withColumn("ids", crc32("ids")).withColumnRenamed(
        "ids", "ids_crc32"
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 10 nearest neighbours of every 50th embedding by Hamming distance on sign bits."""
    codes_df = read_table(spark, data_dir, "embeddings").select(
        col("vec_id").alias("id"), hamming_search.sign_code("embedding").alias("code")
    )
    return hamming_search.find_nearest_codes(
        codes_df.filter(col("id") % QUERY_STRIDE == 0), codes_df
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and keep flag from a classifier trained on the corpus."""
    return quality.classify(read_table(spark, data_dir, "documents"))


def _sha256(text: Column) -> Column:
    return sha2(text, 256)
