"""Queries that run the corpus operators on a data directory's tables with production settings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiplag.llm import bpe, packing, sharding, toxicity
from shiplag.llm.columns import text_or_empty
from shiplag.llm.exact_dedup import mark_exact_duplicates
from shiplag.llm.page_labels import looks_like_spam
from shiplag.llm.pieces import chunk_documents
from shiplag.llm.simhash import near_duplicate_groups
from shiplag.llm.subwords import SubwordModel
from shiplag.llm.token_counts import with_token_counts
from shiplag.llm.url_filter import Rule, fit_templates, classify_urls
from shiplag.llm.vocabulary import tokenizer_path
from shiplag.sources.storage import materialize, table_path

# Each task holds several copies of an Arrow batch off-heap, where memory is limited.
TEXT_SPARK_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": "4m"}

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
TOKEN_LIMIT = 512
SEQUENCE_TOKENS = 2048
SHINGLE_WORDS = 3
SIMHASH_RADIUS = 2
SHARDS = 8
URL_RULES = (
    Rule("allow", "com", "/"),
    Rule("block", "example.com", "/en/"),
    Rule("allow", "www.example.com", "/en/"),
    Rule("block", "net", "/es/"),
    Rule("block", "net", "/fr/"),
)

# DuckDB equivalent of ``exact_duplicates``.
EXACT_DUPLICATES_SQL = """
WITH folded AS (
    SELECT doc_id, translate(
        coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
    ) AS content
    FROM documents
)
SELECT
    doc_id,
    max(doc_id) OVER (PARTITION BY content) AS keep_id,
    count(*) OVER (PARTITION BY content) AS group_size,
    row_number() OVER (PARTITION BY content ORDER BY doc_id DESC NULLS LAST) = 1 AS kept,
    sha256(content) AS text_sha256
FROM folded
"""


def apply_text_conf(spark: SparkSession) -> None:
    """Apply any ``TEXT_SPARK_CONF`` settings that are not already set. Results are unaffected."""
    for key, value in TEXT_SPARK_CONF.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table: documents, labels, pages or conversations."""
    apply_text_conf(spark)
    return spark.read.parquet(table_path(data_dir, name))


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bytes and tokens per document, and flag those with over ``TOKEN_LIMIT`` tokens."""
    docs = read_table(spark, data_dir, "documents")
    return with_token_counts(docs, tokenizer_path(BYTE_TOKENIZER)).select(
        "doc_id",
        F.octet_length(text_or_empty("text")).cast("long").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"),
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded text."""
    tokenizer_file = tokenizer_path(BYTE_TOKENIZER)
    encoded = bpe.encode(read_table(spark, data_dir, "documents"), tokenizer_file)
    return bpe.decode(encoded.select("doc_id", "ids"), tokenizer_file).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        F.sha2("text", 256).alias("decoded_sha256"),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack chunks into ``SEQUENCE_TOKENS``-token sequences and return positions and checksums."""
    chunks = chunk_with_checksums(read_table(spark, data_dir, "documents"))
    return packing.pack_chunks(
        chunks.drop("ids"), packing.SequenceCapacity(SEQUENCE_TOKENS)
    )


def chunk_with_checksums(docs: DataFrame) -> DataFrame:
    """Split documents into chunks of at most ``SEQUENCE_TOKENS`` token ids, each with a CRC-32."""
    chunks = chunk_documents(docs, tokenizer_path(WORD_TOKENIZER), SEQUENCE_TOKENS)
    return chunks.withColumn("ids_crc32", F.crc32("ids"))


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the copy retained by exact deduplication, ignoring ASCII case."""
    return mark_exact_duplicates(read_table(spark, data_dir, "documents"))


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash and the smallest id in its near-duplicate group."""
    docs = read_table(spark, data_dir, "documents")
    groups = near_duplicate_groups(docs, SHINGLE_WORDS, SIMHASH_RADIUS)
    return groups.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score, predicted label and held-out flag."""
    docs = read_table(spark, data_dir, "documents")
    return toxicity.with_toxicity(docs, toxicity_model(spark, data_dir)).select(
        "doc_id",
        toxicity.is_held_out().alias("held_out"),
        "score",
        (F.col("score") >= toxicity.THRESHOLD).cast("int").alias("predicted"),
    )


def toxicity_model(spark: SparkSession, data_dir: str) -> SubwordModel:
    """Fit the toxicity classifier on the labelled documents, excluding the held-out fold."""
    train_labels = read_table(spark, data_dir, "labels").where(~toxicity.is_held_out())
    return toxicity.fit_toxicity(read_table(spark, data_dir, "documents"), train_labels)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page's URL based on ``URL_RULES`` or the content at similar URLs."""
    pages = read_table(spark, data_dir, "pages")
    template_tree = fit_templates(pages, looks_like_spam())
    return classify_urls(pages.select("page_id", "url"), template_tree, URL_RULES).drop(
        "url"
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a position in one of ``SHARDS`` shards balanced by byte size."""
    sized_docs = sharding.with_size_and_hash(read_table(spark, data_dir, "documents"))
    checksum = F.crc32(text_or_empty("text")).alias("text_crc32")
    records = materialize(
        sized_docs.select("doc_id", "size", "text_hash", checksum), "sizes"
    )
    assigned = sharding.assign_shards(
        records, sharding.rebalance_shards(records, SHARDS)
    )
    return sharding.with_shard_positions(assigned).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
        "virtual_slot",
    )
