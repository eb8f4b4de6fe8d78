"""Queries that run each corpus operator with production settings on its input table in a data directory."""

import logging
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from patronlens.execution import make_run_path
from patronlens.llm import (
    bpe,
    embedding_dedup,
    neighbours,
    packing,
    pseudonyms,
    sharding,
    simhash,
    toxicity,
    training_order,
    url_filter,
)
from patronlens.llm.tasks import limit_arrow_batch_size
from patronlens.llm.toxicity_model import ToxicityModel
from patronlens.llm.url_filter import ALLOW, BLOCK, HostRule
from patronlens.sources.tables import read_table

log = logging.getLogger(__name__)

TOKENIZER_FILE = "word_bpe_49k.json"
SEQUENCE_LENGTH = 2048
EOS_TOKEN_ID = 0
SHINGLE_WORDS, MAX_BIT_DISTANCE = 3, 2
NUM_SHARDS = 64
HOST_RULES = (
    HostRule(BLOCK, "net", "/"),
    HostRule(ALLOW, "example.net", "/en/"),
    HostRule(BLOCK, "example.com", "/de/"),
    HostRule(ALLOW, "org", "/fr/"),
)

# Spark redacts config values whose key contains "secret". Anyone can reverse pseudonyms made with the demo secret.
SECRET_CONF = "spark.patronlens.pseudonymSecret"
DEMO_SECRET = "for trials only"


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    limit_arrow_batch_size(spark)
    return read_table(spark, data_dir, "documents")


def get_tokenizer_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def get_pseudonym_secret(spark: SparkSession) -> str:
    secret = spark.conf.get(SECRET_CONF, None)
    if not secret:
        log.warning(
            "%s is not set, so the pseudonyms are made with a public secret.",
            SECRET_CONF,
        )
    return secret or DEMO_SECRET


def is_held_out() -> Column:
    """Flag the 20% of documents whose labels are held out from training for model evaluation."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def train_toxicity_model(
    spark: SparkSession, documents: DataFrame, data_dir: str
) -> ToxicityModel:
    return toxicity.fit_toxicity(
        documents, read_table(spark, data_dir, "labels").filter(~is_held_out())
    )


def build_packed_chunks(documents: DataFrame) -> DataFrame:
    """Chunk `documents` and assign each chunk to a training sequence, replacing its token ids with a checksum."""
    chunks = packing.chunk_documents(
        documents, get_tokenizer_path(), SEQUENCE_LENGTH, EOS_TOKEN_ID
    )
    return packing.pack_chunks(
        chunks.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_LENGTH
    )


def pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into as few 2,048-token sequences as possible and return one row per chunk."""
    return build_packed_chunks(read_documents(spark, data_dir))


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate embeddings with a cosine similarity of at least 0.95, keeping one per connected component."""
    return embedding_dedup.find_near_duplicate_vectors(
        read_table(spark, data_dir, "embeddings"), threshold=0.95
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity with a neural network trained on the labels that are not held out."""
    documents = read_documents(spark, data_dir)
    scored_df = toxicity.score_toxicity(
        documents, train_toxicity_model(spark, documents, data_dir)
    )
    predicted = (F.col("score") >= toxicity.TOXIC_FROM).cast("int")
    return scored_df.select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted.alias("predicted")
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index all embeddings and find the top 20 neighbours by inner product for each id divisible by 20."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return neighbours.find_nearest_neighbours(
        neighbours.build_index(embeddings), embeddings.filter("vec_id % 20 = 0"), k=20
    )


def shard_documents(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write all documents to 64 shards in the new directory `output` and return the written rows."""
    sharded_df = sharding.assign_shards(
        read_documents(spark, data_dir), sharding.shard_names(NUM_SHARDS)
    )
    return sharding.write_shards(sharded_df, output or make_run_path(spark, "shards"))


def training_shards(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write all documents as shuffled binary token shards to the new directory `output`.

    Reads the shards back and returns one row per record.
    """
    output_dir = output or make_run_path(spark, "training-order")
    documents = read_documents(spark, data_dir)
    training_order.write_training_order(
        documents,
        get_tokenizer_path(),
        output_dir,
        "epoch 0",
        EOS_TOKEN_ID,
        SEQUENCE_LENGTH,
    )
    return (
        training_order.read_sequences(spark, output_dir)
        .withColumn("ids_crc32", F.crc32("ids"))
        .drop("ids")
    )


def pseudonymized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all documents with PII pseudonymized, along with the types and count of replaced values."""
    documents = pseudonyms.pseudonymize(
        read_documents(spark, data_dir), get_pseudonym_secret(spark)
    )
    return documents.withColumn("n_replaced", F.size("pii_kinds").cast("long"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using the host rules, falling back to rules mined from toxic or low-quality labels.

    The last segment of a page's URL path is its document id, which is the join key to the labels table.
    """
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    doc_id = F.regexp_extract(
        url_filter.url_path(F.col("url")), r"/(\d+)(\.html|/)?$", 1
    ).try_cast("long")
    is_unwanted = ((F.col("toxic") == 1) | (F.col("quality") == 0)).alias("unwanted")
    labels = read_table(spark, data_dir, "labels").select("doc_id", is_unwanted)
    mined_rules = url_filter.mine_block_rules(
        pages.withColumn("doc_id", doc_id).join(labels, "doc_id")
    )
    return url_filter.classify_urls(pages, HOST_RULES, mined_rules).drop("url")


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its near-duplicate group."""
    groups = simhash.find_near_duplicate_groups(
        read_documents(spark, data_dir), SHINGLE_WORDS, MAX_BIT_DISTANCE
    )
    return groups.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def bpe_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document, and return its token count and digests of its token ids and decoded text."""
    documents = read_documents(spark, data_dir).select("doc_id", "text")
    return bpe.encode_and_decode(documents, get_tokenizer_path()).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
