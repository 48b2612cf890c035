"""Queries that run the operators with production settings, given a SparkSession and a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wickline.llm import bpe
from wickline.llm.exact_dedup import exact_duplicates
from wickline.llm.language_id import identify_languages, train_language_model
from wickline.llm.mixing import MixtureConfig, plan_mix
from wickline.llm.near_dedup import near_duplicates
from wickline.llm.neighbours import find_nearest_neighbours
from wickline.llm.packing import PackingConfig, pack_documents, write_packed
from wickline.llm.substring_dedup import remove_duplicate_substrings
from wickline.llm.token_counts import count_tokens
from wickline.llm.url_filter import ALLOW, BLOCK, RULE_SCHEMA, classify_urls
from wickline.llm.vocabularies import tokenizer_path
from wickline.scratch import new_scratch_path
from wickline.sources.inputs import input_path

BYTE_TOKENIZER = "byte_bpe_50k.json"
END_OF_TEXT = 50256
WORD_TOKENIZER = "word_bpe_49k.json"
TOKEN_LIMIT = 1024
MIXTURE = MixtureConfig(weights=(5, 2, 1), scale=1.5, max_epochs=2)
URL_RULES = [
    (ALLOW, "com", "/"),
    (BLOCK, "example.com", "/en/"),
    (ALLOW, "www.example.com", "/en/"),
    (BLOCK, "net", "/es/"),
    (BLOCK, "net", "/fr/"),
]


def read_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read the ``documents``, ``embeddings`` or ``pages`` table from a data directory."""
    return spark.read.parquet(input_path(data_dir, name))


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the one kept from its group of exact duplicates, ignoring whitespace."""
    return exact_duplicates(read_table(spark, data_dir)).withColumnRenamed(
        "digest", "text_sha256"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 50 or more words that occur in an earlier document, and summarize the result per document."""
    deduplicated = remove_duplicate_substrings(read_table(spark, data_dir), window=50)
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2("kept_text", 256).alias("kept_sha256"),
        "repeats",
    )


def similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours by inner product for every twentieth embedding, excluding itself."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return find_nearest_neighbours(
        embeddings, queries=embeddings.filter(F.col("vec_id") % 20 == 0)
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into 2,048-token training sequences, write them to shared storage and read them back."""
    config = PackingConfig(pad_id=END_OF_TEXT, end_id=END_OF_TEXT)
    sequences = pack_documents(
        read_table(spark, data_dir), tokenizer_path(BYTE_TOKENIZER), config
    )
    return write_packed(sequences, new_scratch_path(spark, "sequences"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page's URL as allowed or blocked, and report the matching rule."""
    return classify_urls(
        read_table(spark, data_dir, "pages"),
        spark.createDataFrame(URL_RULES, RULE_SCHEMA),
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the bytes and tokens of each document, and flag documents with more than 1,024 tokens."""
    counts = count_tokens(read_table(spark, data_dir), tokenizer_path(BYTE_TOKENIZER))
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, with SHA-256 digests of its token ids and decoded text."""
    return round_trip_digests(read_table(spark, data_dir))


def round_trip_digests(docs: DataFrame) -> DataFrame:
    """Compute :func:`token_digests` for any DataFrame of documents."""
    tokenizer = tokenizer_path(WORD_TOKENIZER)
    ids_string = F.array_join(F.col("ids").cast("array<string>"), " ")
    encoded = bpe.encode(docs, tokenizer).withColumns(
        {"n_tokens": F.size("ids").cast("long"), "ids_sha256": F.sha2(ids_string, 256)}
    )
    return (
        bpe.decode(encoded, tokenizer)
        .withColumn("decoded_sha256", F.sha2("decoded", 256))
        .drop("decoded")
    )


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster, using five-word shingles and edit similarity >= 0.8."""
    return near_duplicates(read_table(spark, data_dir))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many words each document contributes to a data mixture 1.5 times the size of the corpus."""
    return plan_mix(read_table(spark, data_dir), MIXTURE)


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. Training excludes a 20% holdout set and documents with a null id."""
    docs = read_table(spark, data_dir)
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = train_language_model(docs.filter(~is_held_out))
    return identify_languages(docs, model).select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )
