"""Reports that run each corpus operator over a full table with its production settings.

``source`` is a directory with ``documents.parquet`` (``doc_id, text, lang``), ``pages.parquet`` (``page_id, url``)
and ``embeddings.parquet`` (``vec_id, embedding``). ``tokenizer_dir`` contains the vocabulary files and defaults to
the ``TOKENIZER_DIR`` environment variable. Reports return digests of large outputs; call the operators directly
for the full values.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fallow.llm.arrays import SLICE_BYTES
from fallow.llm.byte_bpe import ByteBpe
from fallow.llm.exact_dedup import find_exact_duplicates, without_whitespace
from fallow.llm.jaccard import similarity_groups
from fallow.llm.language import LanguageModel, identify_languages, train_language_model
from fallow.llm.license_templates import FAMILY_PHRASES, STANDARD_TEMPLATES
from fallow.llm.licenses import scan_licenses
from fallow.llm.packing import chunk_documents, pack_pieces
from fallow.llm.token_counts import count_tokens
from fallow.llm.tokenizing import BYTES_PER_TOKEN
from fallow.llm.top_k import quantize, search_top_k
from fallow.llm.url_filter import ALLOW, BLOCK, filter_urls, host_word_rule, site_rule
from fallow.llm.vocabulary import tokenizer_file

PIECE_MODEL = "piece_bpe_32k.model"
BYTE_RANKS = "byte_bpe_multi_50k.tiktoken"
PACKING_TOKENIZER = "byte_bpe_50k.json"

CONTEXT_TOKENS = 4096
SEQUENCE_TOKENS = 1024
END_OF_DOCUMENT = 2
LANGUAGE_FOLDS = 5
VECTOR_SCALE = 1024
QUERY_EVERY = 100
NEIGHBOURS = 10

SITE_RULES = (
    site_rule(ALLOW, "com"),
    site_rule(BLOCK, "example.com", "/en/"),
    site_rule(ALLOW, "www.example.com", "/en/"),
    site_rule(BLOCK, "net", "/es/"),
    site_rule(BLOCK, "net", "/fr/"),
)
# Hostname keywords for gambling, adult and piracy sites. They apply only when no site rule matches.
BLOCKED_HOST_WORDS = ("bets", "betting", "casino", "poker", "porn", "xxx", "warez")

_ARROW_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to the slice size Python processes at once, unless the session already sets a limit."""
    if spark.conf.get(_ARROW_BATCH_BYTES, None) is None:
        # A batch includes the row that exceeds the limit, so leave headroom for that row.
        spark.conf.set(_ARROW_BATCH_BYTES, str(SLICE_BYTES * 7 // 8))


def read_table(spark: SparkSession, source: str, name: str) -> DataFrame:
    """Configure the Arrow batch size and read a Parquet table from a corpus directory."""
    configure_arrow_batch_size(spark)
    return spark.read.parquet(f"{source}/{name}.parquet")


def token_counts(
    spark: SparkSession, source: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count each document's bytes and tokens, and flag documents that exceed the context window."""
    counts = count_tokens(
        read_table(spark, source, "documents"),
        tokenizer_file(PIECE_MODEL, tokenizer_dir),
    )
    return counts.select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def exact_duplicates(spark: SparkSession, source: str) -> DataFrame:
    """Map each document to the copy retained by exact deduplication, ignoring whitespace."""
    digest = F.sha2(without_whitespace(F.col("text")), 256).alias("text_sha256")
    flagged = find_exact_duplicates(
        read_table(spark, source, "documents").select("doc_id", "text", digest)
    )
    return flagged.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def bpe_round_trip(
    spark: SparkSession, source: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning digests of its token ids and decoded bytes."""
    codec = ByteBpe(tokenizer_file(BYTE_RANKS, tokenizer_dir))
    round_tripped = read_table(spark, source, "documents").select(
        "doc_id", codec.round_trip("text").alias("trip")
    )
    return round_tripped.select(
        "doc_id",
        (F.octet_length("trip.ids") / BYTES_PER_TOKEN).cast("long").alias("n_tokens"),
        F.sha2("trip.ids", 256).alias("ids_sha256"),
        F.sha2("trip.decoded", 256).alias("decoded_sha256"),
    )


def license_labels(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's license labels and best score. The ``base`` columns cover only the family phrases."""
    scanned = scan_licenses(read_table(spark, source, "documents"), STANDARD_TEMPLATES)
    family_ids = [STANDARD_TEMPLATES.index(phrase) for phrase in FAMILY_PHRASES]
    spans, base_spans = F.col("spans"), F.col("base")

    def format_labels(matches: Column) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(matches["label"])), ",")

    return scanned.withColumn(
        "base", F.filter(spans, lambda span: span["template"].isin(family_ids))
    ).select(
        "doc_id",
        "n_words",
        F.size(base_spans).cast("long").alias("n_base"),
        F.array_min(base_spans["first_word"]).alias("first_word"),
        F.array_max(base_spans["first_word"]).alias("last_word"),
        format_labels(base_spans).alias("base_labels"),
        format_labels(spans).alias("labels"),
        F.coalesce(F.array_max(spans["score"]), F.lit(0.0)).alias("score"),
    )


def plan_sequences(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Assign each document chunk to a training sequence and offset, with a checksum of its token ids."""
    chunks = chunk_documents(
        docs,
        tokenizer_file(PACKING_TOKENIZER, tokenizer_dir),
        SEQUENCE_TOKENS,
        END_OF_DOCUMENT,
    )
    return pack_pieces(
        chunks.withColumn("ids_crc32", F.crc32("tokens")).drop("tokens"),
        SEQUENCE_TOKENS,
    )


def packed_sequences(
    spark: SparkSession, source: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Run :func:`plan_sequences` on all documents."""
    return plan_sequences(read_table(spark, source, "documents"), tokenizer_dir)


def url_verdicts(spark: SparkSession, source: str) -> DataFrame:
    """Report whether each page is allowed. ``decided_by`` is the applied rule; ``rule`` is set only for site rules."""
    rules = [*SITE_RULES, *(host_word_rule(BLOCK, word) for word in BLOCKED_HOST_WORDS)]
    verdicts = filter_urls(
        read_table(spark, source, "pages").select("page_id", "url"), rules
    )
    site = F.when(F.col("rule").isin([rule.name for rule in SITE_RULES]), F.col("rule"))
    return verdicts.select(
        "page_id",
        "host",
        "path",
        site.alias("rule"),
        "verdict",
        F.col("rule").alias("decided_by"),
    )


def _is_held_out() -> Column:
    return F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % LANGUAGE_FOLDS == 0, F.lit(False)
    )


def train_corpus_language_model(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> LanguageModel:
    """Train on the documents' language labels, holding out a fifth of the documents to measure accuracy."""
    return train_language_model(
        docs.filter(~_is_held_out()), tokenizer_file(PIECE_MODEL, tokenizer_dir)
    )


def language_predictions(
    spark: SparkSession, source: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Predict each document's most probable language, and flag documents held out from training."""
    docs = read_table(spark, source, "documents")
    predictions = identify_languages(
        docs.select("doc_id", "text"), train_corpus_language_model(docs, tokenizer_dir)
    )
    return predictions.select(
        "doc_id", _is_held_out().alias("held_out"), "lang_pred", "score"
    )


def nearest_vectors(spark: SparkSession, source: str) -> DataFrame:
    """For every hundredth embedding, find the ten others with the highest inner product after quantization."""
    vector = quantize("embedding", VECTOR_SCALE).alias("vector")
    vectors = read_table(spark, source, "embeddings").select("vec_id", vector)
    hits = search_top_k(
        vectors.filter(F.col("vec_id") % QUERY_EVERY == 0), vectors, NEIGHBOURS
    )
    return hits.withColumnRenamed("match_id", "vec_id")


def near_duplicate_groups(spark: SparkSession, source: str) -> DataFrame:
    """Group near-duplicate documents, linking those with a Jaccard similarity of 0.8 or more on five-word shingles."""
    return similarity_groups(read_table(spark, source, "documents"))
