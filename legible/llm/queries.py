"""Queries that run the operators with production settings on the tables in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    lit,
    sha2,
    size,
    transform,
)

from legible.llm import (
    chat,
    exact_dedup,
    jaccard,
    packing,
    quality,
    sentence_pieces,
    token_files,
)
from legible.llm.corpus import text_or_empty
from legible.llm.ngram_fitting import fit_language_model
from legible.llm.pii.patterns import PATTERN_KINDS
from legible.llm.pii.scanning import find_spans
from legible.llm.shingles import SimilarityConfig
from legible.llm.tokenizing import DocumentTokenizer, resolve_tokenizer_path
from legible.llm.toxicity import fit_toxicity
from legible.sources.scratch import materialize, make_scratch_path

SEQUENCE_TOKENS = 4096
TOXICITY_THRESHOLD = 0.7


def formatted_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format conversations as ChatML, dropping any that are a prefix of a longer one."""
    return chat.format_conversations(_table(spark, data_dir, "conversations"))


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at Jaccard similarity >= 0.85 on four-word shingles."""
    config = SimilarityConfig(words=4, threshold=0.85)
    return jaccard.find_similar_groups(_table(spark, data_dir, "documents"), config)


def sentence_piece_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece token count and digests of its ids and decoded text."""
    model_path = resolve_tokenizer_path("piece_bpe_32k.model")
    return sentence_pieces.round_trip(
        _table(spark, data_dir, "documents"), model_path
    ).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(concat_ws(" ", col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def stored_token_checksums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents as binary token shards, then read back each one's offset and checksum."""
    tokenizer = DocumentTokenizer(resolve_tokenizer_path("byte_bpe_50k.json"), end_id=2)
    output_path = make_scratch_path(spark, "tokens")
    token_files.write_tokens(
        _table(spark, data_dir, "documents"), output_path, tokenizer
    )
    tokens_df = token_files.read_tokens(spark, output_path)
    return tokens_df.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, failed rules and result under the standard policy."""
    metrics_df = materialize(
        quality.compute_quality_metrics(_table(spark, data_dir, "documents"))
    )
    return quality.apply_policy(metrics_df).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        quality.BASE_POLICY.rejects().alias("base_failed"),
        *("kept", "failure_bits", "policy"),
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mark exact duplicates, returning each document's canonical id and normalised text digest."""
    digest = sha2(exact_dedup.normalised(text_or_empty()), 256)
    docs = _table(spark, data_dir, "documents").withColumn("text_sha256", digest)
    return exact_dedup.mark_copies(docs, carry=["text_sha256"])


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document chunk in packed 4,096-token training sequences."""
    return build_packing_plan(_table(spark, data_dir, "documents"))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest of the pattern-matched ones."""

    def serialize_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(formatted, ",")

    def count_pattern_spans(kind: str) -> Column:
        return size(F.filter(pattern_spans, lambda span: span.kind == kind)).cast(
            "long"
        )

    pattern_spans = F.filter("spans", lambda span: span.by_pattern)
    return find_spans(_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(count_pattern_spans(kind).alias(f"n_{kind}") for kind in PATTERN_KINDS),
        sha2(serialize_spans(pattern_spans), 256).alias("base_sha256"),
        serialize_spans(col("spans")).alias("spans"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's toxicity with a model trained on two thirds of the labels."""
    docs = _table(spark, data_dir, "documents")
    held_out = _is_held_out(one_in=3)
    model = fit_toxicity(docs, _table(spark, data_dir, "labels").where(~held_out))
    predicted = (col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    return model.score(docs).select(
        "doc_id", held_out.alias("held_out"), "score", predicted
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a trigram model fit on 80% of the corpus."""
    docs = _table(spark, data_dir, "documents")
    held_out = _is_held_out(one_in=5)
    model = fit_language_model(
        docs.where(~held_out), make_scratch_path(spark, "language-model")
    )
    return model.score(docs).select(
        *("doc_id", held_out.alias("held_out"), "n_tokens", "n_known"),
        lit(model.tokens).cast("long").alias("train_tokens"),
        *("base_score", "score"),
    )


def build_packing_plan(docs: DataFrame) -> DataFrame:
    """Return each document chunk's packed position, with a checksum instead of its token ids."""
    return packing.place_pieces(
        _chunk_with_checksums(docs).drop("ids"), SEQUENCE_TOKENS
    )


def build_packed_tokens(docs: DataFrame) -> DataFrame:
    """Return the rows of ``build_packing_plan`` with each chunk's token ``ids``."""
    return packing.place_with_ids(_chunk_with_checksums(docs), SEQUENCE_TOKENS)


def _chunk_with_checksums(docs: DataFrame) -> DataFrame:
    tokenizer = DocumentTokenizer(resolve_tokenizer_path("word_bpe_49k.json"), end_id=1)
    chunks_df = packing.chunk_documents(docs, tokenizer, SEQUENCE_TOKENS)
    return chunks_df.withColumn("ids_crc32", crc32("ids"))


def _is_held_out(one_in: int) -> Column:
    """Flag holdout rows deterministically by hashing ``doc_id``. Null ids are never held out."""
    return (crc32(col("doc_id").cast("string")) % one_in).eqNullSafe(1)


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")
