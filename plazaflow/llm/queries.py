"""Queries that run each operator with its production settings on the full tables in a corpus directory."""

from importlib import resources

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plazaflow.llm.bpe import encode_and_decode
from plazaflow.llm.corpus import Corpus, resolve_tokenizer_path
from plazaflow.llm.cross_entropy import cross_entropy_difference
from plazaflow.llm.decontamination import find_leaks
from plazaflow.llm.jaccard_join import similarity_classes
from plazaflow.llm.line_dedup import dedup_lines
from plazaflow.llm.quality import METRIC_NAMES, evaluate_quality
from plazaflow.llm.token_counts import count_tokens
from plazaflow.llm.token_store import read_token_store, write_token_store
from plazaflow.llm.toxicity import fit_toxicity, score_toxicity
from plazaflow.llm.url_filter import classify_urls
from plazaflow.sources.scratch import create_scratch_folder

WORD_VOCABULARY = "word_bpe_49k.json"
PIECE_VOCABULARY = "piece_bpe_32k.model"
END_ID = 2
HOLD_OUT_EVERY = 5
CONTEXT_TOKENS = 4_096
# Each rule is (verdict, host, path).
URL_RULES = (
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
)


def load_sql_statement(query_name: str) -> str:
    """Load the equivalent DuckDB statement for the named query. Only queries expressible in SQL have one."""
    return (resources.files(__package__) / "sql" / f"{query_name}.sql").read_text(
        encoding="utf-8"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, using a model trained without the labels of the 20% ``held_out`` split."""
    corpus = Corpus(spark, data_dir)
    held_out = F.crc32(F.col("doc_id").cast("string")) % HOLD_OUT_EVERY == 0
    scored = score_toxicity(
        corpus.documents(),
        fit_toxicity(corpus.documents(), corpus.labels().filter(~held_out)),
    )
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def stored_token_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents as entropy-coded token ids, then read back each document's location and checksum."""
    store_dir = create_scratch_folder(spark, "tokens")
    write_token_store(
        Corpus(spark, data_dir).documents(),
        store_dir,
        resolve_tokenizer_path(WORD_VOCABULARY),
        END_ID,
    )
    return read_token_store(spark, store_dir, with_ids=False)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the documents that contain a benchmark item, with the matched item and its position."""
    corpus = Corpus(spark, data_dir)
    return find_leaks(corpus.documents(), corpus.benchmark())


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate class and its number of similar documents."""
    return similarity_classes(Corpus(spark, data_dir).documents())


def with_token_digests(encoded: DataFrame) -> DataFrame:
    """Add the token count and SHA-256 digests of ``ids`` (as space-separated decimals) and ``decoded``."""
    return encoded.withColumns(
        {
            "n_tokens": F.array_size("ids").cast("bigint"),
            "ids_sha256": F.sha2(
                F.concat_ws(" ", F.col("ids").cast("array<string>")), 256
            ),
            "decoded_sha256": F.sha2("decoded", 256),
        }
    )


def byte_pair_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document with BPE, and return digests of its token ids and decoded text."""
    encoded = encode_and_decode(
        Corpus(spark, data_dir).documents(), resolve_tokenizer_path(WORD_VOCABULARY)
    )
    return with_token_digests(encoded).select(
        "doc_id", "n_tokens", "ids_sha256", "decoded_sha256"
    )


def target_likeness_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document by cross-entropy difference, using documents labeled high quality as the target set."""
    corpus = Corpus(spark, data_dir)
    return cross_entropy_difference(
        corpus.documents(), corpus.labels().filter(F.col("quality") == 1)
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page according to the longest rule that matches its URL."""
    rule_array = F.array([F.struct(*map(F.lit, rule)) for rule in URL_RULES])
    rules = spark.tvf.inline(rule_array).toDF("verdict", "host", "path")
    return classify_urls(Corpus(spark, data_dir).pages(), rules).select(
        "page_id", "host", "path", "rule", "verdict"
    )


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes and tokens, and flag documents that exceed the context window."""
    counts = count_tokens(
        Corpus(spark, data_dir).documents(), resolve_tokenizer_path(PIECE_VOCABULARY)
    )
    return counts.select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's quality metrics, and mark it ``kept`` unless it or its source fails the rules."""
    results = evaluate_quality(Corpus(spark, data_dir).documents())
    return results.select(
        "doc_id", *METRIC_NAMES, "base_failed", "kept", "host_rejected"
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with duplicates of earlier lines removed, and the number of lines removed."""
    return dedup_lines(
        Corpus(spark, data_dir).documents().select("doc_id", "text"),
        count_as="n_removed_lines",
    )
