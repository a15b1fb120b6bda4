"""Jobs that run each corpus operator on a full table in a data directory with production settings.

The jobs return reports of ids, decisions and digests. Call the operators directly to get their full
outputs, such as the cleaned text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwake.llm.columns import utf8_bytes
from cartwake.llm.decontamination import find_leaks
from cartwake.llm.extraction import extract_main_text
from cartwake.llm.mixing import mix_sources, compute_temperature_weights
from cartwake.llm.near_duplicates import link_near_duplicates
from cartwake.llm.pii import find_pii, fit_span_model
from cartwake.llm.pii_candidates import STRICT_FORMATS
from cartwake.llm.pii_examples import generate_synthetic_examples
from cartwake.llm.quality import QualityModel, fit_quality_model, score_quality
from cartwake.llm.repeats import remove_repeated_substrings
from cartwake.llm.sharding import assign_shards
from cartwake.llm.top_k import quantize, top_inner_products
from cartwake.llm.url_filter import extract_alias_edges, filter_urls
from cartwake.sources.tables import table_path

NUM_SHARDS = 40
URL_RULES = """
    VALUES ('allow', 'com', '/'),
           ('block', 'example.com', '/en/'),
           ('allow', 'www.example.com', '/en/'),
           ('block', 'net', '/es/'),
           ('block', 'net', '/fr/')
    AS rules (verdict, host, path)
"""
VECTOR_SCALE = 256
QUERY_SAMPLE_INTERVAL = 50
NUM_NEIGHBOURS = 5


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's stream position, weighting sources by the square root of row count."""
    docs = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id", "source", "text"
    )
    return mix_sources(docs, compute_temperature_weights(docs)).drop("text")


def report_repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report 100-byte substring deduplication counts and a cleaned-text digest per document."""
    cleaned = remove_repeated_substrings(
        read_corpus_table(spark, data_dir, "documents")
    )
    zero = F.lit(0).cast("long")
    removed_bytes = F.aggregate(
        "removed", zero, lambda acc, span: acc + span["end"] - span["start"]
    )
    return cleaned.select(
        "doc_id",
        (F.octet_length("kept") + removed_bytes).alias("n_bytes"),
        removed_bytes.alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def report_url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each page is allowed, based on :data:`URL_RULES` and page-declared aliases."""
    pages = read_corpus_table(spark, data_dir, "pages")
    verdicts = filter_urls(pages, spark.sql(URL_RULES), extract_alias_edges(pages))
    return verdicts.select(
        "page_id", "host", "path", "rule", "verdict", "blocked_alias"
    )


def report_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the main text extracted from each page."""
    pages = extract_main_text(read_corpus_table(spark, data_dir, "pages"))
    length = F.length("text").cast("long").alias("n_chars")
    return pages.select("page_id", "url", "text", length, "n_template_lines")


def is_held_out() -> Column:
    """Return a predicate for the 25% of documents held out to evaluate the quality classifier."""
    return (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)


def train_quality_model(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> QualityModel:
    """Fit the quality classifier on the labelled ``docs``, excluding the holdout set."""
    return fit_quality_model(
        docs, read_corpus_table(spark, data_dir, "labels").where(~is_held_out())
    )


def report_quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's probability of being high quality and its predicted label."""
    docs = read_corpus_table(spark, data_dir, "documents")
    scored = score_quality(docs, train_quality_model(spark, docs, data_dir))
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's near-duplicate component and link count.

    Uses a Jaccard similarity threshold of 0.75 on five-word shingles.
    """
    linked = link_near_duplicates(read_corpus_table(spark, data_dir, "documents"))
    return linked.select("doc_id", "n_shingles", "component_id", "n_links")


def report_pii_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report all PII spans per document, with counts and a digest of the strict-format spans."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        fields = ("kind", "start", "end")
        entries = F.transform(
            spans, lambda span: F.concat_ws(":", *(span[name] for name in fields))
        )
        return F.array_join(entries, ",")

    model = fit_span_model(generate_synthetic_examples(spark))
    return find_pii(read_corpus_table(spark, data_dir, "documents"), model).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in STRICT_FORMATS
        ),
        F.sha2(format_spans(filter_spans(*STRICT_FORMATS)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def report_benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report benchmark contamination per document, with matched items and minimum edit distance."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return find_leaks(docs, read_corpus_table(spark, data_dir, "benchmark")).select(
        "doc_id",
        "contaminated",
        F.size("leaks").cast("long").alias("n_items"),
        F.array_join(F.col("leaks.item_id").cast("array<string>"), ",").alias(
            "item_ids"
        ),
        F.array_min("leaks.edits").alias("min_edits"),
    )


def training_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a manifest of 40 training shards.

    The sharding strategy (``law``) is equal row counts, so ``grown_shard`` is always null.
    """
    docs = read_corpus_table(spark, data_dir, "documents").select(
        *("doc_id", "source", "text"),
        (F.octet_length(utf8_bytes("text")).cast("long") + 16).alias("size"),
        F.crc32(utf8_bytes("text")).alias("text_crc32"),
    )
    return assign_shards(docs, NUM_SHARDS).select(
        *("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot"),
        F.lit(None).cast("int").alias("grown_shard"),
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five neighbours of every 50th vector by quantized inner product."""
    vectors = read_corpus_table(spark, data_dir, "embeddings").select(
        "vec_id", quantize(F.col("embedding"), VECTOR_SCALE).alias("vector")
    )
    queries = vectors.where(F.col("vec_id") % QUERY_SAMPLE_INTERVAL == 0)
    return top_inner_products(queries, vectors, NUM_NEIGHBOURS)
