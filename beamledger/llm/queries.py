"""Queries that run the corpus operators with production settings. Each takes a SparkSession and an input directory.

The tables are ``documents`` (``doc_id``, ``text``, ``lang``, ``source``, ``n_chars``), ``labels`` (``doc_id``,
``quality``), ``embeddings`` (``vec_id``, ``embedding``, ``label``) and ``conversations`` (``conv_id``, ``turn``,
``role``, ``text``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_set,
    concat_ws,
    crc32,
    expr,
    lit,
    octet_length,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from beamledger.llm.byte_bpe import ByteBpe, read_ranks
from beamledger.llm.cap_filters import link_embeddings
from beamledger.llm.frames import read_table
from beamledger.llm.jaccard_join import jaccard_join
from beamledger.llm.language_id import identify_languages, train_language_model
from beamledger.llm.license_scan import find_licenses
from beamledger.llm.mixing import assign_cyclic_weights, mix_sources
from beamledger.llm.packing import pack_documents
from beamledger.llm.prefix_trie import build_prefix_trie
from beamledger.llm.quality import score_quality, train_text_classifier
from beamledger.llm.secret_scan import BASE_RULES, with_secrets
from beamledger.llm.spelling_variants import (
    group_spelling_variants,
    extract_word_occurrences,
)
from beamledger.llm.token_bytes import tokenize_documents
from beamledger.llm.vantage_trees import build_index, search_index
from beamledger.llm.warc import get_header, read_warc
from beamledger.llm.warc_derivatives import derive_records

# Mixing weights, assigned to sources round-robin.
WEIGHT_CYCLE = (5, 2, 1)


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's five-word shingle count, connected component and links at a Jaccard threshold of 0.75."""
    return jaccard_join(read_table(spark, data_dir, "documents"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. A quarter of the documents (``held_out``) are excluded from training."""
    documents = read_table(spark, data_dir, "documents").select(
        "doc_id", "text", "lang"
    )
    model = train_language_model(documents.where(~_is_held_out()))
    return identify_languages(documents, model).select(
        "doc_id", _is_held_out().alias("held_out"), "lang_pred", "score"
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all vectors for the ten nearest neighbours of each vector whose id is a multiple of 100."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return search_index(build_index(embeddings), embeddings.where("vec_id % 100 = 0"))


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's links, connected component and keep flag at a cosine threshold of 0.93 within its label."""
    return link_embeddings(read_table(spark, data_dir, "embeddings"), within="label")


def archive_derivatives(spark: SparkSession, warc_dir: str) -> DataFrame:
    """Derive metadata and plain-text records, with links and digests, for all responses in a WARC directory."""
    return derive_records(read_warc(spark, warc_dir)).select(
        "record_type",
        "record_id",
        "refers_to",
        "target_uri",
        "source_digest",
        get_header("WARC-Block-Digest").alias("block_digest"),
        octet_length("block").cast("long").alias("content_length"),
        col("block").cast("string").alias("content"),
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's ``licenses`` and notice spans (``license:first_word:end_word``), both comma-separated."""
    documents = read_table(spark, data_dir, "documents")
    notices = sort_array(
        collect_set(when(col("found"), struct("first_word", "end_word", "license")))
    )
    spans = transform(
        notices,
        lambda span: concat_ws(
            ":", span["license"], span["first_word"], span["end_word"]
        ),
    )
    return (
        find_licenses(documents)
        .withColumn("found", lit(True))
        .unionByName(documents.select("doc_id"), allowMissingColumns=True)
        .groupBy("doc_id")
        .agg(
            size(collect_set("license")).cast("long").alias("n_licenses"),
            array_join(sort_array(collect_set("license")), ",").alias("licenses"),
            coalesce(F.max("containment"), lit(0.0)).alias("containment"),
            array_join(spans, ",").alias("spans"),
        )
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the probability that each document is good, using ``source`` as the host and ``lang`` as the path.

    Labels for the ``held_out`` quarter of the documents are not used.
    """
    documents = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels").where(~_is_held_out())
    classifier = train_text_classifier(documents, labels)
    scored = score_quality(documents, classifier, col("source"), col("lang"), labels)
    return scored.withColumn("held_out", _is_held_out())


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secrets as ``kind:start:end``, with counts and a digest of the base rule matches."""

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])),
            ",",
        )

    def filter_secrets(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    base_kinds = [rule.kind for rule in BASE_RULES]
    return with_secrets(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    ).select(
        "doc_id",
        *(
            size(filter_secrets(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(format_spans(filter_secrets(*base_kinds)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded text."""
    tokenizer = ByteBpe(spark, read_ranks())
    encoded = read_table(spark, data_dir, "documents").select(
        "doc_id", tokenizer.round_trip("text")
    )
    return encoded.selectExpr(
        "doc_id",
        "bigint(size(ids)) AS n_tokens",
        "ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the word count taken from each document for a mixture 1.5x the corpus size, capped at two epochs."""
    documents = read_table(spark, data_dir, "documents")
    mixture = mix_sources(
        documents, assign_cyclic_weights(documents, WEIGHT_CYCLE), block_tokens=None
    )
    return mixture.documents.select(
        "doc_id", "size", "source_size", "target", "taken", "source"
    )


def spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each word with 6+ letters and 5+ occurrences to a much more frequent word it may be a misspelling of."""
    return group_spelling_variants(
        extract_word_occurrences(read_table(spark, data_dir, "documents"))
    )


def conversation_prefixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each conversation prefix with its conversation count and the prefix cache savings for its subtree."""
    return build_prefix_trie(read_table(spark, data_dir, "conversations")).nodes


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 1,024-token sequences and return each document chunk with its position and checksum."""
    chunks = pack_documents(
        tokenize_documents(read_table(spark, data_dir, "documents"))
    ).pieces
    checksum = crc32("ids").alias("ids_crc32")
    return chunks.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def _is_held_out() -> Column:
    return expr("crc32(string(doc_id)) % 4 <=> 2")
