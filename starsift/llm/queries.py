"""Jobs that run each operator over the full tables in a data directory.

The tables are ``documents`` (doc_id, text, source), ``benchmark`` (item_id, text), ``labels``
(doc_id, quality, toxic), ``pages`` (page_id, url, html), ``conversations`` (conv_id, turn, role,
text) and ``embeddings`` (vec_id, embedding, label). Large outputs are reported as digests so that
two runs can be compared without transferring the data.
"""

import hashlib
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_max,
    col,
    concat,
    concat_ws,
    crc32,
    length,
    lit,
    lower,
    lpad,
    octet_length,
    sha2,
    size,
    struct,
    transform,
    zeroifnull,
)

from starsift.llm import pii, quality, sharding, toxicity, warc
from starsift.llm.bpe import BytePairCodec
from starsift.llm.decontamination import find_contamination
from starsift.llm.documents import text_or_empty
from starsift.llm.exact_dedup import DedupStream
from starsift.llm.html_extraction import BlockLabeller
from starsift.llm.prefix_trie import NODE, PrefixTrie
from starsift.llm.repeats import remove_repeats
from starsift.llm.simhash import find_near_duplicates
from starsift.llm.vector_codes import VectorCodes
from starsift.operators.lookup import lookup_join
from starsift.sources.tables import repartition_if_needed, table_path
from starsift.storage import resolve_output_dir, make_scratch_dir, scratch_table


def read(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, table_name))


def is_held_out() -> Column:
    """Flag the third of the documents held out from classifier training; false for null IDs."""
    return (crc32(col("doc_id").cast("string")) % 3).eqNullSafe(1)


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read(spark, data_dir, "labels").filter(~is_held_out())


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's words covered by benchmark 13-grams, and the items they match."""
    report = find_contamination(
        _read_texts(spark, data_dir), read(spark, data_dir, "benchmark")
    )
    return report.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
        zeroifnull(array_max("matches.n_words")).alias("longest_match"),
    )


def token_round_trip(
    spark: SparkSession, data_dir: str, rank_file: str | None = None
) -> DataFrame:
    """Return each document's BPE token count and digests of its token IDs, text and offsets."""
    encoded = BytePairCodec.load(spark, rank_file).round_trip(
        _read_texts(spark, data_dir), offsets=True
    )
    offsets_digest = sha2(concat("packed_starts", "packed_ends"), 256).alias(
        "offsets_sha256"
    )
    return encoded.select("doc_id", *token_digests(), offsets_digest)


def token_digests() -> list[Column]:
    return [
        size("token_ids").cast("long").alias("n_tokens"),
        sha2("packed_ids", 256).alias("ids_sha256"),
        sha2("decoded_bytes", 256).alias("decoded_sha256"),
    ]


def exact_copies(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report which document is kept in each group of exact duplicates.

    Reruns with the same ``output_dir`` are incremental and ingest only new files.
    """
    dedup_dir = resolve_output_dir(spark, output_dir, "exact_copies")
    decisions = DedupStream(
        spark, table_path(data_dir, "documents"), dedup_dir
    ).catch_up()
    digest = lower(F.hex("digest")).alias("text_sha256")
    return decisions.select("doc_id", "keep_id", "group_size", "kept", digest)


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest of the rule-based matches."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def serialize_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(formatted, ",")

    return pii.find_personal_data(_read_texts(spark, data_dir)).select(
        "doc_id",
        *[
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in pii.RULES
        ],
        sha2(serialize_spans(filter_spans(*pii.RULES)), 256).alias("base_sha256"),
        serialize_spans(col("spans")).alias("spans"),
        size(filter_spans(pii.DISCOVERED)).cast("long").alias("n_discovered"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's quality probability with rules fitted on the training split."""
    docs = _read_texts(spark, data_dir)
    model = quality.RuleEnsemble.fit(docs, training_labels(spark, data_dir))
    return model.score(docs).select(
        *_prediction_columns(col("score"), quality.THRESHOLD)
    )


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the smallest ID in its connected component.

    Documents are linked if their fingerprints are within Hamming distance 3.
    """
    fingerprint = lpad(lower(F.hex("fingerprint")), 16, "0").alias("fingerprint")
    return find_near_duplicates(_read_texts(spark, data_dir)).select(
        "doc_id", fingerprint, "component_id"
    )


def shard_plan(
    spark: SparkSession, data_dir: str, n_shards: int = sharding.NUM_SHARDS
) -> DataFrame:
    """Assign each document a shard and slot, balancing row counts and stratifying by source.

    Shards are balanced by row count rather than partitioned by key, so ``grown_shard`` (the
    assignment after adding a shard) is null, and identical texts may land in different shards.
    """
    doc_sizes = read(spark, data_dir, "documents").select(
        "doc_id",
        "source",
        (octet_length(text_or_empty()).cast("long") + 1).alias("size"),
        crc32(text_or_empty()).alias("text_crc32"),
    )
    strategy = lit("rows").alias("law")
    grown_shard = lit(None).cast("int").alias("grown_shard")
    sharded = sharding.assign_shards(doc_sizes, n_shards)
    return sharded.select(
        "doc_id", "size", "text_crc32", strategy, "shard", "slot", grown_shard
    )


def toxicity_scores(
    spark: SparkSession, data_dir: str, categories: Sequence[str] = ()
) -> DataFrame:
    """Predict overall and per-category toxicity probabilities with a classifier chain.

    ``categories`` names columns of ``labels``; by default they are derived from the toxic texts.
    """
    docs = _read_texts(spark, data_dir)
    chain = toxicity.fit_from_labels(docs, training_labels(spark, data_dir), categories)
    probs = col("probabilities")
    names = list(chain.links)[:-1]
    scores = array(
        *[struct(lit(name), probs[name].alias("probability")) for name in names]
    )
    return chain.score(docs).select(
        *_prediction_columns(probs[toxicity.OVERALL_LABEL], toxicity.THRESHOLD),
        scores.cast("array<struct<name: string, probability: double>>").alias(
            "categories"
        ),
    )


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each web page's main content, dropping menus, ads, comments and other boilerplate."""
    pages = read(spark, data_dir, "pages").select("page_id", "url", "html")
    extracted = BlockLabeller.fit(pages).extract(repartition_if_needed(pages))
    return extracted.withColumn("n_chars", length("text").cast("long"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes in repeated 200-byte substrings, and hash the remainder."""
    n_bytes = col("n_bytes")
    return remove_repeats(_read_texts(spark, data_dir)).select(
        "doc_id",
        n_bytes,
        (n_bytes - length("kept")).alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def archive_round_trip(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    min_revisit_bytes: int = 0,
) -> DataFrame:
    """Write the pages as WARC files, read them back, and report how each page was stored.

    Sizes and digests are computed from the bytes read back; a revisit record inherits them from
    the response it refers to. The files persist, under ``archives``, only if ``output_dir`` is set.
    """
    path = f"{output_dir or make_scratch_dir(spark, 'archive_round_trip')}/archives"
    pages = read(spark, data_dir, "pages").select("page_id", "url", "html")
    warc.write_pages(repartition_if_needed(pages), path, min_revisit_bytes)
    payload_stats = {
        "payload_bytes": length("payload").cast("long"),
        "payload_digest": warc.payload_digest(col("payload")),
    }
    records = warc.read_records(spark, path).withColumns(payload_stats)
    metadata = records.select(
        "page_id", *payload_stats, "record_type", "record_id", "refers_to_id"
    )
    return warc.resolve_revisits(metadata, list(payload_stats)).drop(
        "record_id", "refers_to_id"
    )


def conversation_trie(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every distinct conversation prefix, with the bytes saved by sharing it."""
    return trie_report(PrefixTrie.build(read(spark, data_dir, "conversations")))


def trie_report(trie: PrefixTrie) -> DataFrame:
    """Return the trie nodes, each with a digest of the conversations that end at that node."""
    nodes = trie.nodes.join(trie.ending_digests().hint("merge"), NODE, "left")
    return nodes.fillna({"ends_sha256": hashlib.sha256().hexdigest()})


def compressed_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's 16-byte code, its squared error and the total error for its label."""
    fitted = VectorCodes.fit(
        repartition_if_needed(read(spark, data_dir, "embeddings")), ["vec_id", "label"]
    )
    # Wrap the label in a struct to make the join key null-safe.
    codes = fitted.codes.withColumn("label", struct("label"))
    label_errors = codes.groupBy("label").agg(F.sum("error").alias("label_error"))
    serialized_codebooks = ",".join(map(str, fitted.codebooks.ravel().tolist()))
    return lookup_join(
        codes, scratch_table(label_errors, "label-errors"), "label"
    ).select(
        "vec_id",
        lower(F.hex("code")).alias("code"),
        "error",
        "label_error",
        lit(hashlib.sha256(serialized_codebooks.encode()).hexdigest()).alias(
            "codebooks_sha256"
        ),
    )


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_if_needed(
        read(spark, data_dir, "documents").select("doc_id", "text")
    )


def _prediction_columns(score: Column, threshold: float) -> list[Column]:
    predicted = (score >= threshold).cast("int").alias("predicted")
    return [
        col("doc_id"),
        is_held_out().alias("held_out"),
        score.alias("score"),
        predicted,
    ]
