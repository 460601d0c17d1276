"""Jobs that run each operator on the tables in a source directory with production parameters."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_set,
    concat_ws,
    crc32,
    floor,
    get,
    length,
    lit,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from fenceline.llm import pii
from fenceline.llm.decontamination import find_overlaps
from fenceline.llm.jaccard import find_near_duplicate_components
from fenceline.llm.language import fit_language_model
from fenceline.llm.licenses import fit_license_scanner
from fenceline.llm.packing import pack_documents
from fenceline.llm.quality import fit_quality_model
from fenceline.llm.search import search_top_k
from fenceline.llm.sharding import assign_shards
from fenceline.llm.token_shards import write_training_shards
from fenceline.llm.tokens import Vocabulary
from fenceline.sources.outputs import OutputFolder
from fenceline.sources.tables import load_table
from fenceline.sources.workspace import intermediate_tables

__all__ = [
    "find_personal_data",
    "flag_contamination",
    "group_near_duplicates",
    "identify_languages",
    "pack_sequences",
    "scan_licenses",
    "score_quality",
    "search_embeddings",
    "shard_documents",
    "write_token_shards",
]

SHARDS = 40
RECORD_HEADER_BYTES = 16

NEIGHBOURS = 20
QUERY_EVERY = 20
QUANTIZATION_STEPS = 64

GOOD_QUALITY = 0.3


def load_packing_vocabulary(tokenizer_dir: str | None = None) -> Vocabulary:
    """Load the word-level BPE vocabulary, which lowercases text and drops whitespace."""
    return Vocabulary.load("word_bpe_49k.json", end_id=2, folder=tokenizer_dir)


def load_lossless_vocabulary(tokenizer_dir: str | None = None) -> Vocabulary:
    """Load the lossless byte-level BPE vocabulary.

    Special tokens in a document are encoded as plain text, so its content cannot produce the end-of-document id.
    """
    return Vocabulary.load(
        "byte_bpe_50k.json", end_id=50256, folder=tokenizer_dir, literal_specials=True
    )


def _assign_fold(num_folds: int) -> Column:
    """Assign each document to a fold by the CRC32 of its id, so other tools can reproduce the split."""
    return crc32(col("doc_id").cast("string").cast("binary")) % num_folds


def shard_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Assign documents to 40 shards balanced by byte size, co-locating identical texts.

    A document's ``size`` is its UTF-8 length plus a record header. Null text is treated as empty.
    """
    text_bytes = coalesce("text", lit("")).cast("binary")
    records = load_table(spark, source_dir, "documents").select(
        "doc_id",
        (length(text_bytes).cast("bigint") + RECORD_HEADER_BYTES).alias("size"),
        crc32(text_bytes).alias("text_crc32"),
        xxhash64(text_bytes).alias("text_key"),
    )
    with intermediate_tables(spark) as materialize:
        sharded = assign_shards(
            materialize(records), SHARDS, "size", "text_key", order_by=["doc_id"]
        )
    return sharded.selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def search_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find the top 20 neighbours of every 20th embedding by inner product, with vectors quantized in steps of 1/64."""
    scaled = transform("embedding", lambda x: QUANTIZATION_STEPS * x.cast("double"))
    quantized = transform(scaled, lambda x: when(F.abs(x) < float("inf"), floor(x)))
    embeddings = load_table(spark, source_dir, "embeddings").select(
        "vec_id", quantized.alias("embedding")
    )
    matches = search_top_k(
        embeddings, embeddings.filter(col("vec_id") % QUERY_EVERY == 0), NEIGHBOURS
    )
    return matches.withColumn("score", col("score").try_cast("bigint"))


def group_near_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Label each document with the minimum id in its connected component of near-duplicates."""
    return find_near_duplicate_components(load_table(spark, source_dir, "documents"))


def scan_licenses(spark: SparkSession, source_dir: str) -> DataFrame:
    """List each document's licence notices. ``family`` and ``license`` come from the first confirmed notice."""
    documents = load_table(spark, source_dir, "documents")
    scanned = (
        fit_license_scanner(documents)
        .scan(documents)
        .selectExpr("doc_id", "license_notices AS notices")
    )
    confirmed = F.filter("notices", lambda notice: notice["license"].isNotNull())
    primary_notice = coalesce(get(confirmed, 0), get("notices", 0))
    family = coalesce(primary_notice["family"], lit("none"))
    return scanned.select(
        "doc_id",
        family.alias("family"),
        primary_notice["license"].alias("license"),
        "notices",
    )


def write_token_shards(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    seed: int = 0,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write the documents' token ids to ``shards`` in shuffled training order and return each sequence's location."""
    documents = load_table(spark, source_dir, "documents")
    shards_dir = OutputFolder(spark, output_dir).path("shards")
    return write_training_shards(
        documents, load_lossless_vocabulary(tokenizer_dir), shards_dir, order_key=seed
    )


def find_personal_data(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report each document's PII spans as ``kind:start:end``, with counts and a digest of the rule-based matches."""
    documents = load_table(spark, source_dir, "documents")
    detections = pii.fit_detector(pii.generate_training_examples(spark)).find(documents)

    def filter_spans(*kinds: str) -> Column:
        return F.filter("pii_spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])),
            ",",
        )

    return detections.select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in pii.RULE_KINDS
        ),
        sha2(format_spans(filter_spans(*pii.RULE_KINDS)), 256).alias("base_sha256"),
        format_spans(col("pii_spans")).alias("spans"),
    )


def score_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score each document's quality from its labelled neighbours, holding out one of five folds for evaluation."""
    documents = load_table(spark, source_dir, "documents")
    held_out = _assign_fold(5) == 0
    model = fit_quality_model(
        documents, load_table(spark, source_dir, "labels").filter(~held_out)
    )
    score = col("quality_score")
    predicted = (score >= GOOD_QUALITY).cast("int")
    return model.score(documents).select(
        "doc_id",
        held_out.alias("held_out"),
        score.alias("score"),
        predicted.alias("predicted"),
    )


def pack_sequences(
    spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Split documents into power-of-two-length sequences, returning a checksum in place of the token ids."""
    sequences = pack_documents(
        load_table(spark, source_dir, "documents"),
        load_packing_vocabulary(tokenizer_dir),
    )
    return sequences.selectExpr(
        "doc_id",
        "start",
        "length",
        "crc32(ids) AS ids_crc32",
        "doc_tokens",
        "sequence_id",
        "0L AS offset",
        "batch_id",
    )


def flag_contamination(spark: SparkSession, source_dir: str) -> DataFrame:
    """Flag documents that contain benchmark items, and report the matched items and the highest ``lcs_share``."""
    documents = load_table(spark, source_dir, "documents")
    overlaps = find_overlaps(documents, load_table(spark, source_dir, "benchmark"))
    items = sort_array(
        collect_set(struct("item_id", "cosine", "lcs_share", "has_answer"))
    )
    contaminated = overlaps.groupBy("doc_id").agg(
        F.max("lcs_share").alias("lcs_share"), items.alias("items")
    )
    return (
        documents.select("doc_id")
        .join(contaminated, "doc_id", "left")
        .selectExpr(
            "doc_id",
            "items IS NOT NULL AS contaminated",
            "nvl(lcs_share, 0) AS lcs_share",
            "nvl(items, array()) AS items",
        )
    )


def identify_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predict each document's languages, holding out one of four folds for evaluation."""
    documents = load_table(spark, source_dir, "documents")
    held_out = _assign_fold(4) == 2
    predictions = fit_language_model(documents.filter(~held_out)).identify(documents)
    return predictions.withColumn("held_out", held_out).selectExpr(
        "doc_id",
        "held_out",
        "lang_pred",
        "lang_score AS score",
        "to_json(lang_shares) AS lang_shares",
    )
