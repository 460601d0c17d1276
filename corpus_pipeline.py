"""Turn a raw corpus into training sequences in five stages, each consuming the full output of the previous one.

Every stage takes the session, the documents and the source directory. All but the last preserve the input
schema. Each stage's output is materialized, so losing an executor does not recompute earlier stages.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32, length, lit

from fenceline.llm import decontamination, jaccard, language, packing, pii
from fenceline.llm.jobs import load_packing_vocabulary
from fenceline.sources.tables import load_table
from fenceline.sources.workspace import intermediate_tables, materialize


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language identifier on the document labels and drop texts that are mostly in unknown languages.

    Null texts and texts without letters are dropped; texts that mix known languages are kept. A document's own
    label, null or not, is ignored when filtering it.
    """
    return language.fit_language_model(docs).keep_languages(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row with the lowest ID from each group of exact or near duplicates, including repeated rows."""
    return jaccard.drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table. An empty benchmark drops nothing."""
    return decontamination.drop_contaminated(
        docs, load_table(spark, sf_dir, "benchmark")
    )


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholder tags and recompute ``n_chars``. All rows are kept, and null text stays null."""
    detector = pii.fit_detector(pii.generate_training_examples(spark))
    return detector.redact(docs).withColumn("n_chars", length("text").cast("bigint"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into token ID sequences of power-of-two length and assign batches. Null text counts as empty."""
    sequences = packing.pack_documents(docs, load_packing_vocabulary())
    return sequences.withColumns(
        {"ids_crc32": crc32("ids"), "offset": lit(0).cast("bigint")}
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("personal_data", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``. An empty table produces no sequences."""
    docs = load_table(spark, sf_dir, "documents")
    with intermediate_tables(spark) as store:
        for _, stage in STAGES[:-1]:
            docs = store(stage(spark, docs, sf_dir))
        return materialize(STAGES[-1][1](spark, docs, sf_dir))
