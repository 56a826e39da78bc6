"""Queries that apply each corpus operator to a full input table, called as ``(spark, data_dir)``.

``data_dir`` contains ``documents`` (doc_id, text, lang, source), ``pages`` (page_id, url, html),
``benchmark`` (item_id, text) and ``labels`` (doc_id, quality), each as ``<name>.parquet``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from tallyhouse.llm import (
    decontamination,
    exact_dedup,
    html_extraction,
    language_id,
    line_dedup,
    lm_scoring,
    near_dedup,
    packing,
    web_archive,
)
from tallyhouse.llm.minhash import MinHash
from tallyhouse.llm.tokenizer import ByteBpe
from tallyhouse.sources.scratch import create_scratch_folder


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which benchmark items each document overlaps, and where."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return decontamination.build_contamination_report(docs, benchmark)


def without_site_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove the source site's boilerplate lines from each document."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "source", "text")
    return line_dedup.drop_boilerplate_lines(docs, address_col="source")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group, at 85% Jaccard similarity of 5-word shingles."""
    return near_dedup.find_near_duplicates(
        read_table(spark, data_dir, "documents"), MinHash(percent=85)
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece in 2048-token training sequences."""
    return sequence_layout(read_table(spark, data_dir, "documents"))


def sequence_layout(docs: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """Return the packed pieces of ``docs``, with a checksum in place of their token ids."""
    pieces = packing.split_into_pieces(docs, ByteBpe.from_file(tokenizer_file))
    return packing.pack_pieces(pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained without the 25% ``held_out`` split."""
    held_out = crc32(col("doc_id").cast("string")) % 4 == 2
    docs = read_table(spark, data_dir, "documents").withColumn("held_out", held_out)
    model = language_id.train_language_model(docs.filter(~col("held_out")))
    predictions = language_id.identify_language(
        docs.select("doc_id", "held_out", "text"), model
    )
    return predictions.drop("text")


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group size and the id of the copy to keep."""
    return exact_dedup.find_exact_duplicates(read_table(spark, data_dir, "documents"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC files, then read them back and return the record inventory."""
    archive_dir = create_scratch_folder(spark, "archive")
    web_archive.archive_pages(read_table(spark, data_dir, "pages"), archive_dir)
    return web_archive.read_archive_inventory(spark, archive_dir)


def quality_resemblance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score documents by cross-entropy difference, with those labelled high quality as the target."""
    high_quality = read_table(spark, data_dir, "labels").filter(col("quality") == 1)
    return lm_scoring.cross_entropy_difference(
        read_table(spark, data_dir, "documents"), high_quality
    )


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page, excluding its site's template."""
    return html_extraction.extract_main_text(read_table(spark, data_dir, "pages"))
