"""The corpus operators applied to the whole ``documents`` table, with production settings."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.llm import contamination, covering, jaccard, language, mixing, ppm, quality, ranked, repeats, secrets, simhash, tokens, whitening
from reviewlens.llm.text import whole
from reviewlens.sources.stages import ensure_checkpoint_dir
from reviewlens.sources.tables import read_table

SOURCE_WEIGHTS = [3.0, 1.0, 2.0]


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document: counts per pattern, and the positions of all spans."""
    ensure_checkpoint_dir(spark)
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = secrets.find_secrets(secrets.scan(docs), secrets.train(secrets.labelled_samples(docs)))

    def count(kind: int):
        return F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("bigint")

    return found.select(
        "doc_id", count(0).alias("n_assign"), count(1).alias("n_access"), count(2).alias("n_hex"),
        F.sha2(secrets.span_text(F.col("base")), 256).alias("base_sha256"),
        secrets.span_text(F.col("spans")).alias("spans"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a mix of 1.5 times the corpus takes of every document, by weighted sources."""
    docs = read_table(spark, data_dir, "documents")
    plan = mixing.schedule(docs, mixing.cyclic_weights(docs, SOURCE_WEIGHTS), budget_share=1.5, max_epochs=2)
    return plan.groupBy("doc_id").agg(
        F.first("size").alias("size"), F.first("source_size").alias("source_size"),
        F.first("target").alias("target"), F.sum("taken").alias("taken"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold benchmark items, with the share of each item they hold."""
    return contamination.leaked_items(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def text_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint of every document and of an edited copy, with the likeness to it and to the next document."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", whole("text").alias("text"))
    ensure_checkpoint_dir(spark)
    versions = simhash.edited_texts(docs)
    prints = simhash.fingerprints(
        versions.select("doc_id", "next_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"),
                        F.explode(F.array(F.struct(F.lit(0).alias("edited"), "text"),
                                          F.struct(F.lit(1).alias("edited"), F.col("edited").alias("text")))).alias("v"))
                .select("doc_id", "next_id", "n_chars", "edited_sha256", "v.*"),
        ["doc_id", "next_id", "n_chars", "edited_sha256", "edited"]).checkpoint()
    own, changed = prints.filter("edited = 0"), prints.filter("edited = 1")
    following = own.select(F.col("doc_id").alias("next_id"), F.col("bits").alias("next_bits"))
    joined = own.join(changed.select("doc_id", F.col("bits").alias("edited_bits")), "doc_id").join(following, "next_id")
    return joined.select(
        "doc_id", "n_chars", "edited_sha256", simhash.as_text("bits").alias("fingerprint"),
        simhash.as_text("edited_bits").alias("edited_fingerprint"),
        simhash.likeness("bits", "edited_bits").alias("near_edited"),
        simhash.likeness("bits", "next_bits").alias("near_next"))


def _remainder(n: int):
    return F.crc32(F.col("doc_id").cast("string")) % n


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, learned from four fifths of the labelled ones."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, data_dir, "labels").select("doc_id", (F.col("quality") == 1).alias("good"))
    model = quality.train(docs.filter(_remainder(5) != 0), labels, cut_probability=0.3)
    scored = docs.select("doc_id", (_remainder(5) == 0).alias("held_out"), quality.quality_score(model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from three quarters of them."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    model = language.train(docs.filter(_remainder(4) != 2))
    found = language.identify(docs.select("doc_id", (_remainder(4) == 2).alias("held_out"), "text"), model)
    return found.select("doc_id", "held_out", F.col("language.lang").alias("lang_pred"), "language.score", "language.ambiguous")


def token_files(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Places, sizes and checksums of every document's token ids, read back from coded files."""
    folder = tokens.new_folder(spark)
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokens.write(read_table(spark, data_dir, "documents"), folder, path, end_id=2)
    return tokens.checksums(tokens.read(spark, folder))


def text_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log10 probability of every document under a byte model and a word model of six sevenths of them."""
    docs = read_table(spark, data_dir, "documents")
    return ppm.score_texts(docs.select("doc_id", "text", (_remainder(7) == 2).alias("held_out")))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate group of every document: four-word shingle sets that overlap by 85 percent."""
    return jaccard.similar_documents(read_table(spark, data_dir, "documents"), size=4, threshold=85)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without strings of 400 bytes that also start elsewhere."""
    return repeats.fingerprint(repeats.remove_repeats(read_table(spark, data_dir, "documents")))


def close_fingerprint_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate group of every document: 64-bit fingerprints that differ in four bits at most."""
    groups = covering.near_duplicate_groups(read_table(spark, data_dir, "documents"), size=4, radius=4)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")


def benchmark_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that rank highest for the words of each benchmark item."""
    index = ranked.build_index(read_table(spark, data_dir, "documents"))
    return ranked.search(index, read_table(spark, data_dir, "benchmark"), k=10)


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sixteen leading whitened components of every embedding."""
    return whitening.whiten(read_table(spark, data_dir, "embeddings"), components=16)
