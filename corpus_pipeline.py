"""From raw documents to token files for training, in five stages.

Each stage takes the session, the documents that its predecessor kept and the folder of the other
tables.  It is written as Parquet and read again as the next one's documents, so a lost executor
or a restart costs one stage at most.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.llm import contamination, jaccard, mixing, quality, tokens
from reviewlens.llm.queries import SOURCE_WEIGHTS
from reviewlens.sources.stages import shared_root
from reviewlens.sources.tables import read_table


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops the documents that a ranking learned from all labelled ones rejects."""
    labels = read_table(spark, sf_dir, "labels").select("doc_id", (F.col("quality") == 1).alias("good"))
    model = quality.train(docs, labels, cut_probability=0.3)
    return docs.filter(quality.quality_score(model) >= 0.3)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the first document of each group whose five-word shingles overlap by 80 percent."""
    return jaccard.keep_one_each(docs, size=5, threshold=80)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops the documents that hold a benchmark item."""
    return contamination.drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mixes the sources by weight to 1.5 times the words there are; a document comes twice at most."""
    return mixing.mix(docs, mixing.cyclic_weights(docs, SOURCE_WEIGHTS), budget_share=1.5, max_epochs=2)


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Writes token files and returns each document's place, size and checksum in them."""
    folder = tokens.new_folder(spark)
    tokens.write(docs, folder, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), end_id=2)
    return tokens.checksums(tokens.read(spark, folder))


STAGES = [
    ("quality classifier", keep_good),
    ("n-gram Jaccard join", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("mixing sources to target weights", mix_sources),
    ("token files", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table of ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    folder = f"{shared_root(spark)}/corpus-{uuid.uuid4().hex}"
    for number, (_, stage) in enumerate(STAGES, 1):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
