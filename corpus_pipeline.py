"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory with the ``documents``
and ``labels`` tables. All but the last return rows of ``docs`` with the schema unchanged, so each
stage can be run, tested or replaced independently. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from tillstream.llm import queries
from tillstream.llm.exact_dedup import drop_exact_duplicates
from tillstream.llm.minhash import SimilarityConfig
from tillstream.llm.mixing import assign_cyclic_weights, mix_sources
from tillstream.llm.near_dedup import drop_near_duplicates
from tillstream.llm.toxicity import drop_toxic
from tillstream.storage.workspace import Workspace


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with a toxicity probability above 0.5. Null and empty texts are kept."""
    return drop_toxic(docs, queries.train_toxicity_model(spark, sf_dir))


def remove_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, keeping the largest id. Null and empty texts are treated as equal."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates, keeping the row with the smallest id in each cluster."""
    return drop_near_duplicates(docs, SimilarityConfig(words=5, percent=80))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources to their target weights. Upsampled documents appear as duplicate rows."""
    return mix_sources(
        docs, assign_cyclic_weights(docs, queries.SOURCE_WEIGHTS), queries.MIX_BUDGET
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack all rows, duplicates included, into pieces with token ids and positions."""
    return queries.build_packed_pieces(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_copies),
    ("near_dedup", remove_near_copies),
    ("source_mix", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing the output of each stage."""
    docs = queries.read_documents(spark, sf_dir)
    with Workspace(spark) as workspace:
        for _, stage in STAGES[:-1]:
            docs = workspace.stage(stage(spark, docs, sf_dir))
        return workspace.keep(STAGES[-1][1](spark, docs, sf_dir))
