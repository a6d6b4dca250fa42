"""Turn raw documents into a training corpus, stage by stage.

Each stage works on all that the one before kept: low-quality documents are
rejected, one document of each group of near copies stays, personal data is
masked, sources are mixed to their target weights, and texts become token ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pedalflow.llm.bpe import encoded
from pedalflow.llm.mixing import mixed
from pedalflow.llm.near_duplicates import keep_one_of_each
from pedalflow.llm.pii import mask
from pedalflow.llm.quality_rules import keep_good
from pedalflow.llm.tables import only_last_table_kept, read_table, store

STAGES = [
    ("quality rules", keep_good),
    ("near duplicates", keep_one_of_each),
    ("personal data", mask),
    ("source mix", mixed),
    ("token ids", encoded),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The token ids of the corpus made from the folder's ``documents``; every
    stage's result is stored before the next one reads it, and what else the stage stored is
    removed."""
    documents = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        with only_last_table_kept(spark):
            documents = store(stage(spark, documents, folder), name.replace(" ", "-"))
    return documents
