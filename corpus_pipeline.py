"""Prepare a text corpus for training, step by step.

Documents without letters, which have no language, and toxic ones go, exact
copies and near copies are reduced to one, and what is left is packed into
sequences.  Each step's result is written as Parquet and read again by the next,
so a lost executor or a stopped run costs one step at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from retailspark.llm.common import read_table, stored
from retailspark.llm.exact_duplicates import keep_first_copies
from retailspark.llm.language import keep_known_languages
from retailspark.llm.near_duplicates import keep_one_of_each_class
from retailspark.llm.packing import pack_rest
from retailspark.llm.toxicity import keep_civil

STAGES = [
    ("known languages", keep_known_languages),
    ("civil texts", keep_civil),
    ("exact copies", keep_first_copies),
    ("near copies", keep_one_of_each_class),
    ("packed sequences", pack_rest),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder; returns the packed pieces."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
