"""From crawled documents to a training mix, in five stages.

Each stage takes the documents its predecessor kept and returns them, changed
or fewer.  ``run`` writes every stage's output to the shared folder and reads
it back, so a lost executor or a restart never repeats an earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from supplylake.llm import jobs
from supplylake.session import scratch_table
from supplylake.sources.tables import read_table

STAGES = [
    ("toxicity", jobs.reject_toxic),
    ("shared_lines", jobs.strip_shared_lines),
    ("near_duplicates", jobs.keep_one_of_each),
    ("benchmark_passages", jobs.drop_contaminated),
    ("source_mix", jobs.mix_to_weights),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The training mix made from the ``documents`` table in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = scratch_table(stage(spark, docs, sf_dir), name)
    return docs
