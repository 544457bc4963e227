"""Corpus pipeline that transforms raw documents into packed training sequences."""

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.llm import stages
from ledgerloom.sources.scratch import create_scratch_folder, scratch_scope
from ledgerloom.sources.tables import read_table

STAGES = [
    ("quality", stages.keep_good_documents),
    ("near_duplicates", stages.drop_near_duplicates),
    ("personal_data", stages.mask_personal_data),
    ("mixing", stages.resample_sources),
    ("packing", stages.pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir` and return the packed output.

    Each stage's output is written as Parquet to the shared checkpoint directory and read back by
    the next stage. A stage's intermediate tables are released as soon as its output is written. A
    large corpus is shuffled by id once, in the first stage, and stays bucketed until packing.
    """
    docs_df = read_table(spark, sf_dir, "documents")
    checkpoint_dir = create_scratch_folder(spark)
    bucketed_stages = STAGES[:-1] if stages.exceeds_broadcast_limit(docs_df) else []
    for stage_name, transform in STAGES:
        with scratch_scope():
            stage_df, stage_dir = (
                transform(spark, docs_df, sf_dir),
                f"{checkpoint_dir}/{stage_name}",
            )
            if (stage_name, transform) in bucketed_stages:
                docs_df = stages.store_in_buckets(stage_df, stage_dir)
            else:
                stage_df.write.parquet(stage_dir)
                docs_df = spark.read.parquet(stage_dir)
    return docs_df
