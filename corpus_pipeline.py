"""From raw documents to training tokens: filter, deduplicate, decontaminate and encode.

Run it as ``spark-submit corpus_pipeline.py DATA_DIR OUTPUT_DIR``. The stages and how they handle
edge cases are described in ``chartstats.llm.stages``.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from chartstats.llm import stages
from chartstats.session import start_session

STAGES = [
    ("toxicity", stages.drop_toxic),
    ("language_id", stages.drop_unidentified),
    ("near_dedup", stages.drop_near_duplicates),
    ("decontamination", stages.cut_benchmark_text),
    ("bpe", stages.tokenize),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the corpus in ``sf_dir`` and return the retained documents, tokenized."""
    return stages.run_stages(spark, STAGES, sf_dir, output_dir)


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "data_dir", help="holds documents, labels and benchmark as Parquet"
    )
    parser.add_argument("output_dir", help="gets one new Parquet folder per stage")
    arguments = parser.parse_args()
    run(start_session(), arguments.data_dir, arguments.output_dir)
