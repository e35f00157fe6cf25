"""From raw documents to a token dataset, in five stages.

Each stage is a function of ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table
directory. Its output is written to Parquet and read back by the next stage, so losing an executor
recomputes at most part of one stage. Every stage except the last preserves its input columns,
including any extra ones. Empty input produces empty output, and text is never truncated.
"""

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tierforge.llm.corpus import read_table, repartition_small_corpus, store
from tierforge.llm.decontamination import decontaminate
from tierforge.llm.language_id import filter_identified_documents
from tierforge.llm.mixing import mix_documents
from tierforge.llm.queries import (
    train_language_model,
    plan_standard_mix,
    write_and_list_tokens,
)
from tierforge.llm.simhash import drop_near_duplicates
from tierforge.session import create_session


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters, or matches no labelled language.

    Rows with a null ``lang`` are classified like any other, and duplicates get the same result.
    """
    docs = repartition_small_corpus(docs)
    return filter_identified_documents(docs, train_language_model(docs))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the lowest ``doc_id`` (nulls first) per cluster.

    Duplicate rows collapse to one, and all texts without words form a single cluster.
    """
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the words overlap items in the ``benchmark`` table.

    Null and empty texts are kept, and duplicate rows are kept or dropped together.
    """
    return decontaminate(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample each source, including null, by weight. A document sampled twice yields two rows.

    Texts without words are never sampled, and duplicate input rows count once.
    """
    return mix_documents(docs, plan_standard_mix(docs))


def write_token_files(
    spark: SparkSession, docs: DataFrame, sf_dir: str, folder: str | None = None
) -> DataFrame:
    """Write all rows, including duplicates, as token ids and return a listing read from the files.

    Null or empty text is encoded as just the end token, and null document ids sort first.
    """
    return write_and_list_tokens(docs, folder)


STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("decontamination", drop_benchmark_text),
    ("source_mixing", mix_sources),
    ("token_output", write_token_files),
]


def run(spark: SparkSession, sf_dir: str, token_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table and return the final stage's listing.

    Output goes to the new directory ``token_dir``, or to the session's shared directory by default.
    """
    docs = read_table(spark, sf_dir, "documents")
    *filter_stages, (write_name, write_stage) = STAGES
    for name, stage in [
        *filter_stages,
        (write_name, partial(write_stage, folder=token_dir)),
    ]:
        docs = store(stage(spark, docs, sf_dir), name)
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "--tables", required=True, help="folder of documents and benchmark"
    )
    parser.add_argument(
        "--output", required=True, help="a new folder for the token dataset"
    )
    args = parser.parse_args()
    print(
        f"{run(create_session(), args.tables, args.output).count()} documents written"
    )


if __name__ == "__main__":
    main()
