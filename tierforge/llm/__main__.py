"""Run one corpus report over a folder of tables, and write it as Parquet."""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from tierforge.llm import queries
from tierforge.session import create_session

_REPORTS = {
    report.__name__: report
    for report in (
        queries.benchmark_contamination,
        queries.linked_secrets,
        queries.token_dataset,
        queries.repeated_passages,
        queries.quality_verdicts,
        queries.simhash_groups,
        queries.language_predictions,
        queries.chat_transcripts,
        queries.source_mix,
        queries.personal_data,
    )
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="python -m tierforge.llm", description=__doc__
    )
    parser.add_argument("report", choices=_REPORTS)
    parser.add_argument("--tables", required=True, help="folder of the input tables")
    parser.add_argument("--output", required=True, help="a new folder for the result")
    args = parser.parse_args(argv)
    _REPORTS[args.report](spark or create_session(), args.tables).write.parquet(
        args.output
    )


if __name__ == "__main__":
    main()
