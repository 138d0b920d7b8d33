"""Run a corpus job over a folder of tables and write its result as Parquet."""

import argparse
import inspect
from collections.abc import Sequence

from vialflow.llm import queries
from vialflow.session import build_session

JOBS = [
    queries.quality_selection,
    queries.near_duplicates,
    queries.mixing_rates,
    queries.packed_pieces,
    queries.token_file_digests,
    queries.document_shards,
    queries.document_fingerprints,
    queries.suffix_tree_scores,
    queries.url_verdicts,
    queries.nearest_neighbours,
    queries.repeated_passage_digests,
    queries.repeat_lengths,
    queries.hard_negatives,
    queries.compressed_vectors,
]


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="vialflow.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for job in JOBS:
        summary = inspect.getdoc(job).partition("\n")[0]
        subparser = subparsers.add_parser(job.__name__.replace("_", "-"), help=summary)
        subparser.add_argument("--source", required=True, help="the folder of tables")
        subparser.add_argument(
            "--output", required=True, help="a new folder for the result"
        )
        subparser.set_defaults(job=job)
    args = parser.parse_args(argv)
    args.job(build_session(), args.source).write.parquet(args.output)


if __name__ == "__main__":
    main()
