"""``python -m motecast.llm <plan> --data <folder> --save <folder>`` runs one corpus plan."""

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from motecast.llm import plans, products
from motecast.session import build_session

PLANS = (
    plans.page_main_text,
    plans.repeated_passage_removal,
    plans.document_languages,
    plans.near_duplicate_groups,
    plans.document_quality,
    plans.embedding_groups,
    plans.training_shards,
    plans.source_mix,
    plans.document_toxicity,
    plans.benchmark_contamination,
    plans.shared_conversation_prefixes,
    plans.document_licenses,
    plans.whitened_embeddings,
    products.packed_conversations,
    products.unpacked_conversations,
    products.permitted_documents,
    products.whitened_vectors,
)

# argparse settings for plan-specific options, keyed by parameter name.
_OPTIONS = {
    "output": {"required": True, "help": "folder for the shards and their manifest"},
    "allowed": {
        "nargs": "+",
        "help": "labels of the licences to keep; default the permissive ones",
    },
    "require_license": {
        "action": "store_true",
        "help": "also drop the documents that name no licence",
    },
    "model": {
        "required": True,
        "help": "folder of the whitening model; a missing one is fitted and saved",
    },
    "n_components": {
        "type": int,
        "help": "how many components a new model keeps; default all",
    },
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run the plan specified on the command line and write its result as Parquet."""
    parser = argparse.ArgumentParser(
        prog="motecast.llm", description="Prepare a text corpus for training."
    )
    subparsers = parser.add_subparsers(metavar="plan", required=True)
    for plan in PLANS:
        subparser = subparsers.add_parser(
            plan.__name__, help=plan.__doc__.splitlines()[0]
        )
        subparser.add_argument(
            "--data", required=True, help="folder of the input tables"
        )
        subparser.add_argument(
            "--save", required=True, help="new Parquet folder for the result"
        )
        for name in inspect.signature(plan).parameters:
            if name in _OPTIONS:
                subparser.add_argument(
                    f"--{name.replace('_', '-')}",
                    default=argparse.SUPPRESS,
                    **_OPTIONS[name],
                )
        subparser.set_defaults(plan=plan)
    args = parser.parse_args(argv)
    options = {name: value for name, value in vars(args).items() if name in _OPTIONS}
    spark = SparkSession.getActiveSession() or build_session()
    args.plan(spark, args.data, **options).write.parquet(args.save)


if __name__ == "__main__":
    main()
