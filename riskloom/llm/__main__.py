"""Corpus CLI: ``python -m riskloom.llm <job> --input <location> --output <location>``."""

from collections.abc import Callable, Sequence

from riskloom import cli
from riskloom.llm import jobs

JOBS: dict[str, Callable] = {
    "archive": jobs.archive_pages,
    "read-archives": jobs.read_archives,
    "fingerprint": jobs.fingerprint_documents,
    "scan-secrets": jobs.scan_secrets,
    "filter-quality": jobs.filter_quality,
    "dedup-lines": jobs.deduplicate_lines,
    "dedup-passages": jobs.deduplicate_passages,
    "dedup-documents": jobs.deduplicate_documents,
    "mix": jobs.mix_sources,
    "shard": jobs.shard_documents,
    "encode": jobs.encode_pieces,
    "decode": jobs.decode_pieces,
}

OPTIONS = cli.OPTIONS | {
    "captured_at": {
        "help": "when the pages were fetched",
        "metavar": "YYYY-MM-DDThh:mm:ssZ",
    },
    "credentials": {
        "help": "a table of (kind, value) examples to learn",
        "metavar": "LOCATION",
    },
    "spreads": {
        "help": "how many spreads from its median a threshold lies",
        "type": float,
    },
    "min_words": {"help": "the length of the shortest passage to drop", "type": int},
    "weights": {"help": "a table of (source, weight)", "metavar": "LOCATION"},
    "budget_share": {
        "help": "the words of the mix, as a share of all words",
        "type": float,
    },
    "shards": {"help": "the number of shards", "type": int},
    "tokenizer": {
        "help": "a SentencePiece BPE model on the submitting machine",
        "metavar": "FILE",
    },
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected corpus job to completion."""
    cli.main(
        argv, cli.build_parser("riskloom.llm", "Corpus jobs on Spark.", JOBS, OPTIONS)
    )


if __name__ == "__main__":
    main()
