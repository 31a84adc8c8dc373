"""``python -m chalkline.llm JOB --source FOLDER`` runs one of the corpus jobs."""

from chalkline.cli import build_parser, main
from chalkline.llm.dedup import jobs as dedup
from chalkline.llm.filters import jobs as filters
from chalkline.llm.tokens import jobs as tokens
from chalkline.llm.vectors import jobs as vectors

PARSER = build_parser(
    "chalkline.llm", [filters, dedup, tokens, vectors], live_tables=()
)

if __name__ == "__main__":
    main(parser=PARSER)
