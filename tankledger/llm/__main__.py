"""Run a corpus operator from the command line."""

from tankledger.cli import main
from tankledger.llm import queries

main(subjects=[queries])
