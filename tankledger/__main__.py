"""Entry point for `python -m tankledger` and for `spark-submit`."""

from tankledger.cli import main

main()
