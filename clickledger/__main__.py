"""CLI entry point for ``python -m clickledger`` and spark-submit."""

from clickledger.cli import main

main()
