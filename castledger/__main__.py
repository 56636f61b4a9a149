"""CLI entry point. Run ``python -m castledger --help``, or pass this file to ``spark-submit``."""

from castledger.cli import main

if __name__ == "__main__":
    main()
