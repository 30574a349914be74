"""CLI entry point for ``python -m clicksieve`` and ``spark-submit clicksieve/__main__.py``."""

import sys

from clicksieve.cli import main

if __name__ == "__main__":
    sys.exit(main())
