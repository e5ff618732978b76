"""CLI entry point for ``python -m rollbook`` and ``spark-submit rollbook/__main__.py``."""

import sys

from rollbook.cli import main

if __name__ == "__main__":
    sys.exit(main())
