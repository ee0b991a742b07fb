"""CLI entry point for ``python -m shiplag`` and ``spark-submit``."""

import sys

from shiplag.cli import main

if __name__ == "__main__":
    sys.exit(main())
