"""CLI entry point for ``python -m reviewtone`` and ``spark-submit``."""

import sys

from reviewtone.cli import main

if __name__ == "__main__":
    sys.exit(main())
