"""CLI entry point for ``python -m chromatally`` and ``spark-submit``."""

import sys

from chromatally.cli import main

if __name__ == "__main__":
    sys.exit(main())
