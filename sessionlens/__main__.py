"""CLI entry point for ``python -m sessionlens`` and ``spark-submit``."""

import sys

from sessionlens.cli import main

if __name__ == "__main__":
    sys.exit(main())
