"""Entry point for ``python -m textscreen`` and for ``spark-submit``."""

import sys

from textscreen.cli import main

if __name__ == "__main__":
    sys.exit(main())
