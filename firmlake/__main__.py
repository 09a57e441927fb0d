"""Entry point for ``python -m firmlake``; can also be passed to ``spark-submit``."""

import sys

from firmlake.cli import main

if __name__ == "__main__":
    sys.exit(main())
